"""Builders for small test inputs. All customers, invoices and files are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.operators.cleaning import prepare_lines
from cutline.sources.schemas import INVOICE_LINES

START = datetime(2023, 1, 1)
NAN = float("nan")
INFINITY = float("inf")

at = datetime.fromisoformat


def day(number: float, microseconds: int = 0) -> datetime:
    """Return the timestamp ``number`` days and ``microseconds`` after the start of 2023."""
    return START + timedelta(days=number, microseconds=microseconds)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_file(path: str | Path, schema: StructType, rows: Iterable) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def line(
    customer_id, invoice_no, invoice_ts, quantity=1, price=1.0, product="A", loaded=None
) -> dict:
    return {
        "customer_id": customer_id,
        "invoice_no": invoice_no,
        "invoice_ts": invoice_ts,
        "quantity": quantity,
        "unit_price": price,
        "stock_code": product,
        "loaded_ts": loaded or invoice_ts or START,
    }


def add_line_ids(lines: Iterable[dict]) -> list[dict]:
    return [{"line_id": line_id, **row} for line_id, row in enumerate(lines, start=1)]


def log(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Return a DataFrame of cleaned invoice lines, with line IDs assigned in input order."""
    return prepare_lines(frame(spark, INVOICE_LINES, add_line_ids(lines)))


def write_log(path: str | Path, lines: Iterable[dict]) -> str:
    return write_file(path, INVOICE_LINES, add_line_ids(lines))


def serial(timestamp: datetime) -> float:
    return (timestamp - datetime(1899, 12, 30)) / timedelta(days=1)


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted after ``<c r="..."``."""


def workbook(
    rows: Sequence[Sequence], shared_strings: bool = True, cut_sheet: int = 0
) -> bytes:
    """Build an xlsx file with ``rows`` in its first tab, which is stored as the second sheet file."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value!r}</v></c>"
        if not shared_strings:
            return f' t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        strings.append(f"<si><t>{escape(value)}</t></si>")
        return f' t="s"><v>{len(strings) - 1}</v></c>'

    body = ""
    for row_number, row in enumerate(rows, start=1):
        non_null_cells = [
            (chr(ord("A") + i), value)
            for i, value in enumerate(row)
            if value is not None
        ]
        cells = "".join(
            f'<c r="{letter}{row_number}"{render_cell(value)}'
            for letter, value in non_null_cells
        )
        body += f'<row r="{row_number}">{cells}</row>'
    sheet = f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Lines" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": sheet[: len(sheet) - cut_sheet],
    }
    if shared_strings:
        parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{''.join(strings)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
