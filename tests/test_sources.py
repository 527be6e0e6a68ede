"""Tests for the Parquet, JSON feed and workbook sources. All malformed inputs are synthetic."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from cutline.functions import parsing
from cutline.plans import backfill, ingest
from cutline.queries import preparation, preparation_sql, steps, streams
from cutline.sources import schemas
from cutline.sources.feed import parse_messages
from cutline.sources.fields import FIELDS
from cutline.sources.parquet import read_parquet, stream_parquet
from cutline.sources.workbooks import (
    ROWS_PER_BATCH,
    decode_workbook_folder,
    manifest,
    make_sheet_decoder,
)
from tests.builders import RawCell, at, frame, serial, workbook, write_file
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

NOON = at("2023-03-12 12:00:01")


def parse_texts(spark, parse, texts):
    df = frame(spark, "no long, text string", enumerate(texts))
    return [
        value for _, value in collect_sorted_tuples(df.select("no", parse(col("text"))))
    ]


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parsing.parse_whole_number,
            {
                "17": 17,
                "-3": -3,
                "+4": 4,
                "17.0": 17,
                "1.7e1": 17,
                "1700E-2": 17,
                "0.0e-9": 0,
            }
            | {
                "9007199254740993.0": 9007199254740993,
                "-9223372036854775808": -(2**63),
            },
            [
                "",
                " 1",
                "1\n",
                "2.5",
                "1.000000000000000000000001",
                "1e-1",
                "1e19",
                "1e9999",
                "٣",
            ],
        ),
        (
            parsing.parse_number,
            {"2.5": 2.5, ".5": 0.5, "-1e-3": -0.001, "3": 3.0},
            ["", ".", "3,40", "NaN", "Infinity", "1e999", "1d", "0x10", "2 "],
        ),
        (
            parsing.parse_clock_time,
            {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")}
            | {"2023-03-12 02:30:00": at("2023-03-12 02:30")},
            [
                *("2023-02-29 10:00:00", "2023-01-01 24:00:00"),
                *("2023-1-1 1:00:00", "2023-01-01T10:00:00"),
            ],
        ),
        (
            parsing.parse_serial_time,
            {"1.5": at("1899-12-31 12:00"), "44927.99999999": at("2023-01-02")},
            ["2023-01-01", "1e300", "2958466", "-700000"],
        ),
    ],
    ids=["whole number", "number", "clock time", "serial time"],
)
def test_strict_parsing(spark, parse, accepted, refused):
    expected = [*accepted.values(), *[None] * len(refused), None]
    assert parse_texts(spark, parse, [*accepted, *refused, None]) == expected


@pytest.mark.parametrize("read", [read_parquet, stream_parquet])
def test_missing_and_mistyped_columns_raise_schema_error(spark, tmp_path, read):
    file_schema = schemas.schema_of(message_id=schemas.STRING, payload=schemas.STRING)
    path = write_file(tmp_path / "feed.parquet", file_schema, [])
    with pytest.raises(
        schemas.SchemaError, match="message_id is string.*received_ts is missing"
    ):
        read(spark, path, schemas.INVOICE_FEED)


def messages(spark, payloads):
    rows = [(message_id, NOON, payload) for message_id, payload in enumerate(payloads)]
    return (
        parse_messages(frame(spark, schemas.INVOICE_FEED, rows))
        .orderBy("message_id")
        .collect()
    )


def test_parse_messages_preserves_numeric_literals(spark):
    long_text = json.dumps('say "12\\" 7, ' * 20_000)
    first, second = messages(
        spark,
        [
            '{"InvoiceNo": 1.50, "StockCode": 1e3, "CustomerID": 9007199254740993.0}',
            f' {{"Note": {long_text}, "Till": {{"Quantity": "x", "n": [1, -2.5]}},\n'
            '"InvoiceNo": "C\\u00e9 5", "Quantity": 1, "Quantity": 2, "CustomerID": "7"} ',
        ],
    )
    assert (first.invoice_no, first.stock_code, first.customer_id) == (
        "1.50",
        "1e3",
        2**53 + 1,
    )
    assert (second.status, second.invoice_no, second.quantity) == ("ok", "Cé 5", 2)


def test_invalid_messages_are_rejected_with_reason(spark):
    non_object_payloads = [
        *(
            "",
            "null",
            "7",
            '"text"',
            "[]",
            '[{"CustomerID":1}]',
            '{"CustomerID":1',
            "{1:2}",
        ),
        *(
            '{"CustomerID":1} x',
            '{"CustomerID":1},{}',
            '{"CustomerID":1}]',
            "{'CustomerID':1}",
        ),
        *('{"CustomerID":01}', '{"UnitPrice":NaN}', '{"CustomerID":1},{"_seal":"0"}'),
    ]
    expected = {
        None: "no payload",
        '{"InvoiceNo":true}': "InvoiceNo is neither text nor a number",
        '{"Quantity":{"a":1,"a":2},"CustomerID":1}': "Quantity is neither text nor a number",
        '{"UnitPrice":[{"a":1,"a":2}]}': "UnitPrice is neither text nor a number",
        '{"Till":{"a":1,"a":2},"Quantity":null}': None,
        '{"StockCode":{}}': "StockCode is neither text nor a number",
        '{"Quantity":"","UnitPrice":"3,40"}': "ill-typed Quantity, ill-typed UnitPrice",
        '{"customerid":1,"CustomerID":null}': None,
        "{}": None,
    } | dict.fromkeys(non_object_payloads, "not a JSON object")
    actual = {
        row.payload: (row.status, row.reason) for row in messages(spark, expected)
    }
    assert actual == {
        payload: ("rejected" if reason else "unattributed", reason)
        for payload, reason in expected.items()
    }


@pytest.fixture
def exports():
    text_runs = "<r><t>tin </t></r><r><t>mug</t></r><rPh><t>x</t></rPh>"
    rich_text_cell = RawCell(f' t="inlineStr"><is>{text_runs}</is></c>')
    rows = [
        FIELDS,
        (5.0e8, " a ", 'x <"y">\n&', 2, serial(NOON), 1.25, 2**40, "Norvale"),
        (),
        ("C5", 77, rich_text_cell, "-3.0", str(serial(NOON)), "2", "17.0"),
        (None, None, None, None, None, None, 9),
        ("6", "A", None, 1, serial(NOON), 1.0, None),
        ("7", "A", None, 2.5, serial(NOON), 1.0, None),
        ("8", "A", None, RawCell(' t="b"><v>1</v></c>'), "yesterday", 1.0, 9),
        (*[None] * 8, "a note outside the table"),
    ]
    reordered = [
        (
            "Till",
            "CustomerID",
            "UnitPrice",
            "InvoiceDate",
            "Quantity",
            "StockCode",
            "InvoiceNo",
        ),
        ("x", 4, 0.5, serial(NOON), 6, "B", "500000000"),
    ]
    return {
        "a.xlsx": workbook(rows),
        "b.xlsx": workbook(reordered, shared_strings=False),
        "c_header_only.xlsx": workbook([FIELDS]),
        "d_renamed.xlsx": workbook([("Invoice", *FIELDS[1:]), rows[1]]),
        "e_header_too_low.xlsx": workbook([(), *rows]),
        "f_cut_file.xlsx": workbook(rows)[:-40],
        "g_cut_sheet.xlsx": workbook(rows, cut_sheet=60),
    }


def test_ingest_workbooks_loads_valid_rows_and_quarantines_invalid(
    spark, tmp_path, exports
):
    (tmp_path / "in").mkdir()
    extras = {
        "h no bytes.xlsx": b"",
        "i 100% é.xlsx": workbook([FIELDS]),
        "notes.txt": b"text",
    }
    for name, content in (exports | extras).items():
        (tmp_path / "in" / name).write_bytes(content)
    lines_df = ingest.ingest_workbooks(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_tuples(lines_df) == [
        (
            1,
            2,
            "500000000",
            " a ",
            'x <"y">\n&',
            2,
            NOON,
            1.25,
            2**40,
            "Norvale",
            2.5,
            False,
        ),
        (1, 4, "C5", "77", "tin mug", -3, NOON, 2.0, 17, None, -6.0, True),
        (1, 5, None, None, None, None, None, None, 9, None, None, False),
        (2, 2, "500000000", "B", None, 6, NOON, 0.5, 4, None, 3.0, False),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_tuples(quarantine_df, "workbook_id", "row_no", "status") == [
        *((1, 7, "rejected"), (1, 8, "rejected"), (4, None, "bad_header")),
        *((5, None, "bad_header"), (6, None, "unreadable"), (7, None, "unreadable")),
        (8, None, "unreadable"),
    ]
    assert collect_sorted_tuples(
        quarantine_df.where("row_no = 8"), "reason", "raw.InvoiceDate"
    ) == [("ill-typed Quantity, ill-typed InvoiceDate", "yesterday")]


def test_decode_folder_reports_every_workbook_and_shuffles_content_once(
    spark, tmp_path
):
    names = ["UPPER.XLSX", "_jan.xlsx", "_old/feb.xlsx", "month=3/Mixed.Xlsx"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(workbook([FIELDS]))
    decoded_df = decode_workbook_folder(spark, str(tmp_path))
    assert (
        len(re.findall(r"Exchange\nInput .*content#", get_physical_plan(decoded_df)))
        == 1
    )
    files = collect_sorted_tuples(decoded_df, "workbook_id", "file_name", "status")
    assert [name.removeprefix(f"file:{tmp_path}/") for _, name, _ in files] == names
    assert [status for *_, status in files] == ["ok", "unreadable", "unreadable", "ok"]


def test_sheet_decoder_batches_large_sheet_and_rejects_truncated_sheet():
    rows = [FIELDS, *[(invoice_no,) for invoice_no in range(25_000)]]
    contents = [workbook(rows), workbook(rows, cut_sheet=5)]
    files = pa.record_batch(
        {"workbook_id": [1, 2], "file_name": ["a", "b"], "content": contents}
    )
    *valid_batches, error_batch = make_sheet_decoder()([files])
    assert [len(batch) for batch in valid_batches] == [
        ROWS_PER_BATCH,
        ROWS_PER_BATCH,
        5001,
    ]
    assert error_batch["file_status"].to_pylist() == ["unreadable"]


def test_manifest_accounts_for_every_row(spark, exports, folder):
    files = [(i, *file) for i, file in enumerate((exports | {"h.xlsx": None}).items())]
    write_file(f"{folder}/workbooks.parquet", schemas.WORKBOOKS, files)
    manifest_df = manifest(steps.read_workbooks(spark, folder))
    assert [row[2:] for row in collect_sorted_tuples(manifest_df)] == [
        *(("ok", 7, 2, 2, 3), ("ok", 1, 0, 0, 1), ("ok", 0, 0, 0, 0)),
        *[("bad_header", 0, 0, 0, 0)] * 2,
        *[("unreadable", 0, 0, 0, 0)] * 3,
    ]


def test_workbook_backfill_matches_parquet_backfill(spark, small_dir, tmp_path):
    export_table = run_sql(
        """SELECT * REPLACE (date_trunc('second', invoice_ts) AS invoice_ts,
                             CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price)
           FROM invoice_lines ORDER BY line_id""",
        small_dir,
    )
    pq.write_table(export_table, tmp_path / "log.parquet")
    rows = [
        (
            *(row["invoice_no"], row["stock_code"], None, row["quantity"]),
            row["invoice_ts"] and serial(row["invoice_ts"]),
            *(row["unit_price"], row["customer_id"]),
        )
        for row in export_table.to_pylist()
    ]
    (tmp_path / "in").mkdir()
    for index, start in enumerate(range(0, len(rows), 450)):
        content = workbook(
            [FIELDS, *rows[start : start + 450]], shared_strings=index % 2 == 0
        )
        (tmp_path / "in" / f"{index:02d}.xlsx").write_bytes(content)

    imported_path = ingest.import_workbooks(
        spark, f"{tmp_path}/in", f"{tmp_path}/imported"
    )
    expected_df, *actual_dfs = map(
        backfill.read_customer_features,
        [
            backfill.backfill(spark, f"{tmp_path}/log.parquet", f"{tmp_path}/a"),
            backfill.backfill_workbooks(spark, f"{tmp_path}/in", f"{tmp_path}/b"),
            backfill.backfill(spark, imported_path, f"{tmp_path}/c"),
        ],
    )
    for actual_df in actual_dfs:
        assert_same_rows(actual_df, expected_df)


def test_workbook_results_match_across_batch_stream_and_backfill(
    spark, medium_dir, tmp_path
):
    lines_df = preparation.ingest_workbooks(spark, medium_dir)
    manifest_df = streams.stream_ingest_workbooks(spark, medium_dir)
    valid_counts = collect_sorted_tuples(
        manifest_df.where("n_kept > 0"), "workbook_id", "n_kept"
    )
    assert valid_counts == collect_sorted_tuples(
        lines_df.groupBy("workbook_id").count()
    )
    assert manifest_df.where("n_rows != n_rejected + n_unattributed + n_kept").isEmpty()

    log_df = lines_df.withColumn("line_id", expr("workbook_id * 10000 + row_no"))
    raw_df = log_df.drop("revenue", "is_cancellation")
    pq.write_table(raw_df.toArrow(), tmp_path / "invoice_lines.parquet")
    expected = run_sql(preparation_sql.FEATURE_BACKFILL, tmp_path)
    assert_same_rows(preparation.workbook_backfill(spark, medium_dir), expected)
