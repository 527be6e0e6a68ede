"""Reader for a workbook's first sheet as strings. Type casting and cleaning are left to Spark.

This module is pickled by value for the executors, so it imports only the standard library.
"""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_LARGEST_EXPONENT = 308


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each non-empty row's number and its cell values keyed by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        ns, sheet_part, strings_part = _locate_parts(archive)
        shared_strings = []
        if strings_part in archive.namelist():
            shared_strings = [
                _extract_text(item, ns)
                for item in _iter_elements(archive, strings_part, f"{ns}si")
            ]
        row_no = 0
        for row in _iter_elements(archive, sheet_part, f"{ns}row"):
            row_no = int(row.get("r", row_no + 1))
            cell_values, column = {}, 0
            for cell in row.findall(f"{ns}c"):
                column = (
                    _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                if (text := _get_cell_text(cell, ns, shared_strings)) is not None:
                    cell_values[column] = text
            if cell_values:
                yield row_no, cell_values


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str, str]:
    """Return the XML namespace, first sheet path (which can vary) and shared strings path."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (sheet_rel_id,) = [
        value for name, value in first_sheet.items() if name.endswith("}id")
    ]
    parts, strings_part = {}, "xl/sharedStrings.xml"
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        parts[relationship.get("Id")] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    return workbook.tag.removesuffix("workbook"), parts[sheet_rel_id], strings_part


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_column_number(letters: str) -> int:
    return (
        26 * _parse_column_number(letters[:-1]) + ord(letters[-1]) - ord("A") + 1
        if letters
        else 0
    )


def _extract_text(item: Element, ns: str) -> str:
    """Return the content of a plain or rich text item, excluding phonetic hints."""
    return "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )


def _get_cell_text(cell: Element, ns: str, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(f"{ns}is")
        return None if item is None else _extract_text(item, ns)
    value = cell.findtext(f"{ns}v")
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return (
        _normalize_number(value) if cell_type == "n" and not value.isdigit() else value
    )


def _normalize_number(value: str) -> str:
    """Format integers without a decimal point or exponent, so numeric and text IDs match."""
    try:
        number = Decimal(value)
    except InvalidOperation:
        return value
    is_integer = number.is_finite() and number == number.to_integral_value()
    return (
        str(int(number))
        if is_integer and number.adjusted() <= _LARGEST_EXPONENT
        else value
    )
