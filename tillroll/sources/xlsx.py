"""Decode xlsx files inside Spark tasks."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"

# The file format uses 32-bit row numbers.
ROW_NUMBER_LIMIT = 2**32

# Maximum number of rows buffered in memory per sheet, and the decoder's output batch size.
BATCH_ROWS = 10_000

# Decoder output schema. Each sheet produces one summary row, with a null sheet_row and its headers as cells.
# Sheets of an accepted workbook also produce their data rows, with cells in the layout's column order.
DECODED_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "status": pa.string(),
        "accepted": pa.bool_(),
        "data_rows": pa.int64(),
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
)

# Exceptions the standard library raises for a corrupt, encrypted or non-xlsx file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's name, its 1-based header row, and the columns to extract.

    A sheet without columns is validated and counted, but yields no data rows. ``find_headers`` maps each column to
    one of the sheet's headers; without it, headers must match the column names exactly.
    """

    name: str
    header_row: int
    columns: tuple[str, ...]
    find_headers: Callable[[list[str]], Mapping[str, str]] | None = None


def decode_batches(
    layouts: Sequence[SheetLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with the ``DECODED_SCHEMA`` columns, in bounded batches; other columns are repeated."""
    for batch in batches:
        passthrough = batch.drop_columns("content")
        records = (
            (index, *record)
            for index, content in enumerate(batch.column("content"))
            for record in _decode(content.as_py(), layouts)
        )
        while chunk := list(islice(records, BATCH_ROWS)):
            indices, *columns = zip(*chunk)
            decoded = passthrough.take(list(indices))
            for field, values in zip(DECODED_SCHEMA, columns):
                decoded = decoded.append_column(field, pa.array(values, field.type))
            yield decoded


def _decode(content: bytes | None, layouts: Sequence[SheetLayout]) -> Iterator[tuple]:
    try:
        workbook = _Workbook(content or b"")
        tables = {
            layout: workbook.table(layout)
            for layout in layouts
            if layout.name in workbook.sheets
        }
    except _CORRUPT_FILE_ERRORS:
        yield from (
            (layout.name, UNREADABLE, False, None, None, None) for layout in layouts
        )
        return

    accepted = len(tables) == len(layouts)
    yield from (
        (layout.name, MISSING, False, None, None, None)
        for layout in layouts
        if layout not in tables
    )
    for layout, (header, row_count, rows) in tables.items():
        yield layout.name, OK, accepted, row_count, None, list(header.values())
        if accepted and layout.columns:
            indices = _resolve_column_indices(layout, header)
            yield from (
                (layout.name, OK, True, None, row_no, list(map(cells.get, indices)))
                for row_no, cells in rows
            )


def _resolve_column_indices(
    layout: SheetLayout, header: dict[int, str]
) -> list[int | None]:
    first_index = {text: column for column, text in reversed(header.items())}
    if layout.find_headers:
        first_index = {
            name: first_index[text]
            for name, text in layout.find_headers(list(header.values())).items()
        }
    return list(map(first_index.get, layout.columns))


class _Workbook:
    """An Office Open XML workbook reader that returns all cell values as strings."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._links("").values())["officeDocument"]
        relationships = self._links(workbook_part)
        self.sheets = {
            sheet.get("name"): relationships[rel_id][1]
            for sheet, _ in self._elements(workbook_part, "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        sst_part = dict(relationships.values()).get("sharedStrings")
        self.strings = (
            [_parse_rich_text(item, ns) for item, ns in self._elements(sst_part, "si")]
            if sst_part
            else []
        )

    def table(
        self, layout: SheetLayout
    ) -> tuple[dict[int, str], int, Iterable[tuple[int, dict[int, str]]]]:
        """Return the sheet's header in column order, the count of non-empty rows below it, and those rows.

        The whole sheet is parsed first, so corruption is detected before any row is emitted. A sheet too large to
        buffer is parsed again lazily as its rows are consumed.
        """
        part = self.sheets[layout.name]
        header = {}
        row_count = 0
        buffered_rows = []
        for row_no, cells in self._rows(part):
            if row_no == layout.header_row:
                header = dict(sorted(cells.items()))
            elif row_no > layout.header_row and cells:
                row_count += 1
                if row_count <= BATCH_ROWS:
                    buffered_rows.append((row_no, cells))
        lazy_rows = (
            (row_no, cells)
            for row_no, cells in self._rows(part)
            if row_no > layout.header_row and cells
        )
        return (
            header,
            row_count,
            buffered_rows if row_count == len(buffered_rows) else lazy_rows,
        )

    def _rows(self, part: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield row numbers and non-empty cells by column. A row or cell with no reference follows the previous one."""
        row_no = 0
        for row, ns in self._elements(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 <= row_no < ROW_NUMBER_LIMIT:
                raise ValueError(f"No sheet has a row {row_no}")
            column, cells = 0, {}
            for cell in row.findall(f"{ns}c"):
                cell_ref = cell.get("r")
                column = _parse_column_number(cell_ref) if cell_ref else column + 1
                if text := self._cell_text(cell, ns):
                    cells[column] = text
            yield row_no, cells

    def _cell_text(self, cell: ElementTree.Element, ns: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{ns}is")
            return None if inline is None else _parse_rich_text(inline, ns)
        value = cell.findtext(f"{ns}v")
        if value and cell_type == "s":
            return self.strings[int(value)]
        if value and cell_type == "n":
            return _normalize_number(value)
        if value and cell_type == "b":
            return "FALSE" if value == "0" else "TRUE"
        return value

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
        directory, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join("/", directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel, _ in self._elements(
                posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
            )
        }

    def _elements(
        self, part: str, name: str
    ) -> Iterator[tuple[ElementTree.Element, str]]:
        """Stream a part's ``name`` elements with their namespace, clearing each after use to free memory."""
        with self.archive.open(part) as stream:
            tag_suffix = "}" + name
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag_suffix):
                    yield element, element.tag.removesuffix(name)
                    element.clear()


def _parse_rich_text(item: ElementTree.Element, ns: str) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic hints."""
    text = "".join(
        element.findtext(f"{ns}t", "") for element in (item, *item.findall(f"{ns}r"))
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x00" in text
        else text
    )


def _normalize_number(stored: str) -> str:
    """Format a numeric cell as its shortest decimal string, with no exponent and no fractional part for integers."""
    if stored.isdigit():
        return stored.lstrip("0") or "0"
    return format(Decimal(repr(float(stored) + 0.0)).normalize(), "f")


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
