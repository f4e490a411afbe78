"""Build small xlsx files for the decoding tests. All contents, including the corrupt files, are synthetic."""

import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

from tillroll.sources.workbooks import SHEETS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [*ascii_uppercase, *[f"A{letter}" for letter in ascii_uppercase]]


def build_xlsx(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from a mapping of sheet names to row XML."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="{path}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for rel_type, path in targets
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'

    sheet_paths = {
        name: f"/xl/worksheets/part{9 - i}.xml" for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{path}"/>' for name, path in sheet_paths.items()
    )
    sheet_rels = [("worksheet", path) for path in sheet_paths.values()]
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("sharedStrings", "texts.xml"), *sheet_rels
        ),
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, rows in sheets.items():
        parts[sheet_paths[name][1:]] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(path), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(products=(), first=(), second=(), without=(), renamed=None) -> bytes:
    """Build a branch workbook with sheets and columns in reverse order, omitting those named in ``without``.

    ``renamed`` maps column names to replacement headers. Text cells rotate between shared strings, inline strings
    and rich text runs.
    """
    shared_strings = []

    def build_cell(address: str, value, string_format: int) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if string_format == 0:
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        runs = f"<r><rPr><b/></rPr><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        return f'<c r="{address}" t="inlineStr"><is>{runs if string_format == 1 else f"<t>{escape(value)}</t>"}</is></c>'

    def build_row(row_number: int, values) -> str:
        indexed_values = [
            (2 * i, value) for i, value in enumerate(values) if value is not None
        ]
        cells = [
            build_cell(
                f"{COLUMN_LETTERS[col_index]}{row_number}",
                value,
                (row_number + col_index) % 3,
            )
            for col_index, value in indexed_values
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheets = {"Notes": build_row(1, ["not read"])}
    for layout, records in reversed(list(zip(SHEETS, (products, first, second)))):
        columns = [name for name in reversed(layout.columns) if name not in without]
        headers = [(renamed or {}).get(name, name) for name in columns]
        table = [
            headers,
            *[[record.get(name) for name in columns] for record in records],
        ]
        rows = [
            build_row(row_number, values)
            for row_number, values in enumerate(table, start=layout.header_row)
        ]
        sheets[layout.name] = build_row(1, ["Title & <date>"]) + "".join(rows)
    return build_xlsx(
        {name: rows for name, rows in sheets.items() if name not in without},
        "".join(shared_strings),
    )


def drop(drop_id: int, content: bytes | None, day: int = 0) -> dict:
    received_at = datetime(2025, 1, 1) + timedelta(days=day)
    return {
        "drop_id": drop_id,
        "file_name": f"branch{drop_id}.xlsx",
        "received_at": received_at,
        "content": content,
    }


def make_invalid_drops() -> list[dict]:
    """Return invalid drops 91 to 95: null content, truncated file, non-zip file, malformed XML, and missing sheet."""
    malformed = build_xlsx({layout.name: "<row>" for layout in SHEETS})
    incomplete = make_workbook(
        [{"product_id": "from a rejected drop"}], without=["RETAIL DATA 2"]
    )
    contents = [None, make_workbook()[:300], b"not a workbook", malformed, incomplete]
    return [
        drop(drop_id, content, day=drop_id % 4)
        for drop_id, content in enumerate(contents, start=91)
    ]
