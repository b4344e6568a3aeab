"""Helpers for building small .xlsx files in tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from xml.sax.saxutils import escape

from abasto.extracts import ExtractSpec

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 a number with a quoted unit.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_workbook_from_xml(
    sheet_data: str, shared_strings_xml: str = "", settings: str = ""
) -> bytes:
    """Build a workbook from raw XML.

    The first sheet is stored as sheet2.xml. sheet1.xml holds dummy data to catch readers that
    rely on file names for sheet order.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{entries}</Relationships>"

    def build_worksheet_xml(rows_xml: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>
            <sheet name="Data" sheetId="2" r:id="rId2"/>
            <sheet name="Decoy" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet_xml(
            '<row r="1"><c r="A1"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_worksheet_xml(sheet_data),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(rows: Mapping[int, Sequence], inline_text: bool = False) -> bytes:
    """Build a workbook from Python values keyed by row number. Supports at most 26 columns."""
    shared_strings: list[str] = []

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            text = "<t>" + escape(value, {"\r": "&#13;"}) + "</t>"
            if inline_text:
                return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
            shared_strings.append(f"<si>{text}</si>")
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, date):
            elapsed = datetime.fromisoformat(value.isoformat()) - datetime(1899, 12, 30)
            return (
                f'<c r="{address}" s="2"><v>{elapsed.total_seconds() / 86_400}</v></c>'
            )
        return f'<c r="{address}"><v>{value}</v></c>'

    sheet_data = ""
    for row_number, values in rows.items():
        cells = (
            build_cell_xml(f"{chr(65 + n)}{row_number}", v)
            for n, v in enumerate(values)
            if v is not None
        )
        sheet_data += f'<row r="{row_number}">{"".join(cells)}</row>'
    return build_workbook_from_xml(sheet_data, "".join(shared_strings))


def to_sheet_rows(
    extract: ExtractSpec,
    rows: Sequence[Mapping],
    headers: Mapping[str, str] | None = None,
) -> dict[int, list]:
    """Arrange rows in the extract's sheet layout.

    ``headers`` maps column names to header text, in sheet order.
    """
    headers = headers or dict(zip(extract.columns, extract.headers))
    layout = extract.layout
    padding = ["Material"] * layout.ignored_columns
    sheet = {
        row_number: ["banner", "text"] for row_number in range(1, layout.first_data_row)
    }
    sheet[layout.header_row] = padding + list(headers.values())
    for row_number, row in enumerate(rows, layout.first_data_row):
        sheet[row_number] = padding + [row.get(column) for column in headers]
    return sheet


def make_upload_row(file_id: int, kind: str, payload: bytes, **overrides) -> dict:
    """Build a row for the uploads table."""
    defaults = {
        "batch_id": 1,
        "file_name": f"{kind}.xlsx",
        "uploaded_at": "2023-06-01 08:00:00",
    }
    return {
        "file_id": file_id,
        "kind": kind,
        "payload": payload,
        **defaults,
        **overrides,
    }
