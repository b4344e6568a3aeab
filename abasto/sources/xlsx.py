"""Parse a workbook's first sheet as cell text (Office Open XML, ECMA-376). Runs on executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse

# Built-in date and time number format IDs, and the maximum number of columns in a sheet.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_COLUMNS = 16_384

# Sheets with up to this many cells (about 30 MB) are buffered in memory on the first pass.
MAX_BUFFERED_CELLS = 500_000

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile(r"[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

SheetRow = tuple[int, list[str | None]]


def read_first_sheet(
    payload: bytes, held_cells: int = MAX_BUFFERED_CELLS
) -> Iterable[SheetRow]:
    """Return (row number, cells starting at column A) for each non-empty row.

    If a row number is duplicated, the last occurrence is kept. The sheet is parsed in full up
    front so that a corrupt file raises before any row is returned. Sheets with more than
    ``held_cells`` cells are then streamed row by row in a second pass.
    """
    buffered_rows = {}
    last_index_by_row = {}
    n_cells = 0
    max_row_no = 0
    for index, (row_no, cells) in enumerate(_iter_sheet_rows(payload)):
        if row_no <= max_row_no:
            last_index_by_row[row_no] = index
        max_row_no = max(max_row_no, row_no)
        n_cells = n_cells + len(cells)
        if n_cells <= held_cells:
            buffered_rows[row_no] = cells
    if n_cells <= held_cells:
        return list(buffered_rows.items())
    second_pass = enumerate(_iter_sheet_rows(payload))
    return (
        row
        for index, row in second_pass
        if last_index_by_row.get(row[0], index) == index
    )


def _iter_sheet_rows(payload: bytes) -> Iterator[SheetRow]:
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        workbook_part = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = fromstring(archive.read(workbook_part))
        part_paths = _read_relationships(archive, workbook_part)
        reader = _CellReader.open(archive, workbook, part_paths)
        sheet = workbook.find("{*}sheets/{*}sheet")
        (sheet_rel_id,) = (
            value for name, value in sheet.items() if name.endswith("}id")
        )

        row_no, row_tag = 0, reader.namespace + "row"
        for _, element in iterparse(archive.open(part_paths[sheet_rel_id])):
            if element.tag == row_tag:
                row_no = int(element.get("r", row_no + 1))
                if cells := reader.row(element):
                    yield row_no, cells
                element.clear()


@dataclass
class _CellReader:
    """Decodes cell values using the workbook's shared strings, date styles and date epoch."""

    namespace: str
    shared_text: list[str]
    date_styles: set[str]
    day_zero: datetime

    @classmethod
    def open(
        cls, archive: zipfile.ZipFile, workbook: Element, part_paths: dict
    ) -> _CellReader:
        def read_part(name: str) -> Element:
            exists = part_paths.get(name) in archive.namelist()
            return (
                fromstring(archive.read(part_paths[name]))
                if exists
                else Element("absent")
            )

        namespace = workbook.tag.removesuffix("workbook")
        properties = workbook.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        return cls(
            namespace,
            [_extract_text(item, namespace) for item in read_part("sharedStrings")],
            _find_date_styles(read_part("styles")),
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30),
        )

    def row(self, row: Element) -> list[str | None]:
        values, column = {}, 0
        for cell in row.findall(self.namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if value := self._value(cell):
                values[column] = value
        return [values.get(column) for column in range(1, max(values, default=0) + 1)]

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self.namespace + "is")
            return None if item is None else _extract_text(item, self.namespace)
        raw_value = cell.findtext(self.namespace + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self.shared_text[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d" or (
            cell_type == "n" and cell.get("s", "0") in self.date_styles
        ):
            return self._date(raw_value, is_serial=cell_type == "n")
        return _unescape(raw_value)

    def _date(self, raw_value: str, is_serial: bool) -> str:
        try:
            if is_serial:
                timestamp = self.day_zero + timedelta(
                    seconds=round(float(raw_value) * 86_400)
                )
            else:
                timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
        except (ValueError, OverflowError):
            return raw_value
        return timestamp.isoformat(" ", "seconds").removesuffix(" 00:00:00")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", name + ".rels")
    targets = {}
    for rel in (
        fromstring(archive.read(rels_path)) if rels_path in archive.namelist() else ()
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            _DATE_LETTERS.search(format_code)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _extract_text(item: Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic guides."""
    fragments = (
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )
    return _unescape("".join(fragments))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    if number > _MAX_COLUMNS:
        raise ValueError(f"cell {address} lies outside any sheet")
    return number
