"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the corrupt files. Each column draws from a small pool of values,
so nulls, ties, duplicate keys and boundary values occur in most combinations.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from functools import cache

from abasto.extracts import EXTRACTS, HEADER_ALIASES, POSTINGS, ExtractSpec
from tests.support import AS_OF
from tests.workbook import to_sheet_rows, make_upload_row, build_workbook

KNOWN_REQUESTERS = [
    "ALOPEZR",
    "BDIAZ",
    "CRUIZB",
    "CRUIZA",
    "ÑANDU(T)",
    "TURNO DE NOCHE",
]

_DATES = [
    *(
        AS_OF - timedelta(days)
        for days in (-9, 0, 119, 120, 179, 180, 186, 360, 361, 720, 721)
    ),
    date(2020, 2, 29),
    date(2023, 9, 3),
    date(202, 5, 1),
    date(9999, 12, 31),
]
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    " é ",
    'say "hi", \\"x\\',
    "two\nlines",
    "dos\r\nend\r",
    "🔧",
    "ｚ",
]
_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "date": _DATES,
    "timestamp_ntz": [
        datetime(2023, 9, 3),
        datetime(2023, 9, 2, 23, 59, 59),
        datetime(2021, 1, 1, 12),
    ],
    "decimal(18,2)": ["0", "0.01", "0.05", "-0.05", "370", "1234.55", "99999999999.99"],
    "decimal(18,3)": ["0", "0", "-1", "0.001", "2", "7.5", "40"],
    "decimal(18,6)": ["0", "2", "-3", "3.7", "0.912345"],
}
_VALUES_BY_COLUMN = {
    "material": [
        *(
            "7",
            "007",
            "7.0",
            "7",
            "12",
            "123",
            "0",
            "000",
            "100",
            "A-1",
            "a-1",
            "7 ",
            "7.5",
            "7\n",
        ),
        *("", "nan", None, 'q"\\', "٧", "9" * 30, "10/7", "🔧", "ｚ"),
    ],
    "work_order": [
        "41",
        "0041",
        "42.00",
        *map(str, range(43, 70)),
        "Unknown",
        "CC-1",
        "",
        "nan",
    ],
    "req_no": range(1, 60),
    "req_item": [10, 20],
    "po_no": [1, 1, 2, 3, 4, 4500012345],
    "po_item": [10, 10, 310, 0],
    "req_po_item": [10, 10, 310, 0],
    "requester": [
        *(
            "alopezr",
            "ALOEPZR",
            "BDIAX",
            "CRUIZ",
            "ñandu(t)",
            "ing bdiaz",
            "noche de turno",
            "",
            " ",
        ),
        *(
            "ZZZZZZ",
            "ZZZZZY",
            "ZZZZYY",
            "strauß",
            "STRAUSS",
            "STRAUS",
            "taller de obras civiles",
        ),
        "taller de obra civil",
    ],
    "description": [
        *_TEXTS,
        "w x y z",
        "Z  Y\tX W",
        "v w x y z",
        "u w x y z",
        *"bcdefghijklmnop",
    ],
    "req_deletion_flag": ["True", "TRUE", " true", "False", "False", "False", "", "X"],
    "po_deletion_flag": ["L", "l", "S", "", None, None, None],
    "release_strategy": [0, 0, 1, 2, 3],
    "release_state": ["", "X", "X", "XX", "x", "XXX"],
    "currency": ["PEN", "PEN", "EUR", "USD", "USD", "GBP", "pen", ""],
    "declared_type": ["CRITICO", "NO CRITICO", "NO CRITICO", "no critico", "CRÍTICO"],
    "work_center": ["M1", ""],
    "equipment": [*_TEXTS, *map(str, range(30))],
    "rate_year": [2020, 2022, 2023, 2023, 2024],
    "rate_month": [0, 1, 1, 2, 6, 7, 9, 13],
}
_MALFORMED_VALUES = [
    *(
        "Unknown",
        "nan",
        "#N/A",
        "1,250.00",
        "2023-02-30",
        "00.00.0000",
        "2023-05-01 24:00:00",
        "-",
    ),
    *(
        " 12.7 ",
        "-12.7",
        "+.5",
        "5.",
        "4.500012345E9",
        "1e2",
        "0.0005",
        "-2.0005",
        "1E30",
        "12\n",
    ),
    *(
        "2147483648",
        "1d",
        "Infinity",
        " 2023-05-01 10:00:00 ",
        "2023-5-1",
        "2023-05-01T10:00:00",
    ),
]
_ROW_COUNTS = {
    "requisitions": 500,
    "postings": 500,
    "po_lines": 300,
    "critical_parts": 6,
    "stock": 25,
}


@cache
def awkward_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. The workbooks contain exactly the nine extracts' rows."""
    rng = random.Random(seed)
    tables = {
        extract.name: _generate_rows(rng, extract, _ROW_COUNTS.get(extract.name, 45))
        for extract in EXTRACTS
    }
    return {
        **tables,
        "requester_master": [
            {"user_id": name, "list_pos": 10 * n}
            for n, name in enumerate(KNOWN_REQUESTERS)
        ],
        "sheet_rows": _generate_sheet_rows(rng),
        "uploads": _generate_uploads(rng, tables),
    }


def _generate_rows(rng: random.Random, extract: ExtractSpec, count: int) -> list[dict]:
    def sample_value(column: str):
        choices = (
            _VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[extract.types[column]]
        )
        return None if rng.random() < 0.15 else rng.choice(choices)

    rows = [
        {column: sample_value(column) for column in extract.columns}
        for _ in range(count)
    ]
    rows += rng.choices(rows, k=count // 8)
    rng.shuffle(rows)
    return rows


def _headers(rng: random.Random, extract: ExtractSpec) -> dict[str, str]:
    """Return the extract's headers in random order, with some aliased and one unknown one added."""
    aliases = {
        standard: alias
        for alias, standard in HEADER_ALIASES.items()
        if rng.random() < 0.5
    }
    pairs = [
        (field.name, aliases.get(field.header, field.header))
        for field in extract.fields
    ]
    return dict(rng.sample([*pairs, ("plant", "Centro")], len(pairs) + 1))


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    def to_noisy_cell(value) -> str | None:
        return (
            rng.choice(_MALFORMED_VALUES)
            if rng.random() < 0.1
            else None if value is None else str(value)
        )

    records = []
    for file_id, extract in enumerate(EXTRACTS * 7):
        sheet = to_sheet_rows(
            extract, _generate_rows(rng, extract, 25), _headers(rng, extract)
        )
        header, defect_type = sheet[extract.layout.header_row], file_id // len(EXTRACTS)
        if defect_type == 0:
            header += ["", None, *header[-2:], header[-1], "SOLICITANTE"]
        elif defect_type == 1:
            header[-2:] = [name.strip().lower() for name in header[-2:]]
        elif defect_type == 2:
            del sheet[extract.layout.header_row]
        kind = "remarks" if defect_type == 3 and extract is POSTINGS else extract.name
        for row_number, cells in {**sheet, 90: [], 91: [None, ""], 92: ["x"]}.items():
            if row_number >= extract.layout.first_data_row and len(cells) > 2:
                cells = [to_noisy_cell(value) for value in cells][
                    : rng.choice([3, 99, 99, 99, 99])
                ]
            records.append(
                {
                    "file_id": file_id,
                    "kind": kind,
                    "sheet_row": row_number,
                    "cells": cells,
                }
            )
    return rng.sample(records, len(records))


def _generate_uploads(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    files = []
    for extract in EXTRACTS:
        rows = tables[extract.name]
        for batch_id, batch_rows in enumerate(
            (rows[: len(rows) // 2], rows[len(rows) // 2 :]), 1
        ):
            payload = build_workbook(
                to_sheet_rows(extract, batch_rows, _headers(rng, extract)),
                batch_id == 2,
            )
            files.append((extract.name, payload, f"{extract.name}.XLSX", batch_id))
    csv_buffer = io.StringIO()
    records = [
        POSTINGS.headers,
        ["too", "few"],
        *(row.values() for row in tables["postings"]),
    ]
    csv.writer(csv_buffer).writerows(records)
    files += [
        ("postings", csv_buffer.getvalue().encode("utf-8-sig"), "postings.CSV", 2),
        ("stock", files[0][1][:200], "cut off.xlsx", 3),
        ("stock", files[0][1], "wrong kind.xlsx", 3),
        ("stock", build_workbook({}), "blank.xlsx", 3),
        ("remarks", files[0][1], "unknown kind.xlsx", 3),
        ("stock", b"see the attachment", "stock.xlsx.txt", 4),
    ]
    timestamps = _VALUES_BY_TYPE["timestamp_ntz"]
    return [
        make_upload_row(
            n,
            kind,
            payload,
            file_name=name,
            batch_id=batch,
            uploaded_at=rng.choice(timestamps),
        )
        for n, (kind, payload, name, batch) in enumerate(files, 1)
    ]
