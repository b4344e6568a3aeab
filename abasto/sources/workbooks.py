"""Decode uploaded workbooks into raw sheet rows, parallelized by file."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from abasto.operators.python_rows import map_rows
from abasto.session import repartition_if_small
from abasto.sources.xlsx import read_first_sheet

IS_WORKBOOK = r"file_name RLIKE r'(?i)\.xlsx\z'"


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet. A corrupt file yields a single row with its ``error``."""
    workbooks = uploads.filter(IS_WORKBOOK).select(
        "file_id", "kind", "file_name", "payload"
    )
    schema = "file_id bigint, kind string, sheet_row bigint, cells array<string>, error string"
    return map_rows(repartition_if_small(workbooks, "file_id"), _decode, schema)


def get_readable_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded sheet rows from :func:`decode_workbooks` output."""
    return decoded_df.filter("error IS NULL").select(
        "file_id", "kind", "sheet_row", "cells"
    )


def get_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the corrupt files and their errors from :func:`decode_workbooks` output."""
    return decoded_df.filter("error IS NOT NULL").select("file_id", "error")


def _decode(workbooks: Iterator[tuple]) -> Iterator[tuple]:
    for file_id, kind, file_name, payload in workbooks:
        try:
            rows = read_first_sheet(payload)
        except MemoryError:
            raise
        except Exception as error:
            # Corruption raises a zip, zlib, XML, lookup or value error, depending on its location.
            yield file_id, kind, None, None, f"{file_name}: {type(error).__name__}: {error}"
        else:
            yield from (
                (file_id, kind, row_number, cells, None) for row_number, cells in rows
            )
