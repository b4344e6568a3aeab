"""Read and write CSV (RFC 4180, UTF-8), preserving commas, quotes, line breaks and whitespace."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import StructType

from abasto.extracts import EXTRACT_NAMES, ExtractSpec
from abasto.functions.sqltext import literal
from abasto.operators.casting import cast_columns
from abasto.operators.lookups import lookup_join, union_all
from abasto.session import (
    materialize,
    coalesce_by_size,
    repartition_across_cores,
    repartition_if_small,
)

IS_CSV = r"file_name RLIKE r'(?i)\.csv\z'"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\n]*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n"

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


class CsvFiles(NamedTuple):
    """A file listing, each file's header record, and all records as raw text and ``fields``."""

    files: DataFrame
    headers: DataFrame
    records: DataFrame


def split_records(uploads: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Split the extract's CSV uploads into records with ``record_no``, raw text and ``fields``.

    Spark's CSV reader only accepts paths, so binary payloads are parsed with SQL expressions.
    Headers and blank lines are skipped.
    """
    files = uploads.filter(f"kind = {literal(extract.name)} AND {IS_CSV}")
    decoded_expr = "make_valid_utf8(string(payload))"
    text_expr = rf"concat(trim(LEADING '{_BYTE_ORDER_MARK}' FROM {decoded_expr}), '\n')"
    records_expr = f"regexp_extract_all({text_expr}, {literal(_RECORD_PATTERN)})"
    record_expr = r"trim(TRAILING '\r' FROM line)"
    lines = (
        files.selectExpr(
            "file_id", "file_name", f"posexplode({records_expr}) AS (index, line)"
        )
        .selectExpr(
            "file_id",
            "file_name",
            "index + 1L AS record_no",
            f"{record_expr} AS record",
        )
        .filter("record_no > 1 AND record <> ''")
    )
    # File sizes may be skewed, so repartition the records before the expensive field parsing.
    return _with_fields(repartition_across_cores(lines, "file_id", "record_no"))


def read_folders(
    spark: SparkSession, paths: Mapping[str, str], file_glob: str = "*"
) -> CsvFiles:
    """List and read the files matching ``file_glob`` under each extract's path, including headers.

    Spark's reader streams each file, so there is no size limit. Blank lines are skipped and not
    numbered. ``file_id`` is assigned in the order of ``paths``, then by file path.

    As usual in Spark, files and folders whose names start with ``_`` or ``.`` are treated as
    markers or temporary output and are neither read nor listed.
    """
    if not paths or not set(paths) <= set(EXTRACT_NAMES):
        raise ValueError(
            f"Expected paths for some of {EXTRACT_NAMES}, got {tuple(paths)}"
        )
    scans = {
        kind: _read_raw_records(spark, str(path), file_glob)
        for kind, path in paths.items()
    }
    listing = [
        (kind, name) for kind, scan in scans.items() for name in _list_input_files(scan)
    ]
    files = spark.createDataFrame(
        [(file_id, *file) for file_id, file in enumerate(listing, 1)],
        "file_id bigint, kind string, file_name string",
    )
    files = materialize(files, "csv-listing")
    lines = union_all(
        coalesce_by_size(scan).withColumn("kind", lit(kind))
        for kind, scan in scans.items()
    )
    # Each file is read by a single task, so its records get consecutive IDs.
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    lines = materialize(indexed_lines, "csv-lines", "kind")
    file_offsets = lines.groupBy("kind", "file_name").agg(
        expr("min(place) - 1 AS start"), expr("min_by(record, place) AS header")
    )
    file_offsets = materialize(
        file_offsets.join(files, ["kind", "file_name"]), "csv-files"
    )
    headers = file_offsets.selectExpr(
        *files.columns, "1L AS record_no", "header AS record"
    )
    records = lookup_join(
        repartition_if_small(lines, "place"), file_offsets, "kind", "file_name"
    ).selectExpr(*files.columns, "place - start AS record_no", "record")
    return CsvFiles(files, _with_fields(headers), _with_fields(records))


def cast_records(records: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Cast records with the expected field count to the extract's schema, by position."""
    columns = [
        f"fields[{index}] AS {name}" for index, name in enumerate(extract.columns)
    ]
    valid_df = records.filter(f"size(fields) = {len(columns)}")
    return cast_columns(
        valid_df.selectExpr("file_id", "record_no", *columns), extract.types
    )


def find_malformed_records(records: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Return the records with too few or too many fields, with their raw text."""
    counted_df = records.withColumn("n_fields", size("fields")).drop("fields")
    return counted_df.filter(f"n_fields <> {len(extract.fields)}")


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write a new folder of CSV files with headers. Null and '' are both written as empty."""
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if "timestamp" in dtype
    }
    # Quote empty values in single-column output, or they would be skipped as blank lines.
    is_single_column = len(df.columns) == 1
    formatted_df = (
        df.select(concat_ws("", *df.columns))
        if is_single_column
        else df.withColumns(timestamp_casts)
    )
    renamed_df = formatted_df.toDF(
        *((headers or {}).get(column, column) for column in df.columns)
    )
    renamed_df.write.csv(
        path,
        emptyValue='""' if is_single_column else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output by column position, failing fast on malformed records."""
    return spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)


def _read_raw_records(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """Read the raw text of every record, regardless of its field count.

    The schema declares a single data column, so the reader returns any wider record verbatim in
    the corrupt record column.
    """
    scan = spark.read.csv(
        path,
        "only_field string, wider string",
        multiLine=True,
        columnNameOfCorruptRecord="wider",
        pathGlobFilter=file_glob,
        recursiveFileLookup=True,
        **_CSV_OPTIONS | {"header": False},
    )
    text_expr = (
        rf"trim(TRAILING '\r' FROM trim(LEADING '{_BYTE_ORDER_MARK}' FROM line))"
    )
    record_expr = f"""CASE
        WHEN line IS NULL THEN '""'
        WHEN wider IS NOT NULL OR line = '\\r' OR line LIKE '{_BYTE_ORDER_MARK}%' THEN {text_expr}
        ELSE concat('"', replace({text_expr}, '"', '""'), '"')
    END"""
    return (
        scan.withColumn("line", coalesce("wider", "only_field"))
        .selectExpr("input_file_name() AS file_name", f"{record_expr} AS record")
        .filter("record <> ''")
    )


def _list_input_files(scan: DataFrame) -> list[str]:
    """Return a scan's sorted file URIs, avoiding the per-file JVM calls of ``inputFiles``."""
    string_utils = scan.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    joined_uris = string_utils.join("\n", scan._jdf.inputFiles())
    return sorted(joined_uris.split("\n")) if joined_uris else []


def _with_fields(records: DataFrame) -> DataFrame:
    fields_expr = (
        f"regexp_extract_all(concat(record, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquote_expr = """IF(field LIKE '"%"',
        replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    split_expr = f"""IF(contains(record, '"'),
        transform({fields_expr}, field -> {unquote_expr}), split(record, ','))"""
    return records.selectExpr("*", f"{split_expr} AS fields")
