"""Read input tables from a folder of ``<name>.parquet`` files or directories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import (
    CRITICAL_PARTS,
    EXTRACT_NAMES,
    EXTRACTS,
    HEADER_ALIASES,
    STOCK,
    ExtractSpec,
)
from abasto.functions.sqltext import quoted
from abasto.operators.casting import cast_columns
from abasto.operators.checks import MissingColumnsError, require_columns
from abasto.session import run_concurrently, tune_session

# Row order is irrelevant in these extracts, so they have no src_row column.
UNORDERED_EXTRACTS = (STOCK, CRITICAL_PARTS)

SCHEMAS = {
    **{
        extract.name: ("" if extract in UNORDERED_EXTRACTS else "src_row bigint, ")
        + extract.schema
        for extract in EXTRACTS
    },
    "requester_master": "user_id string, list_pos bigint, work_center string",
    "sheet_rows": "file_id bigint, kind string, sheet_row bigint, cells array<string>",
    "uploads": (
        "file_id bigint, batch_id bigint, kind string, file_name string, "
        "uploaded_at timestamp_ntz, payload binary"
    ),
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns. A missing column raises instead of being read as nulls.

    This is the entry point for every query, so it also tunes the caller's session.
    """
    df = tune_session(spark).read.parquet(get_table_path(folder, name))
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    require_columns(df, columns, name)
    return df if df.columns == columns else df.selectExpr(*columns)


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, suitable for use as keyword arguments."""
    read_tasks = (partial(read_table, spark, folder, name) for name in names)
    return dict(zip(names, run_concurrently(spark, *read_tasks)))


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all nine extracts, keyed by name."""
    return read_tables(spark, folder, *EXTRACT_NAMES)


def read_requesters(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of known requesters from Parquet or from a ``.csv`` file with a header."""
    is_csv = path.lower().endswith(".csv")
    requesters = (
        spark.read.csv(path, header=True) if is_csv else spark.read.parquet(path)
    )
    require_columns(requesters, ["user_id", "list_pos"], path)
    return requesters.selectExpr("user_id", "bigint(list_pos) AS list_pos")


def standardize_columns(df: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Conform a table with raw ERP headers and inferred types to the extract's schema.

    Header aliases are accepted, IDs read as floats lose their trailing ``.0``, and invalid values
    become null. Other columns are dropped, except for ``src_row``.
    """
    aliases = HEADER_ALIASES if extract.uses_aliases else {}
    column_by_header = {
        aliases.get(column, column): column for column in reversed(df.columns)
    }
    if missing := [
        header for header in extract.headers if header not in column_by_header
    ]:
        raise MissingColumnsError(f"{extract.name} lacks the headers {missing}")
    dtypes = dict(df.dtypes)

    def cast_to_string(column: str) -> str:
        if dtypes[column] in ("float", "double"):
            # Avoid scientific notation: a plain cast would turn the code 10000031 into 1.0000031E7.
            return f"format_number(nanvl({quoted(column)}, NULL), '0.{'#' * 12}')"
        return f"string({quoted(column)})"

    order_columns = ["src_row"] if "src_row" in dtypes else []
    column_exprs = (
        f"{cast_to_string(column_by_header[field.header])} AS {field.name}"
        for field in extract.fields
    )
    return cast_columns(df.selectExpr(*order_columns, *column_exprs), extract.types)
