"""Test helpers for building small tables and comparing results with reference SQL."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from abasto.extracts import EXTRACT_NAMES
from abasto.queries import sql
from abasto.sources import store
from abasto.sources.tables import SCHEMAS
from tests import brute_force

AS_OF = date(2024, 1, 1)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. Dates may be given as strings and decimals as numbers."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(names, row)) for row in rows)), schema
    )


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Create the named input table. Omitted columns are null, and ``src_row`` starts at 1."""
    return spark.createDataFrame(_build_input_table(name, rows), SCHEMAS[name])


def extracts(spark: SparkSession, **rows: Sequence[Mapping]) -> dict[str, DataFrame]:
    """Create DataFrames for all nine extracts. Omitted extracts are empty."""
    return {name: table(spark, name, *rows.get(name, ())) for name in EXTRACT_NAMES}


def make_requester_master(spark: SparkSession, *user_ids: str) -> DataFrame:
    entries = (
        {"user_id": user_id, "list_pos": n} for n, user_id in enumerate(user_ids, 1)
    )
    return table(spark, "requester_master", *entries)


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of the input table ``name`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_input_table(name, rows), path)


def write_folder(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted_rows(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``rows`` has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffles(rows: DataFrame) -> list[tuple[str, list[str]]]:
    """Return the partitioning and input columns of each shuffle in the plan."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [(keys, re.findall(r"(\w+)#\d+", columns)) for columns, keys in exchanges]


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, (list, tuple)):
            return True, [sort_key(item) for item in value]
        return value is not None, (
            float(f"{value:.6e}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=sort_key)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


@cache
def corrections(folder: str) -> dict[str, str | None]:
    """Map each upper-cased requester in the folder's tables to its brute-force match, or None."""
    connection = duckdb.connect()
    master = connection.sql(
        f"FROM '{folder}/requester_master.parquet' ORDER BY list_pos"
    )
    master_ids = [row[0] for row in master.fetchall()]
    files = [
        f"{folder}/{name}.parquet" for name in ("requisitions", "po_lines", "postings")
    ]
    raw_names = connection.sql(
        f"SELECT DISTINCT requester FROM read_parquet({files})"
    ).fetchall()
    names = {name.upper() for (name,) in raw_names if name is not None}
    return {name: brute_force.find_best_match(name, master_ids) for name in names}


def get_sql_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Run the named SQL statement and return its rows, optionally selecting only ``columns``."""
    relation = database(folder).sql(sql.build_statement(name))
    return (relation.select(", ".join(columns)) if columns else relation).fetchall()


def get_sql_dtypes(folder: str, name: str) -> list[tuple[str, str]]:
    """Return the column names and Spark type names of the named SQL statement."""
    relation = database(folder).sql(sql.build_statement(name))
    types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    )
    return list(zip(relation.columns, types))


def assert_matches_sql(
    result: DataFrame, folder: str, name: str, extra_columns: bool = False
) -> None:
    """Assert that ``result`` matches the named SQL statement in column names, types and rows."""
    expected_dtypes = get_sql_dtypes(folder, name)
    if extra_columns:
        result = result.select([column for column, _ in expected_dtypes])
    assert result.dtypes == expected_dtypes
    assert_same_rows(result.collect(), get_sql_rows(folder, name))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-11
) -> None:
    """Assert multiset equality, with a float tolerance to allow for summation order."""

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
            if both_floats
            else a == b
        )

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        if len(row) != len(expected_row) or not all(
            map(values_match, row, expected_row)
        ):
            assert row == expected_row
    assert len(actual) == len(expected)


@contextmanager
def stopped_at(folder_name: str) -> Iterator[None]:
    """Simulate and expect a crash after writing ``folder_name`` but before marking it complete."""
    write_json = store.write_json

    def failing_write_json(spark: SparkSession, path: str, content: Mapping) -> None:
        if f"/{folder_name}" in path:
            raise OSError("simulated stop")
        write_json(spark, path, content)

    with patch.object(store, "write_json", failing_write_json):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def _build_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    has_src_row = "src_row" in SCHEMAS[name]
    rows = (
        {"src_row": n, **row} if has_src_row else row for n, row in enumerate(rows, 1)
    )
    return _to_arrow_table(SCHEMAS[name], rows)


def _to_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    types = dict(zip(arrow_schema.names, arrow_schema.types))

    def coerce(column: str, value):
        if value is not None and pa.types.is_decimal(types[column]):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_integer(types[column]):
            return int(value)
        if isinstance(value, str) and pa.types.is_date(types[column]):
            return date.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_timestamp(types[column]):
            return datetime.fromisoformat(value)
        return value

    records = [
        {column: coerce(column, value) for column, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
