"""Checks on columns and keys, made before a join can go wrong."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from abasto.functions.sqltext import quoted


class InputError(ValueError):
    """An input cannot be processed as it is. The message names what to repair."""


class MissingColumnsError(InputError):
    """A table or sheet lacks required columns."""


class KeyMismatchError(InputError):
    """A join key is absent from one side or has different types."""


class DuplicateKeyError(InputError):
    """A key that should be unique occurs more than once."""


def require_columns(table: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Stop unless ``table`` has all ``columns``. Starts no job."""
    present = set(table.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def require_key_types(
    table: DataFrame, types: Mapping[str, str], table_name: str
) -> None:
    """Stop unless ``table`` has these keys with exactly these types. Starts no job."""
    found = dict(table.dtypes)
    for key, expected in types.items():
        if found.get(key) != expected:
            actual = found.get(key, "absent")
            raise KeyMismatchError(
                f"key {key} of {table_name} is {actual} but must be {expected}"
            )


def require_unique(table: DataFrame, key: str, table_name: str) -> None:
    """Stop if a non-null ``key`` occurs twice, even in otherwise equal rows."""
    if (
        not table.dropna(subset=[key])
        .groupBy(key)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise DuplicateKeyError(f"key {key} of {table_name} is not unique")


def count_null_keys(table: DataFrame, key: str) -> int:
    """The number of rows that no lookup by ``key`` can match."""
    return table.filter(isnull(key)).count()


def count_surplus_rows(table: DataFrame, key: str) -> int:
    """Rows minus distinct non-null keys: 0 exactly if ``key`` identifies every row."""
    return table.selectExpr(f"count(*) - count(DISTINCT {quoted(key)})").first()[0]


def find_duplicate_keys(
    table: DataFrame, keys: Sequence[str], order: str = "src_row"
) -> DataFrame:
    """The keys with several rows: how many, in how many versions, and the first and last."""
    content = ", ".join(
        quoted(column) for column in table.columns if column not in (*keys, order)
    )
    return (
        table.groupBy(*keys)
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count(DISTINCT struct({content})) AS n_versions"),
            expr(f"min({quoted(order)}) AS first_row"),
            expr(f"max({quoted(order)}) AS last_row"),
        )
        .filter("n_rows > 1")
    )
