"""Left joins that add columns while preserving the row count."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from abasto.functions.sqltext import quoted
from abasto.operators import checks

log = logging.getLogger(__name__)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, null_safe: bool = False
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have at most one row per key.

    Null keys do not match unless ``null_safe`` is set. They are common, since services have no
    material and new requests have no order, so they are salted with ``src_row``, when present, to
    avoid partition skew.

    No broadcast hint is set: Spark broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions. Skew join optimization requires both sides to come directly from a
    shuffle, which is not the case for a freshly aggregated lookup joined with ``=``. Joining with
    ``<=>`` forces a separate shuffle. For the same reason, merge lookups that share a key with
    :func:`combine_lookups` instead of chaining joins.
    """
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    conditions = [f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()]
    if not null_safe:
        has_key = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
        conditions.append(has_key)
        if "src_row" in df.columns:
            conditions.append(
                f"IF({has_key}, 0, hash(src_row)) = int(_lookup_key_0 IS NULL)"
            )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        expr(" AND ".join(conditions)),
        "left",
    )
    return joined.drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_lookups(key: str, *lookups: DataFrame) -> DataFrame:
    """Merge lookups whose only common column is ``key``, so the large side is shuffled once."""
    unioned = union_all(lookups)
    value_cols = [quoted(column) for column in unioned.columns if column != key]
    return unioned.groupBy(key).agg(
        *(expr(f"max({column}) AS {column}") for column in value_cols)
    )


def with_membership_flag(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if ``key`` appears at least once in ``members``."""
    member_keys = members.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, member_keys, key).withColumn(flag_col, isnotnull(flag_col))


@dataclass(frozen=True)
class Lookup:
    """The ``columns`` to join from ``table`` on ``key``; ``name`` is used in logs and errors."""

    name: str
    table: DataFrame
    key: str
    columns: Sequence[str]


class GuardedJoinResult(NamedTuple):
    """The enriched rows and the reason each skipped lookup failed validation, in lookup order."""

    rows: DataFrame
    skipped: dict[str, str]


def guarded_join(
    df: DataFrame,
    lookups: Iterable[Lookup],
    on_violation: Literal["raise", "skip"] = "raise",
) -> GuardedJoinResult:
    """Apply lookups in order, validating each join key first.

    The key must exist on both sides, have the same type, and be unique in the lookup. A skipped
    lookup leaves its columns null. Missing lookup columns always raise an error; null keys in
    ``df`` only log a warning.
    """
    if on_violation not in ("raise", "skip"):
        raise ValueError(
            f"on_violation must be 'raise' or 'skip', not {on_violation!r}"
        )
    joined, skipped = df, {}
    for lookup in lookups:
        checks.require_columns(lookup.table, lookup.columns, lookup.name)
        try:
            _require_safe_join(joined, lookup)
        except checks.InputError as violation:
            if on_violation == "raise":
                raise
            log.warning("Skipping lookup %s: %s", lookup.name, violation)
            skipped[lookup.name] = str(violation)
            dtypes = dict(lookup.table.dtypes)
            joined = joined.withColumns(
                {c: lit(None).cast(dtypes[c]) for c in lookup.columns}
            )
        else:
            lookup_df = lookup.table.select(lookup.key, *lookup.columns).dropna(
                subset=[lookup.key]
            )
            joined = lookup_join(joined, lookup_df, lookup.key)
        _warn_on_null_keys(df if lookup.key in df.columns else joined, lookup)
    return GuardedJoinResult(joined, skipped)


def _require_safe_join(df: DataFrame, lookup: Lookup) -> None:
    key_type = dict(df.dtypes).get(lookup.key)
    if key_type is None:
        raise checks.KeyMismatchError(
            f"key {lookup.key} of {lookup.name} is absent from the rows"
        )
    checks.require_key_types(lookup.table, {lookup.key: key_type}, lookup.name)
    checks.require_unique(lookup.table, lookup.key, lookup.name)


def _warn_on_null_keys(df: DataFrame, lookup: Lookup) -> None:
    if lookup.key in df.columns and (
        null_count := checks.count_null_keys(df, lookup.key)
    ):
        log.warning(
            "%d rows have no %s to look up in %s", null_count, lookup.key, lookup.name
        )
