"""Helpers for keying corpus rows, joining results back to them and sampling for model fitting.

Operators work on narrow tables keyed by ``doc_id`` and a hash of the text. This composite key lets
results be joined back to their rows even when ids are null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from abasto.llm.batches import temp_column_name
from abasto.session import materialize

ROW_KEY = ("doc_id", "text_hash")

# Broadcast threshold for rows of a few numeric columns: about 40 MB as a hash table.
BROADCAST_ROWS = 500_000

_SAMPLE_HASH_RANGE = 1 << 62


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the row key and text columns."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` on the row key and add the columns returned by ``build_columns``.

    ``build_columns`` receives each row's result as a struct, which is null for unmatched rows.
    """
    result_col = temp_column_name()
    return (
        _join_on_row_key(docs, results, result_col, "left")
        .withColumns(build_columns(col(result_col)))
        .drop(result_col)
    )


def anti_join_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``keys``."""
    return _join_on_row_key(
        docs, materialize_keys(keys.select(*ROW_KEY)), temp_column_name(), "left_anti"
    )


def semi_join_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is in ``keys``."""
    return _join_on_row_key(
        docs, materialize_keys(keys.select(*ROW_KEY)), temp_column_name(), "left_semi"
    )


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table and broadcast it if small, to avoid shuffling text."""
    materialized = materialize(keys, "row-keys")
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def join_materialized(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup`` and join it on a single non-null integer ``key``.

    Materializing gives Spark size statistics. A small lookup is broadcast before ``df`` is
    shuffled, and as a dense map, whereas a null-safe key would take a full memory page on every
    executor. With a large lookup, skewed keys are still split.
    """
    return df.join(materialize(lookup, f"by-{key}"), key, how)


def bounded_sample(df: DataFrame, size: int, *hash_columns: str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``hash_columns``, reproducibly on any cluster.

    Rows are pre-filtered within each partition, so only about twice ``size`` reach a single task.
    """
    sample_hash = pmod(xxhash64(*hash_columns), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(size)
    )


def _join_on_row_key(
    docs: DataFrame, other: DataFrame, alias: str, how: str
) -> DataFrame:
    join_condition = expr(
        f"doc_id <=> {alias}.doc_id AND xxhash64(text) = {alias}.text_hash"
    )
    return docs.join(other.select(struct("*").alias(alias)), join_condition, how)
