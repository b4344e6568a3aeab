"""Fuzzy-match manually entered requester names against the requester master list."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from abasto.functions.sqltext import literal
from abasto.operators import fuzzy
from abasto.operators.fuzzy import DEFAULT_THRESHOLD
from abasto.operators.lookups import lookup_join, union_all
from abasto.session import materialize


def score_requesters(
    tables: Iterable[DataFrame], requester_master: DataFrame
) -> DataFrame:
    """Score each name in ``tables`` against every known requester, for reviewing near misses."""
    return fuzzy.score_names(
        _union_requester_names(tables), "requester", requester_master
    )


def match_requesters(
    tables: Iterable[DataFrame],
    requester_master: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the best-matching ``user_id`` for each upper-cased name that passes ``threshold``."""
    return fuzzy.find_best_matches(
        _union_requester_names(tables), "requester", requester_master, threshold
    )


def materialize_matches(
    tables: Iterable[DataFrame],
    requester_master: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Materialize the matches so the planner knows their size and can avoid a shuffle join."""
    return materialize(
        match_requesters(tables, requester_master, threshold), "requester-matches"
    )


def with_corrected_requester(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``requester_corrected``. The ``requester`` column must already be upper-cased."""
    return fuzzy.apply_matches(rows, "requester", matches).drop("matched")


def correct_requesters(
    tables: Mapping[str, DataFrame],
    requester_master: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the upper-cased and the corrected requester name for every row of ``tables``."""
    matches = materialize_matches(tables.values(), requester_master, threshold)
    requester_names = union_all(
        table.selectExpr(
            f"{literal(name)} AS table_name", "src_row", "upper(requester) AS requester"
        )
        for name, table in tables.items()
    )
    return fuzzy.apply_matches(requester_names, "requester", matches)


def find_ambiguous_corrections(
    tables: Iterable[DataFrame],
    requester_master: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    margin: float = 5.0,
) -> DataFrame:
    """Return misspellings whose best match leads the runner-up by less than ``margin`` points.

    These corrections may attribute a purchase to the wrong person.
    """
    scores = score_requesters(tables, requester_master).filter(
        col("score") > threshold - margin
    )
    rank_window = Window.partitionBy("requester").orderBy(desc("score"), "list_pos")
    return (
        lookup_join(scores, requester_master.select("user_id", "list_pos"), "user_id")
        .withColumn("place", row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy("requester")
        .agg(
            expr("max(user_id) FILTER (WHERE place = 1) AS requester_corrected"),
            expr("max(score) AS score"),
            expr("max(user_id) FILTER (WHERE place = 2) AS runner_up"),
            expr("max(score) FILTER (WHERE place = 2) AS runner_up_score"),
        )
        .filter("requester <> requester_corrected")
        .filter((col("score") > threshold) & (expr("score - runner_up_score") < margin))
    )


def _union_requester_names(tables: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        table.selectExpr("upper(requester) AS requester") for table in tables
    )
