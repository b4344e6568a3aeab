"""Fuzzy-match manually entered names against a reference list.

``known_names`` has the columns ``user_id`` and ``list_pos``. Only distinct spellings are scored, so
the cost scales with the cardinality of the input rather than its row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, isnotnull

from abasto.functions.similarity import name_similarity
from abasto.functions.sqltext import quoted
from abasto.operators.lookups import lookup_join
from abasto.operators.python_rows import map_rows
from abasto.session import repartition_across_cores

DEFAULT_THRESHOLD = 80.0
NAMES_PER_PAGE = 200
# Lists of up to this many pages are broadcast. Longer ones have enough pages for a shuffle join.
MAX_BROADCAST_PAGES = 500


def score_names(rows: DataFrame, column: str, known_names: DataFrame) -> DataFrame:
    """Return the ``score`` of every distinct spelling in ``column`` against every ``user_id``."""

    def score_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
        for spelling, user_ids, _ in pages:
            for user_id in user_ids:
                yield spelling, user_id, name_similarity(spelling, user_id)

    paged = _cross_join_pages(rows, column, known_names, _count_pages(known_names))
    return map_rows(
        paged, score_pages, f"{quoted(column)} string, user_id string, score double"
    )


def find_best_matches(
    rows: DataFrame,
    column: str,
    known_names: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the best ``user_id`` for each spelling that scores strictly above ``threshold``.

    Ties are broken by the smallest ``list_pos``.
    """

    def match_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
        for spelling, user_ids, positions in pages:
            best_score, match = threshold, None
            for user_id, position in zip(user_ids, positions):
                if (
                    score := name_similarity(spelling, user_id, floor=best_score)
                ) > best_score:
                    best_score = score
                    match = (spelling, user_id, position, score)
            if match:
                yield match

    n_pages = _count_pages(known_names)
    schema = f"{quoted(column)} string, user_id string, list_pos bigint, score double"
    matches = map_rows(
        _cross_join_pages(rows, column, known_names, n_pages), match_pages, schema
    )
    if n_pages == 1:
        return matches.select(column, "user_id")
    best_match = expr("min_by(user_id, struct(-score, list_pos)) AS user_id")
    return matches.groupBy(column).agg(best_match)


def apply_matches(rows: DataFrame, column: str, matches: DataFrame) -> DataFrame:
    """Add ``<column>_corrected`` and ``matched``. Unmatched spellings keep their original value."""
    joined = lookup_join(rows, matches.withColumnRenamed("user_id", "_match"), column)
    return joined.withColumns(
        {
            f"{column}_corrected": coalesce("_match", column),
            "matched": isnotnull("_match"),
        }
    ).drop("_match")


def _count_pages(known_names: DataFrame) -> int:
    return max(1, math.ceil(known_names.count() / NAMES_PER_PAGE))


def _cross_join_pages(
    rows: DataFrame, column: str, known_names: DataFrame, n_pages: int
) -> DataFrame:
    """Cross join distinct spellings with pages of names, so no task needs all of a long list."""
    pages = (
        known_names.dropna(subset=["user_id"])
        .groupBy(expr(f"pmod(hash(user_id), {n_pages}) AS page"))
        .agg(expr("array_sort(collect_list(struct(list_pos, user_id))) AS entries"))
    )
    if n_pages <= MAX_BROADCAST_PAGES:
        pages = broadcast(pages)
    page_numbers = expr(f"explode(sequence(0, {n_pages - 1}))")
    spellings = rows.select(column).dropna().distinct().withColumn("page", page_numbers)
    paged = repartition_across_cores(spellings, column, "page").join(pages, "page")
    return paged.select(column, "entries.user_id", "entries.list_pos")
