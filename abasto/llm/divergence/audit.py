"""Spark stages of the divergence audit: term counting, count matrix tiling and ranking.

Sources are compared within a language, over the terms that meet a minimum document frequency. A
term with ``count`` of a source's ``N`` occurrences, in a vocabulary of size ``V``, has the share
``p = 1 + floor(1e9 * (count + 2) / (N + 2 * V))``. The divergence between two shares is
``floor((p - q)**2 / (p + q))``. Integer arithmetic keeps the results independent of partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from abasto.llm.divergence.levels import (
    SHARE_SCALE,
    SMOOTHING,
    CountPanel,
    pairwise_divergences,
)
from abasto.llm.divergence.terms import (
    GROUP_COLUMNS,
    select_filled_strings,
    partial_term_counts,
)
from abasto.operators.lookups import lookup_join, union_all
from abasto.session import (
    materialize,
    materialize_with_cleanup,
    repartition_across_cores,
)

MIN_DOCUMENTS = 10
TILE_TERMS = 1 << 14
PANEL_SOURCES = 32

_TILE_KEY = ("lang", "band", "low_panel", "high_panel")
_PAIR_SCHEMA = "lang string, source string, item string, value bigint"


class TermProfiles(NamedTuple):
    """Materialized counts of the terms that meet the minimum document frequency.

    ``counts`` has one row per observed (lang, source, term), with its count ``n`` and the term's
    language-wide count ``lang_n``. ``groups`` has one row per (lang, source), with its smoothed
    ``total`` and the language's ``lang_total``, ``n_terms`` and ``n_sources``.
    """

    counts: DataFrame
    groups: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = 10,
    tile_terms: int = TILE_TERMS,
    panel_sources: int = PANEL_SOURCES,
) -> DataFrame:
    """Return ``part``, ``item``, ``value`` and ``rank`` rows for each ``lang`` and ``source``.

    Part ``pair`` comes from :func:`source_divergences` and part ``term`` from
    :func:`distinctive_terms`. Rows are ranked by descending value, with ties broken by the item's
    UTF-8 bytes.

    A null text, language or source is treated as an empty string. Sources with no terms are still
    included, and all divergences are 0 in a language where no term reaches ``min_documents``. Every
    row counts as a document, including duplicates. Texts are never truncated, no other columns are
    read, and empty input returns no rows.
    """

    def build_report() -> DataFrame:
        profiles = term_profiles(docs, min_documents)
        parts = {
            "pair": source_divergences(profiles, tile_terms, panel_sources),
            "term": distinctive_terms(profiles, top_terms),
        }
        report = union_all(
            df.withColumn("part", lit(part)) for part, df in parts.items()
        )
        return report.select(*GROUP_COLUMNS, "part", "item", "value", "rank")

    return materialize_with_cleanup(docs.sparkSession, "source-audit", build_report)


def term_profiles(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> TermProfiles:
    """Count terms in one pass, keeping those in at least ``min_documents`` documents per language."""
    # Even the most frequent term has only one row per source and text slice, so a single shuffle
    # serves both aggregations.
    term_window = Window.partitionBy("lang", "term")
    counts = (
        partial_term_counts(docs)
        .repartition("lang", "term")
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.sum("n")).over(term_window).alias("lang_n"),
            F.sum(F.sum("n_documents")).over(term_window).alias("n_documents"),
            (F.min("source").over(term_window) == col("source")).alias("is_first"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    counts = materialize(counts.drop("n_documents"), "term-counts")

    groups = (
        union_all([select_filled_strings(docs, *GROUP_COLUMNS), counts])
        .groupBy(*GROUP_COLUMNS)
        .agg(expr("coalesce(sum(n), 0) AS n"), expr("count_if(is_first) AS n_first"))
    )
    groups = materialize(groups, "term-groups")
    lang_stats = groups.groupBy("lang").agg(
        expr("sum(n_first) AS n_terms"),
        expr("count(*) AS n_sources"),
        expr(f"sum(n + {SMOOTHING} * n_first) AS lang_total"),
    )
    group_stats = lookup_join(groups, lang_stats, "lang").selectExpr(
        *GROUP_COLUMNS,
        f"n + {SMOOTHING} * n_terms AS total",
        "lang_total",
        "n_terms",
        "n_sources",
    )
    return TermProfiles(
        counts.drop("is_first"), materialize(group_stats, "term-groups")
    )


def source_divergences(
    profiles: TermProfiles,
    tile_terms: int = TILE_TERMS,
    panel_sources: int = PANEL_SOURCES,
) -> DataFrame:
    """Compute each source's total divergence from every other source (``item``) in its language.

    Each language's count matrix is partitioned into bands of about ``tile_terms`` terms and panels
    of about ``panel_sources`` sources. A task holds one band of two panels in memory, regardless of
    the vocabulary size or the number of sources. Neither setting affects the result.
    """
    if tile_terms < 1 or panel_sources < 1:
        raise ValueError("tile_terms and panel_sources must be at least 1")
    groups = profiles.groups.selectExpr(
        "*",
        f"greatest(ceil(n_terms / {int(tile_terms)}), 1) AS n_bands",
        f"ceil(n_sources / {int(panel_sources)}) AS n_panels",
        "pmod(xxhash64(source), n_panels) AS panel",
    )
    cells = lookup_join(profiles.counts, groups, *GROUP_COLUMNS)
    cells = _replicate_to_tiles(
        cells, "pmod(xxhash64(term), n_bands)", "source", "term", "n"
    )
    members = _replicate_to_tiles(
        groups,
        "explode(sequence(0, n_bands - 1))",
        "source",
        "panel",
        "total",
        "n_terms",
    )
    divergences = (
        members.groupBy(*_TILE_KEY)
        .cogroup(cells.groupBy(*_TILE_KEY))
        .applyInArrow(_compute_tile_divergences, _PAIR_SCHEMA)
        .groupBy(*GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs = "stack(2, source, item, item, source) AS (source, item)"
    return _rank_items(divergences.selectExpr("lang", symmetric_pairs, "value"))


def distinctive_terms(profiles: TermProfiles, top_k: int = 10) -> DataFrame:
    """Return each source's ``top_k`` terms (``item``) most overrepresented relative to its language."""
    overrepresented = (
        lookup_join(profiles.counts, profiles.groups, *GROUP_COLUMNS)
        .withColumns(
            {
                "p": _scaled_share("n", "total"),
                "q": _scaled_share("lang_n", "lang_total"),
            }
        )
        .filter("p > q")
        .selectExpr(
            *GROUP_COLUMNS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
        )
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    return _rank_items(overrepresented).filter(col("rank") <= top_k)


def _scaled_share(count_col: str, total_col: str) -> Column:
    """Compute the smoothed share, using slower decimal arithmetic only on 64-bit overflow."""
    smoothed = f"({count_col} + {SMOOTHING})"
    decimal_fallback = (
        f"CAST({smoothed} AS decimal(20, 0)) * {SHARE_SCALE} div {total_col}"
    )
    return expr(
        f"1 + coalesce(try_multiply({smoothed}, {SHARE_SCALE}) div {total_col}, {decimal_fallback})"
    )


def _rank_items(items: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(desc("value"), "item")
    return items.withColumn("rank", row_number().over(rank_window))


def _replicate_to_tiles(df: DataFrame, band_expr: str, *columns: str) -> DataFrame:
    """Replicate each row for every panel pair that includes its panel, and repartition by tile."""
    tiled = (
        df.selectExpr("*", f"{band_expr} AS band")
        .selectExpr("*", "explode(sequence(0, n_panels - 1)) AS partner")
        .selectExpr(
            "lang",
            "band",
            "least(panel, partner) AS low_panel",
            "greatest(panel, partner) AS high_panel",
            *columns,
        )
    )
    return repartition_across_cores(tiled, *_TILE_KEY)


def _compute_tile_divergences(
    tile: tuple[pa.Scalar, ...], members: pa.Table, cells: pa.Table
) -> pa.Table:
    """Compute one band's partial divergence for each unordered source pair across two panels."""
    lang, band, low, high = (field.as_py() for field in tile)
    source_names = members["source"].combine_chunks()
    terms = cells["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary), len(source_names)), np.int64)
    columns = pc.index_in(cells["source"], source_names).to_numpy()
    counts[terms.indices.to_numpy(), columns] = cells["n"].to_numpy()

    totals = members["total"].to_numpy()
    sources = {
        panel: np.flatnonzero(members["panel"].to_numpy() == panel)
        for panel in (low, high)
    }
    panels = {
        panel: CountPanel(counts[:, idx], totals[idx]) for panel, idx in sources.items()
    }
    n_terms = members["n_terms"][0].as_py() if band == 0 else 0
    values = pairwise_divergences(panels[low], panels[high], n_terms)
    left_idx, right_idx = np.meshgrid(sources[low], sources[high], indexing="ij")
    pair_mask = (left_idx < right_idx) | (low != high)
    return pa.table(
        {
            "lang": pa.repeat(lang, int(pair_mask.sum())),
            "source": source_names.take(left_idx[pair_mask]),
            "item": source_names.take(right_idx[pair_mask]),
            "value": values[pair_mask],
        }
    )
