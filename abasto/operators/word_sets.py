"""Exact similarity self-join of texts, using the Jaccard similarity of their word sets.

Texts with the same words are deduplicated into one set before comparison. Two small sets can only
be similar if one is the other minus a word, which an equi-join finds with no false positives.
Larger sets are joined on their rarest words (prefix filtering; Xiao et al., 2008), so frequent
words never become join keys.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.tiles import TILE_SIZE, tiled_join
from abasto.session import materialize


def find_similar_texts(
    df: DataFrame, column: str, threshold: float = 0.8, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all pairs of distinct texts with ``similarity`` >= ``threshold``.

    Each pair is ordered so that ``<column>_a`` < ``<column>_b``. Texts are tokenized on whitespace
    and compared in upper case.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    # Sets of at least this size can be similar while differing by more than one removed word.
    size_cutoff = math.ceil((1 + min_jaccard) / (1 - min_jaccard))

    words = r"sort_array(array_distinct(regexp_extract_all(upper(text), r'\S+', 0)))"
    texts = df.selectExpr(f"{column} AS text").filter(r"text RLIKE r'\S'").distinct()
    texts = texts.selectExpr(
        "text", f"{words} AS words", f"{_word_set_hash('words')} AS set_id"
    )
    texts = materialize(texts.selectExpr("*", "size(words) AS n"), "word-sets")
    sets = texts.select("set_id", "n", "words").distinct()

    duplicate_sets = texts.groupBy("set_id").count().filter("count > 1")
    set_pairs = union_all(
        [
            duplicate_sets.selectExpr("set_id AS a", "set_id AS b", "1D AS similarity"),
            _expand_leave_one_out_subsets(
                sets.filter(f"n < {size_cutoff}"), min_jaccard
            ),
            _find_large_set_pairs(sets, min_jaccard, size_cutoff, tile_size),
        ]
    )
    texts_a = texts.selectExpr("set_id AS a", "text AS text_a")
    with_text_a = tiled_join(set_pairs, texts_a, "a", tile_size)
    return (
        tiled_join(
            with_text_a,
            texts.selectExpr("set_id AS b", "text AS text_b"),
            "b",
            tile_size,
        )
        .filter("a <> b OR text_a < text_b")
        .selectExpr(
            f"least(text_a, text_b) AS {column}_a",
            f"greatest(text_a, text_b) AS {column}_b",
            "similarity",
        )
    )


def _expand_leave_one_out_subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with its leave-one-out subset ids; the next join drops those with no text."""
    subset_ids = (
        f"transform(words, word -> {_word_set_hash('array_remove(words, word)')})"
    )
    return sets.filter(f"n - 1 >= {_ceil_multiply('n', threshold)}").selectExpr(
        f"explode({subset_ids}) AS a", "set_id AS b", "(n - 1) / n AS similarity"
    )


def _find_large_set_pairs(
    sets: DataFrame, threshold: Fraction, cutoff: int, tile_size: int
) -> DataFrame:
    """Return the similar pairs whose larger set has at least ``cutoff`` words."""
    sets = sets.filter(f"n >= {math.ceil(cutoff * threshold)}")
    pairs = _candidates(sets, threshold, cutoff, tile_size)
    for side in ("a", "b"):
        words = sets.selectExpr(f"set_id AS {side}", f"words AS words_{side}")
        pairs = lookup_join(pairs, words, side)
    return (
        pairs.selectExpr(
            "a",
            "b",
            "size(array_intersect(words_a, words_b)) AS shared",
            "size(words_a) + size(words_b) - shared AS either",
        )
        .filter(f"shared >= {_ceil_multiply('either', threshold)}")
        .selectExpr("a", "b", "shared / either AS similarity")
    )


def _candidates(
    sets: DataFrame, threshold: Fraction, cutoff: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs that share a rare word and pass the bitmap and positional filters.

    The filters prune most false positives in the join. Each word flips one bit of its set's mask,
    so the Hamming distance of two masks is a lower bound on the number of differing words.
    """
    occurrences = sets.selectExpr("set_id", "n", "explode(words) AS word")
    rarest_first = (
        lookup_join(occurrences, occurrences.groupBy("word").count(), "word")
        .groupBy("set_id", "n")
        .agg(
            expr("sort_array(collect_list(struct(count, word))).word AS words"),
            expr("bit_xor(shiftleft(1L, hash(word) & 63)) AS mask"),
        )
    )

    def get_prefixes(side: str, fraction: Fraction) -> DataFrame:
        """Explode enough of each set's rarest words that any ``fraction`` of it includes one."""
        prefix = f"slice(words, 1, n - {_ceil_multiply('n', fraction)} + 1)"
        return rarest_first.selectExpr(
            "*", f"posexplode({prefix}) AS (at, word)"
        ).selectExpr(
            "word",
            f"set_id AS {side}",
            f"n AS n_{side}",
            f"n - at AS rest_{side}",
            f"mask AS mask_{side}",
        )

    # A higher fraction of the smaller set must overlap, so a shorter prefix is enough for it.
    overlap_ratio = threshold / (1 + threshold)
    smaller = get_prefixes("a", 2 * overlap_ratio)
    larger = get_prefixes("b", threshold).filter(f"n_b >= {cutoff}")
    min_overlap = _ceil_multiply("n_a + n_b", overlap_ratio)
    return (
        tiled_join(smaller, larger, "word", tile_size)
        .filter(f"bit_count(mask_a ^ mask_b) <= n_a + n_b - 2 * {min_overlap}")
        .filter(f"least(rest_a, rest_b) >= {min_overlap}")
        .filter("n_a < n_b OR (n_a = n_b AND a < b)")
        .select("a", "b")
        .distinct()
    )


def _word_set_hash(words: str) -> str:
    """Return SQL for a 128-bit hash of a sorted array of words."""
    return f"unhex(left(sha2(array_join({words}, ' '), 256), 32))"


def _ceil_multiply(count: str, factor: Fraction) -> str:
    """Return SQL for ``ceil(count * factor)`` using integer arithmetic."""
    numerator, denominator = factor.as_integer_ratio()
    return f"int((({count}) * {numerator}L + {denominator - 1}) div {denominator})"
