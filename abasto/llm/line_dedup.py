"""Deduplicate boilerplate lines, such as menus and disclaimers, across documents without Python UDFs."""

from __future__ import annotations

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from abasto.llm.corpus import ROW_KEY, select_key_and_text, join_results
from abasto.operators.lookups import lookup_join
from abasto.session import materialize, materialize_with_cleanup

# Use two independent hashes, since a single one would have collisions at a trillion lines.
_LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    with_counts: bool = True,
) -> DataFrame:
    """Remove common lines from ``text``, optionally adding ``n_lines`` (original) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A normalized line that has at least ``min_length`` characters and occurs in at least
    ``min_documents`` distinct documents is kept only in the one with the largest ``doc_id``.

    Null or empty text counts as one empty line and is returned as an empty string, as is text whose
    lines are all removed. Rows with the same id count as one document. Rows with a null id do not
    count toward the threshold, but still have common lines removed. The cost per text is linear in
    its length.
    """
    build_positions = partial(_find_dropped_positions, docs, min_documents, min_length)
    dropped_positions = materialize_with_cleanup(
        docs.sparkSession, "dropped-lines", build_positions
    )
    return join_results(
        docs,
        dropped_positions,
        lambda result: _rebuild_text_columns(result["positions"], with_counts),
    )


def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the key of each affected row and the ``positions`` of the lines to drop from it."""
    lines = materialize(_hash_lines(docs, min_length), "lines")
    # Both stages of a distinct count pre-aggregate before the shuffle, so no line becomes a hot key.
    common_lines = (
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    return (
        lookup_join(lines, common_lines, *_LINE_HASH_COLUMNS)
        .filter("n_documents IS NOT NULL AND NOT doc_id <=> keeper")
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("positions"))
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    trimmed_lines = transform(
        _split_lines(), lambda line: btrim(line, lit(string.whitespace))
    )
    return (
        select_key_and_text(docs)
        .select(*ROW_KEY, posexplode(trimmed_lines).alias("position", "line"))
        .filter(char_length("line") >= min_length)
        .withColumn("key", _ascii_lower(col("line")))
        .selectExpr(
            *ROW_KEY,
            "position",
            "xxhash64(key) AS hash_a",
            "xxhash64(1, key) AS hash_b",
        )
    )


def _rebuild_text_columns(
    dropped_positions: Column, with_counts: bool
) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per position.
    deduplicated_text = transform(array(_split_lines()), join_remaining_lines)[0]
    text = when(dropped_positions.isNotNull(), deduplicated_text).otherwise(
        coalesce("text", lit(""))
    )
    counts = {
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": zeroifnull(array_size(dropped_positions)).cast("long"),
    }
    return {"text": text} | (counts if with_counts else {})


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
