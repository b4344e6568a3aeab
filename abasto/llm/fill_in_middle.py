"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is tokenized into units, and two unit boundaries are sampled as split points. A per-row
regex, ``(unit{a})(unit{b-a})(rest)``, captures the prefix, middle and suffix in a single match, and
the replacement reorders them. Possessive quantifiers prevent backtracking, so matching takes
linear time and constant stack space for texts of any length.

The transformation uses only column expressions, so it needs no shuffle or Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from abasto.llm.batches import temp_column_name, sanitize_utf8

WORD_OR_SYMBOL = "[A-Za-z]+|[^A-Za-z]"
CHARACTER = "(?s:.)"
LINE = r"[^\n]*+\n|[^\n]+"

PLAIN = "plain"
PARTS = ("prefix", "middle", "suffix")
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that start each part. A token must not overlap itself or another token."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = [self.of(part) for part in PARTS]
        has_substring = any(inner in outer for inner, outer in permutations(tokens, 2))
        has_partial_overlap = any(
            first.endswith(second[:length])
            for first, second in product(tokens, repeat=2)
            for length in range(1, len(second))
        )
        if has_substring or has_partial_overlap:
            raise ValueError(
                f"sentinels that can overlap make the output ambiguous: {tokens}"
            )

    def of(self, part: str) -> str:
        return getattr(self, part)


def apply_fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    unit: str = WORD_OR_SYMBOL,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, ``form``, the training text ``output``, and the prefix and middle lengths.

    FIM is applied to ``percent`` of the documents, and ``spm_percent`` of those use the
    suffix-first (SPM) layout. Split points and form are derived from ``seed`` and ``doc_id``, so
    reruns are deterministic; change the seed for each epoch. ``unit`` is a Java regex without
    capturing groups, whose matches must be non-empty and cover the entire text. ``prefix_chars``
    and ``middle_chars`` are measured in code points.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain, and plain
    rows have null lengths. Equal split points produce an empty middle. Duplicate rows get identical
    results, and all rows with a null id share the same random values. Invalid UTF-8 bytes are
    replaced with U+FFFD. Long texts are not truncated, empty input returns an empty DataFrame, and
    existing columns with the same name as an output column are overwritten.
    """
    text_col = temp_column_name()
    hashes_col = temp_column_name()
    hashed_df = docs.withColumns(
        {
            text_col: coalesce(sanitize_utf8("text"), lit("")),
            hashes_col: _seeded_hashes(seed),
        }
    )
    text, hashes = col(text_col), col(hashes_col)

    is_plain = (text == "") | (hashes[2] % 100 >= percent)
    for part in PARTS:
        is_plain |= text.contains(sentinels.of(part))
    form = (
        when(is_plain, PLAIN)
        .when(hashes[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    annotated_df = hashed_df.withColumns(
        {"n_units": regexp_count(text, lit(unit)).cast("long"), "form": form}
    )

    split_points = [hashes[index] % (col("n_units") + 1) for index in (0, 1)]
    pattern = _build_split_pattern(
        unit, least(*split_points), F.abs(split_points[0] - split_points[1])
    )
    replacement = _select_by_form(
        col("form"), lambda layout: lit(_build_replacement(layout, sentinels))
    )
    output = when(col("form") == PLAIN, text).otherwise(
        regexp_replace(text, pattern, replacement)
    )
    length_cols = {
        f"{part}_chars": char_length(
            extract_part(part, "output", "form", sentinels)
        ).cast("long")
        for part in ("prefix", "middle")
    }
    return (
        annotated_df.withColumn("output", output)
        .withColumns(length_cols)
        .drop(text_col, hashes_col)
    )


def extract_part(
    part: str,
    output: str = "output",
    form: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Extract the prefix, middle or suffix, e.g. for a loss mask. Returns null for plain rows."""

    def extract_for_layout(layout: tuple[str, ...]) -> Column:
        segment = col(output)
        next_parts = layout[layout.index(part) + 1 :]
        if next_parts:
            segment = substring_index(segment, sentinels.of(next_parts[0]), 1)
        return substring_index(segment, sentinels.of(part), -1)

    return _select_by_form(col(form), extract_for_layout)


def restored(
    output: str = "output", form: str = "form", sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output and form columns."""
    parts = (extract_part(part, output, form, sentinels) for part in PARTS)
    return when(col(form) == PLAIN, col(output)).otherwise(concat(*parts))


def _seeded_hashes(seed: int) -> Column:
    """Derive four unsigned 32-bit integers from the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws(":", lit(int(seed)), "doc_id"), 256)
    hex_chunks = (substring(digest, 1 + 8 * index, 8) for index in range(4))
    return array(*(conv(chunk, 16, 10).cast("long") for chunk in hex_chunks))


def _build_split_pattern(unit: str, n_prefix: Column, n_middle: Column) -> Column:
    def capture_units(count: Column) -> Column:
        return concat(lit(f"((?:{unit}){{"), count.cast("string"), lit("}+)"))

    return concat(
        lit(r"\A"), capture_units(n_prefix), capture_units(n_middle), lit("((?s:.*+))")
    )


def _build_replacement(layout: tuple[str, ...], sentinels: Sentinels) -> str:
    """Build the regex replacement that emits the three capture groups in ``layout`` order."""
    escaped_tokens = (
        re.sub(r"[\\$0-9]", r"\\\g<0>", sentinels.of(part)) for part in layout
    )
    return "".join(
        f"{token}${PARTS.index(part) + 1}"
        for token, part in zip(escaped_tokens, layout)
    )


def _select_by_form(
    form: Column, build_expr: Callable[[tuple[str, ...]], Column]
) -> Column:
    return coalesce(
        *(when(form == name, build_expr(layout)) for name, layout in LAYOUTS.items())
    )
