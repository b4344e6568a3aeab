"""Heuristic quality filters, applied as a cascade that short-circuits on the first failed rule.

Each rule's cost and rejection rate are estimated on a sample. For independent rules, descending
order of rejections per second minimizes the total cost. The order never affects whether a document
is kept.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from abasto.llm.batches import add_columns_from_text
from abasto.llm.corpus import bounded_sample
from abasto.llm.stop_words import STOP_WORDS
from abasto.session import repartition_across_cores

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_BULLETS = tuple(bullet.encode() for bullet in "-*•‣◦")
_ELLIPSES = (b"...", "…".encode())
_LETTER = re.compile(r"[^\W\d_]")


class DocumentMetrics(dict):
    """Metrics for a document's ``text``. Each entry of ``METRICS`` is computed lazily and cached."""

    def __missing__(self, name: str) -> Any:
        self[name] = METRICS[name](self)
        return self[name]


def _count_bytes(data: bytes, byte_values: bytes) -> int:
    return len(data) - len(data.translate(None, byte_values))


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})


def _count_non_alpha_words(words: list[bytes]) -> int:
    candidates = (word for word in words if not word.isalpha())
    return sum(not _LETTER.search(word.decode()) for word in candidates)


# Words and lines are UTF-8 bytes, so they are split on ASCII whitespace only.
METRICS: dict[str, Callable[[DocumentMetrics], Any]] = {
    "utf8": lambda m: m["text"].encode(),
    "words": lambda m: m["utf8"].split(),
    "lines": lambda m: [line for line in m["utf8"].split(b"\n") if line.strip()],
    "n_words": lambda m: len(m["words"]),
    "n_lines": lambda m: len(m["lines"]),
    "word_chars": lambda m: len(m["text"]) - _count_bytes(m["utf8"], _WHITE_SPACE),
    "n_symbols": lambda m: _count_bytes(m["utf8"], _SYMBOLS),
    "n_dup_lines": lambda m: m["n_lines"] - len(set(m["lines"])),
    "n_repeat_words": lambda m: _count_repeated_trigram_words(m["words"]),
    "n_upper_words": lambda m: sum(map(bytes.isupper, m["words"])),
    "n_letterless_words": lambda m: _count_non_alpha_words(m["words"]),
    "n_bullet_lines": lambda m: sum(
        line.lstrip().startswith(_BULLETS) for line in m["lines"]
    ),
    "n_cut_lines": lambda m: sum(
        line.rstrip().endswith(_ELLIPSES) for line in m["lines"]
    ),
    "n_stop_words": lambda m: len(STOP_WORDS.intersection(m["text"].lower().split())),
}


class QualityRule(NamedTuple):
    """A named predicate that returns True if a document should be rejected."""

    name: str
    rejects: Callable[[DocumentMetrics], bool]


# Most thresholds follow Rae et al. (2021), appendix A.
RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule("repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]),
    QualityRule(
        "repeated_lines", lambda m: m["n_dup_lines"] > max(2, 0.3 * m["n_lines"])
    ),
    QualityRule("symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    QualityRule(
        "word_length",
        lambda m: not 3 * m["n_words"] <= m["word_chars"] <= 10 * m["n_words"],
    ),
    QualityRule("shouting", lambda m: m["n_upper_words"] > 0.4 * m["n_words"]),
    QualityRule("few_letters", lambda m: m["n_letterless_words"] > 0.2 * m["n_words"]),
    QualityRule(
        "bullet_list", lambda m: m["n_bullet_lines"] > max(2, 0.9 * m["n_lines"])
    ),
    QualityRule(
        "cut_off_lines", lambda m: m["n_cut_lines"] > max(2, 0.3 * m["n_lines"])
    ),
    QualityRule("no_stop_words", lambda m: m["n_stop_words"] < 2),
)


class RuleEstimate(NamedTuple):
    """A rule's mean runtime per document and its rejection rate."""

    rule: QualityRule
    seconds: float
    rejection_rate: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejection_rate / max(self.seconds, 1e-9)


def estimate_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 2_000
) -> list[RuleEstimate]:
    """Profile each rule in isolation on at most ``sample_size`` documents.

    Estimates are sorted by rejections per second, descending. Ties keep their input order, so an
    empty DataFrame leaves the order unchanged.
    """

    def profile_rules(text: str) -> tuple[list]:
        trials = []
        for rule in rules:
            start_time = time.perf_counter()
            rejected = rule.rejects(DocumentMetrics(text=text))
            trials.append((time.perf_counter() - start_time, float(rejected)))
        return (trials,)

    sample = repartition_across_cores(
        bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id"), "doc_id"
    )
    schema = "trials array<struct<seconds: double, rejected: double>>"
    means = (
        add_columns_from_text(sample, "text", profile_rules, schema)
        .selectExpr("posexplode(trials) AS (rule, trial)")
        .groupBy("rule")
        .agg(avg("trial.seconds"), avg("trial.rejected"))
    )
    stats_by_rule = {index: stats for index, *stats in means.collect()}
    estimates = (
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    )
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def apply_rule_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in order, adding ``kept`` and ``rejected_by`` (the first failed rule).

    ``report`` lists counts from ``METRICS`` to add as columns for every document, including
    rejected ones. Null text is treated as empty and is therefore too short.
    """

    def evaluate_document(text: str) -> tuple:
        metrics = DocumentMetrics(text=text)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return *(metrics[name] for name in report), rejected_by is None, rejected_by

    schema = (
        "".join(f"{name} bigint, " for name in report)
        + "kept boolean, rejected_by string"
    )
    return add_columns_from_text(docs, "text", evaluate_document, schema)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Rank the rules on a sample, then run :func:`apply_rule_cascade` on each document's full text.

    ``kept`` never depends on the sample. If a document fails several rules, ``rejected_by`` names
    the highest-ranked one, which can vary with the measured timings.
    """
    ranked_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_size)
    ]
    return apply_rule_cascade(docs, ranked_rules, report)
