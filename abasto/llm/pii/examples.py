"""Labeled training examples for the PII tagger.

Hand-labeled texts are preferred. Without them, examples are generated from the corpus itself: the
regex patterns label what they can, and synthetic values in formats that the patterns miss are
injected into the text, along with hard negatives such as dates, prices, timestamps and hashes.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all, xxhash64

from abasto.llm.batches import sanitize_utf8
from abasto.llm.corpus import bounded_sample
from abasto.llm.pii.patterns import KINDS, Span, find_pattern_spans

# Template placeholders: # is a digit, N a number up to 255, M a number from 10 to 99, L a number
# with 5 to 22 digits but not 16 (a card's length), W a word, T a top-level domain, X four hex
# digits, H eight hex digits, B eight alphanumerics, and K a secret's key name. Braces delimit the
# PII when it is only part of the value.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.N@W#.W.T",
        "W_W##@W-W.T",
        "W[at]W.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "{N.N.N.N}:####", "N[.]N[.]N[.]N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## ### #######",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0#### ######",
    ),
    "secret": (
        'K = "{HHHHH}"',
        'W_K = "{HHHH}"',
        "K={BBBB}",
        "K={HHHH}",
        "K: '{BBB}'",
        "W_K: {BBBBB}",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "#",
    "N",
    "####",
    "######",
    "########",
    "#.#",
    "N.##",
    "N,###.##",
    "#,###,###",
    "$N",
    "N%",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "####-####",
    "N-N",
    "(####)",
    "[N]",
    "N N",
    "#.N.#",
    "v#.#.N",
    "W#",
    "@W",
    "W.W",
    "W-W",
    "W_W",
    "www.W.T",
    "https://W.T/W/N",
    "WWWW",
    "(W)",
    '"W"',
    "W = N",
    'W = "W"',
    "W: W",
    "W's",
    "W?",
    "W;",
    "+N",
    "W.W.W",
    "K",
    "K: W",
    "K=N",
)
# Negatives similar in length to PII: timestamps, number lists, hashes, tracking and product numbers.
LONG_HARD_NEGATIVE_FORMATS = (
    "L",
    "L",
    "L",
    "L",
    "W L",
    "#.L",
    "####-##-## ##:##:##",
    "M M M M M",
    "M M M M",
    "N N N N N N",
    "M, M, M, M",
    "HHHHH",
    "HHHH",
    "HHHHHHHH",
    "H-X-X-X-HX",
    "1Z###AA###########",
    "AC#########US",
    "978-#-##-######-#",
)

_PASSAGE_PATTERN = r"(?s).{1,200}(?:\s|$)"
_POSSIBLE_PII_PATTERN = re.compile(r"(?<!\S)\S*[0-9@]\S*")
_NON_PII_LENGTHS = (*range(5, 16), *range(17, 23))
_SECRET_NAMES = ("token", "key", "secret", "password", "apikey")
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "de",
    "fr",
    "es",
    "io",
    "co.uk",
    "info",
)


class LabeledExample(NamedTuple):
    """A text and all of its PII spans."""

    text: str
    spans: Sequence[Span]


def labelled_sample(
    labeled_df: DataFrame, sample_size: int = 10_000
) -> list[LabeledExample]:
    """Collect up to ``sample_size`` short texts with their ``spans`` (kind, start and end)."""
    rows = bounded_sample(
        labeled_df.select("text", "spans").dropna(), sample_size, "text"
    ).collect()
    return [
        LabeledExample(text, [Span(s.kind, s.start, s.end) for s in spans])
        for text, spans in rows
    ]


def planted_examples(
    docs: DataFrame, sample_size: int = 1_000, n_examples: int = 5_000, seed: int = 0
) -> list[LabeledExample]:
    """Generate ``n_examples`` labeled examples by injecting synthetic PII into passages.

    The passages are about 200 characters long and come from ``sample_size`` sampled documents.
    """
    passages_col = regexp_extract_all(sanitize_utf8("text"), lit(_PASSAGE_PATTERN), 0)
    passages = (
        bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id")
        .select(explode(passages_col).alias("text"))
        .orderBy(xxhash64("text"))
        .take(n_examples)
    )
    return generate_examples([row.text for row in passages], n_examples, seed)


def generate_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[LabeledExample]:
    """Inject labeled PII into the passages, reusing them with new values if there are too few."""
    rng = Random(seed)
    return [
        _inject_pii(passage, rng)
        for passage in islice(cycle(passages or [""]), n_examples)
    ]


def _inject_pii(passage: str, rng: Random) -> LabeledExample:
    # Drop tokens with a digit or @: those the patterns miss may still be PII and would be mislabeled.
    words = _POSSIBLE_PII_PATTERN.sub("", passage).split(" ")
    vocabulary = [word.lower() for word in words if word.isalpha()] or ["name"]
    tokens = [(_random_uppercase(word, rng), None) for word in words]
    detected = [
        (f"{{{passage[start:end]}}}", kind)
        for kind, start, end in find_pattern_spans(passage)
    ]
    templates = [
        (rng.choice(PII_FORMATS[kind]), kind) for kind in rng.choices(KINDS, k=4)
    ]
    negatives = rng.choices(HARD_NEGATIVE_FORMATS, k=5) + rng.choices(
        LONG_HARD_NEGATIVE_FORMATS, k=3
    )
    templates += [(template, None) for template in negatives]
    for token in detected + [
        (generate_random_value(template, vocabulary, rng), kind)
        for template, kind in templates
    ]:
        tokens.insert(rng.randint(0, len(tokens)), token)

    text, spans = "", []
    for token, kind in tokens:
        if kind:
            prefix, value, suffix = re.split(
                "[{}]", token if "{" in token else f"{{{token}}}"
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            token = prefix + value + suffix + re.search(r"\W*$", rng.choice(words))[0]
        text += token + " "
    return LabeledExample(text[:-1] + " " * rng.choice((0, 0, 0, 0, 0, 1, 30)), spans)


def generate_random_value(template: str, vocabulary: Sequence[str], rng: Random) -> str:
    """Fill the template's placeholders with random values, drawing words from ``vocabulary``."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "L": lambda: "".join(
            rng.choices(string.digits, k=rng.choice(_NON_PII_LENGTHS))
        ),
        "M": lambda: str(rng.randrange(10, 100)),
        "N": lambda: str(rng.randrange(256)),
        "W": lambda: rng.choice(vocabulary),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "K": lambda: rng.choice(_SECRET_NAMES),
        "X": lambda: f"{rng.getrandbits(16):04x}",
        "H": lambda: f"{rng.getrandbits(32):08x}",
        "B": lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=8)),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    return _random_uppercase(value, rng)


def _random_uppercase(text: str, rng: Random) -> str:
    return text.upper() if rng.random() < 0.1 else text
