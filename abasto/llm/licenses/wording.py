"""Normalize license text and extract its claims: license names, versions and negations.

A similarity score cannot detect that a single word negates a notice or names a different license,
so passages that match a template are also validated against these claims.
"""

from __future__ import annotations

import re
from itertools import islice

# A license text usually identifies itself within this many leading words.
OPENING_WORDS = 40

_NUMBER = r"[0-9]+(?:\.[0-9]+)*"
_WORD_PATTERN = re.compile(rf"[^\W0-9_]+|{_NUMBER}")
_NON_SPACE_PATTERN = re.compile(r"\S+")

# Canonical forms of interchangeable spellings and words. Stop words map to "" and are dropped.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "non-commercial": "noncommercial",
    "share-alike": "sharealike",
    "&": " and ",
}
_LICENSED_SYNONYMS = (
    "available distributed offered provided published released shared".split()
)
_SYNONYMS = {
    **dict.fromkeys(
        "a an and conditions either of permissive terms the v version".split(), ""
    ),
    **dict.fromkeys(_LICENSED_SYNONYMS, "licensed"),
    **{f"{name}v": name for name in ("agpl", "gpl", "lgpl", "mpl")},
    "covered": "governed",
    "https": "http",
    "noderivs": "noderivatives",
    **{f"{number}.0": f"{number}" for number in range(10)},
}

# Keywords that distinguish related licenses.
_LICENSE_NAMES = """affero agpl apache attribution bsd cc cc0 gnu gpl isc lesser lgpl mit mozilla mpl nc nd
    noderivatives noderivs noncommercial sa sharealike""".split()
_LICENSE_NAME_PATTERN = re.compile(
    rf"\b({'|'.join(_LICENSE_NAMES)})(?=v?[0-9]|\b)"
    r"|\b(library(?=\W+general\b)|general(?=\W+public\b)|[0-9](?=\W?clause\b))"
)
_VERSION_SUFFIX = (
    rf"[\s,*#(_-]*(?:(?:version|v\.?)[\s*#]*)?({_NUMBER})(?![0-9]|\W?clause)"
)
_VERSION_PREFIX = (
    rf"\b(?!cc0\b)(?:{'|'.join(_LICENSE_NAMES)}|license|version|v\.?)|\bcc0\b"
)
_VERSION_PATTERN = re.compile(f"(?:{_VERSION_PREFIX}){_VERSION_SUFFIX}")
_NEXT_VERSION_PATTERN = re.compile(_VERSION_SUFFIX.replace(r"\s", " "), re.IGNORECASE)

_NEGATION = (
    r"(?:\b(?:not|never|neither|nor|cannot|no\s+longer|formerly|previously)|n['’]t)\b"
)
_NEGATIVE_SUBJECT = r"\b(?:no\s+part|nothing|none)\b"
_NEGATION_PATTERN = re.compile(f"{_NEGATION}|{_NEGATIVE_SUBJECT}")
_REST_OF_CLAUSE = r"(?:(?!\b(?:and|but|so)\b)[^.,;:!?|(\n])*"
_PRECEDING_NEGATION_PATTERN = re.compile(
    rf"{_NEGATION}(?:[\s*#/]+(?:available|be|been|being|yet|now|made|[a-z]+(?:ed|ly)))*[\s*#/]*\Z"
    rf"|{_NEGATION}{_REST_OF_CLAUSE}\Z"
    rf"|{_NEGATIVE_SUBJECT}[^.!?|\n]*\Z",
    re.IGNORECASE,
)
_CONTEXT_CHARS = 80


def normalize_words(text: str) -> list[str]:
    """Tokenize into canonical lowercase words and numbers, dropping punctuation and stop words."""
    words = _WORD_PATTERN.findall(_normalize_spelling(text))
    return list(filter(None, map(_SYNONYMS.get, words, words)))


def words_with_offsets(text: str) -> list[tuple[str, int, int]]:
    """Return each normalized word with the offsets of the whitespace-delimited token containing it."""
    return [
        (word, *match.span())
        for match in _NON_SPACE_PATTERN.finditer(text)
        for word in normalize_words(match[0])
    ]


def extract_opening(text: str, n_words: int = OPENING_WORDS) -> str:
    """Return the first ``n_words`` words, skipping comment markers and separator lines."""
    tokens = (match[0] for match in _NON_SPACE_PATTERN.finditer(text))
    return " ".join(islice(filter(_WORD_PATTERN.search, tokens), n_words))


def extract_claims(text: str) -> frozenset[str]:
    """Return the text's license names and versions (e.g. "v2.1"), plus "not" if it has a negation."""
    text = _normalize_spelling(text)
    names = (
        _SYNONYMS.get(name, name)
        for groups in _LICENSE_NAME_PATTERN.findall(text)
        for name in groups
        if name
    )
    versions = filter(_is_version, _VERSION_PATTERN.findall(text))
    claims = [*names, *(f"v{_SYNONYMS.get(version, version)}" for version in versions)]
    return frozenset([*claims, "not"] if _NEGATION_PATTERN.search(text) else claims)


def extract_name_compounds(text: str) -> set[str]:
    """The words that are hyphenated to a license's name, as in "MIT-0" or "BSD-3-Clause-Clear"."""
    tokens = (
        token
        for token in _normalize_spelling(text).split()
        if "-" in token and "/" not in token
    )
    compounds = (
        token for token in tokens if _LICENSE_NAME_PATTERN.match(token.lstrip("([\"'"))
    )
    return {word for compound in compounds for word in normalize_words(compound)}


def is_negated(text: str, start: int) -> bool:
    """Check whether the clause preceding ``start`` negates what follows."""
    return bool(
        _PRECEDING_NEGATION_PATTERN.search(text[max(start - _CONTEXT_CHARS, 0) : start])
    )


def is_followed_by_version(text: str, end: int) -> bool:
    """Check whether the sentence continues with a version number after ``end``."""
    match = text[end - 1] != "." and _NEXT_VERSION_PATTERN.match(
        text[end : end + _CONTEXT_CHARS]
    )
    return bool(match) and _is_version(match[1])


def _is_version(number: str) -> bool:
    """Check that the major version has at most two digits, ruling out years and postal codes."""
    return len(number.partition(".")[0]) <= 2


def _normalize_spelling(text: str) -> str:
    text = text.lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return text
