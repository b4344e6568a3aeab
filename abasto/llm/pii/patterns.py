"""Regex detection and validation of PII in standard formats."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

# The patterns are written to run in linear time on very long runs of letters or digits.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labeled text range in code-point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and drop those that fail validation."""
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        matches = pattern.finditer(text)
        spans += (Span(kind, *match.span()) for match in matches if is_valid(match[0]))
    return sort_spans(spans)


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(char.isdigit() for char in match) <= 15
