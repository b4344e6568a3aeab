"""Brute-force reference implementations of the library's optimized algorithms."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from itertools import combinations
from xml.dom import minidom


def words(text: str) -> list[str]:
    return sorted(word for word in re.split("[ \t\n\v\f\r]", text) if word)


@cache
def ratio(a: str, b: str) -> Fraction:
    if not a or not b:
        return Fraction(0)
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1]))
        prev_row = row
    return Fraction(200 * prev_row[-1], len(a) + len(b))


def partial_ratio(a: str, b: str) -> Fraction:
    best = Fraction(0)
    for short, long in ((a, b), (b, a)):
        if len(short) <= len(long):
            for start in range(-len(short), len(long)):
                best = max(best, ratio(short, long[max(start, 0) : start + len(short)]))
    return best


@cache
def score(a: str, b: str) -> Fraction:
    if not a or not b:
        return Fraction(0)
    token_weight = Fraction(95, 100)
    set_a, set_b = set(words(a)), set(words(b))
    shared = sorted(set_a & set_b)
    only_a = sorted(set_a - set_b)
    only_b = sorted(set_b - set_a)
    sorted_a = " ".join(words(a))
    sorted_b = " ".join(words(b))
    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    if length_ratio < Fraction(3, 2):
        texts = [" ".join(shared + rest) for rest in ([], only_a, only_b)]
        token_set_ratio = max(ratio(x, y) for x, y in combinations(texts, 2))
        return max(
            ratio(a, b),
            token_weight * ratio(sorted_a, sorted_b),
            token_weight * token_set_ratio,
        )
    partial_weight = Fraction(6 if length_ratio > 8 else 9, 10)
    partial_token_ratio = max(
        100 if shared else 0,
        partial_ratio(sorted_a, sorted_b),
        partial_ratio(" ".join(only_a), " ".join(only_b)),
    )
    return max(
        ratio(a, b),
        partial_weight * partial_ratio(a, b),
        token_weight * partial_weight * partial_token_ratio,
    )


def find_best_match(name: str | None, candidates: Sequence[str]) -> str | None:
    """Return the best candidate if it scores above 80, else None. Ties go to the first one."""
    if name is None or not candidates:
        return None
    best = max(candidates, key=lambda user_id: score(name, user_id))
    return best if score(name, best) > 80 else None


def groups(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_fuzzy_pairs(
    names: Iterable[str], threshold: int = 80
) -> list[tuple[str, str]]:
    return [(a, b) for a, b in combinations(names, 2) if ratio(a, b) > threshold]


def find_similar_pairs(
    texts: Iterable[str | None], threshold: str = "0.8"
) -> list[tuple]:
    token_sets = {
        text: set(words(text.upper())) for text in texts if text and words(text)
    }
    min_similarity, pairs = Fraction(threshold), []
    for a, b in combinations(sorted(token_sets), 2):
        n_shared = len(token_sets[a] & token_sets[b])
        n_union = len(token_sets[a] | token_sets[b])
        if n_shared and n_shared >= min_similarity * n_union:
            pairs.append((a, b, n_shared / n_union))
    return pairs


def parse_first_sheet(payload: bytes) -> dict[int, list[str | None]] | None:
    """Parse the first sheet of a simple workbook (up to 26 columns); return None if not a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(payload)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(payload))

    def find_elements(part: str, tag: str) -> list:
        name = "xl/" + part.removeprefix("/xl/")
        exists = name in archive.namelist()
        return (
            minidom.parseString(archive.read(name)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            t.data
            for element in node.getElementsByTagName(tag)
            for t in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        number_format = styles[int(cell.getAttribute("s") or 0)].getAttribute(
            "numFmtId"
        )
        if cell_type in ("s", "b"):
            return (shared_strings if cell_type == "s" else ["False", "True"])[
                int(raw_value)
            ]
        if raw_value and not cell_type and number_format in ("14", "22", "164"):
            timestamp = datetime(1899, 12, 30) + timedelta(float(raw_value), 0.5)
            return str(timestamp)[:19].replace(" 00:00:00", "")
        return raw_value

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    rows = {}
    for row in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        cells = {
            ord(cell.getAttribute("r")[0]) - 65: parse_cell(cell)
            for cell in row.childNodes
        }
        if width := max(
            (index + 1 for index, cell in cells.items() if cell), default=0
        ):
            rows[int(row.getAttribute("r"))] = [
                cells.get(n) or None for n in range(width)
            ]
    return rows
