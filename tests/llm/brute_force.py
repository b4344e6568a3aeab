"""Pure-Python reference implementations of the exact corpus operators, sharing no library code."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def compute_min_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Minimize the largest shard size over all contiguous partitions, using dynamic programming."""
    best = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    prefix_sums = list(best)
    for _ in range(n_shards - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(best))
        ]
    return best[-1]


def line_dedup(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, deduplicated text, original line count, dropped line count) for each row."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or doc_id == max(doc_ids)

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_groups(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    """Compare all pairs and return (doc_id, shingle count, component id, degree) for each row."""
    shingles = [build_shingles(text, width) for _, text in rows]
    min_similarity = Fraction(threshold)
    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and n_shared >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(shingles[n]), component_ids[n], degrees[n])
        for n, row in enumerate(rows)
    ]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_phrase_matches(words: list[str], phrase: list[str], slop: int) -> list[tuple]:
    """Return (start, end, gap count) for each in-order match of the phrase within ``slop``."""
    matches = []
    for start in (n for n, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], 1))
        ends = [
            next((n for n, word in window if word == term), None) for term in phrase
        ]
        if ends[-1]:
            matches.append((start, start + ends[-1], ends[-1] - len(phrase)))
    return matches


def measure_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (doc_id, word count, matched word count, item ids, contaminated flag) for each row."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - 12, 1)) if words else ():
            windows[tuple(words[start : start + 13])].add(item_id)
    widths, result = set(map(len, windows)), []
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := windows.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return result


def compute_quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines, and words in repeated trigrams."""
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigram_offsets = defaultdict(list)
    for start in range(len(words) - 2):
        trigram_offsets[" ".join(words[start : start + 3])].append(start)
    starts = (
        start
        for offsets in trigram_offsets.values()
        if len(offsets) > 1
        for start in offsets
    )
    repeated_positions = {
        position for start in starts for position in range(start, start + 3)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
    )


def pattern_spans(text: str | None) -> list[tuple]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number: str) -> bool:
        weighted = "".join(
            str(int(digit) << n % 2) for n, digit in enumerate(reversed(number))
        )
        return sum(map(int, weighted)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(digits(v)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def source_audit(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    """Compare the term distributions of sources, given (lang, source, text) rows.

    Returns (lang, source, part, item, value, rank) tuples.
    """
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        tokens = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or "", source or ""].update(tokens)
        doc_freqs[lang or ""].update(set(tokens))

    def compute_distribution(lang: str, term_counts: Counter) -> dict[str, int]:
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocabulary
        }

    def divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    by_group = {
        group: compute_distribution(group[0], term_counts)
        for group, term_counts in counts.items()
    }
    result = []
    for (lang, source), p in by_group.items():
        peers = [name for other_lang, name in counts if other_lang == lang]
        q = compute_distribution(
            lang, Counter({t: sum(counts[lang, name][t] for name in peers) for t in p})
        )
        pairs = {
            o: sum(divergence(p[t], by_group[lang, o][t]) for t in p)
            for o in peers
            if o != source
        }
        overrepresented = {
            t: divergence(p[t], q[t])
            for t in p
            if counts[lang, source][t] and p[t] > q[t]
        }
        for part, values, top_k in (
            ("pair", pairs, None),
            ("term", overrepresented, 10),
        ):
            ranked = sorted(
                values.items(), key=lambda pair: (-pair[1], pair[0].encode())
            )[:top_k]
            result += [
                (lang, source, part, *pair, rank) for rank, pair in enumerate(ranked, 1)
            ]
    return result


def source_targets(
    sizes: dict, weights: dict, share: float = 1, max_copies: int = 3
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0)
    budget, uncapped = Fraction(share) * sum(sizes.values()), set(
        filter(weights.get, sizes)
    )
    while uncapped:
        scale = budget / sum(Fraction(weights[source]) for source in uncapped)
        targets |= {source: scale * Fraction(weights[source]) for source in uncapped}
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_copies * sizes[source] for source in over_cap}
        budget, uncapped = budget - sum(map(targets.get, over_cap)), uncapped - over_cap
    return {source: float(target) for source, target in targets.items()}


def fill_in_middle(
    doc_id: int | None,
    text: str | None,
    unit: str = "[A-Za-z]+|[^A-Za-z]",
    seed: int = 1,
) -> tuple:
    """Return (unit count, format, prefix length, middle length, output) using list slicing."""
    text = text or ""
    units = re.findall(unit, text)
    digest = sha256(
        (f"{seed}" if doc_id is None else f"{seed}:{doc_id}").encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:a], units[a:b], units[b:]))
    if hashes[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def filter_boilerplate_blocks(blocks: list[tuple], stop_words: frozenset) -> list[str]:
    """Return the non-boilerplate texts from (text, link characters, known boilerplate) blocks."""

    def classify_block(text: str, link_chars: int, is_boilerplate: bool) -> str:
        words = text.lower().split()
        density = sum(word in stop_words for word in words) / len(words)
        if is_boilerplate or link_chars > 0.3 * len(text):
            return "bad"
        if len(text) < 70:
            return "short"
        if density < 0.1:
            return "bad"
        return "good" if density >= 0.18 and len(text) >= 200 else "near"

    def find_nearest_label(side: list[str], ignored_labels: tuple) -> str:
        return next((label for label in side if label not in ignored_labels), "bad")

    labels = [classify_block(*block) for block in blocks]
    content_texts = []
    for index, label in enumerate(labels):
        sides = labels[:index][::-1], labels[index + 1 :]
        has_good_side = any(
            find_nearest_label(side, ("short", "near")) == "good" for side in sides
        )
        has_bad_side = any(
            find_nearest_label(side, ("short",)) == "bad" for side in sides
        )
        keep_by_label = {
            "good": True,
            "near": has_good_side,
            "short": has_good_side and not has_bad_side,
        }
        if keep_by_label.get(label):
            content_texts.append(blocks[index][0])
    return content_texts
