"""Per-tile set similarity join using set relations (Wang, Qin, Lin, Zhang, Chang, 2017).

Index-level skipping: each prefix token's inverted list is split into blocks by set size, and each
block is sorted by token position. Once an entry's position is too late to reach the required
overlap, the rest of its block is skipped.

Answer-level skipping: when a set is very similar to the previous one, its overlaps are updated
incrementally from the few tokens that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from abasto.llm.arrays import list_lengths, lengths_to_offsets, concat_ranges

LINKS_SCHEMA = "node bigint, n_links bigint, root bigint"

_BLOCK_STRIDE = 1 << 32
_TOKENS_PER_BATCH = 1 << 15


def min_overlap(size_a: int, size_b: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap two sets need to reach the Jaccard similarity threshold."""
    return -(
        -(size_a + size_b) * threshold.numerator // sum(threshold.as_integer_ratio())
    )


class BlockIndex:
    """Inverted index of prefix tokens, blocked by set size and sorted by position per block."""

    def __init__(
        self,
        prefixes: Sequence[np.ndarray],
        first_positions: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        lengths = np.array([len(prefix) for prefix in prefixes])
        set_ids = np.repeat(np.arange(len(prefixes)), lengths)
        tokens = np.concatenate(prefixes)
        positions = concat_ranges(first_positions, lengths)
        order = np.lexsort((positions, sizes[set_ids], tokens))
        self.n_sets = len(prefixes)
        self.owners = set_ids[order]
        tokens = tokens[order]
        entry_sizes = sizes[self.owners]
        is_block_start = (np.diff(tokens, prepend=-1) != 0) | (
            np.diff(entry_sizes, prepend=-1) != 0
        )
        self.block_starts = np.flatnonzero(is_block_start)
        self.block_tokens = tokens[is_block_start]
        self.block_sizes = entry_sizes[is_block_start]
        self.entry_keys = (np.cumsum(is_block_start) - 1) * _BLOCK_STRIDE + positions[
            order
        ]

    def probe(
        self, prefix: np.ndarray, first_position: int, size: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indexed sets and the first token shared with each."""
        first_blocks = np.searchsorted(self.block_tokens, prefix)
        n_blocks = np.searchsorted(self.block_tokens, prefix, "right") - first_blocks
        blocks = concat_ranges(first_blocks, n_blocks)
        prefix_positions = np.repeat(np.arange(len(prefix)), n_blocks)
        required_overlap = min_overlap(size, self.block_sizes[blocks], threshold)
        max_entry_keys = (
            blocks * _BLOCK_STRIDE + self.block_sizes[blocks] - required_overlap
        )
        n_read = (
            np.searchsorted(self.entry_keys, max_entry_keys, "right")
            - self.block_starts[blocks]
        )
        n_read[first_position + prefix_positions > size - required_overlap] = 0
        set_ids = self.owners[concat_ranges(self.block_starts[blocks], n_read)]
        first_match = np.full(self.n_sets, len(prefix))
        np.minimum.at(first_match, set_ids, np.repeat(prefix_positions, n_read))
        candidates = np.flatnonzero(first_match < len(prefix))
        return candidates, prefix[first_match[candidates]]


class IncrementalOverlaps:
    """Incrementally computes the overlap of successive probe sets with all indexed sets."""

    def __init__(self, sets: Sequence[np.ndarray], n_tokens: int) -> None:
        self.holders = np.zeros((n_tokens, (len(sets) + 7) // 8), np.uint8)
        for index, tokens in enumerate(sets):
            self.holders[tokens, index // 8] |= 0x80 >> index % 8
        self.overlaps = np.zeros(len(sets), np.int32)
        self.previous = np.zeros(0, np.int32)
        self.turn = 0
        self.last_turn_with = np.full(n_tokens, -1, np.int32)

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Return how many of ``tokens`` each indexed set contains."""
        added = tokens[self.last_turn_with[tokens] != self.turn]
        self.turn += 1
        self.last_turn_with[tokens] = self.turn
        removed = self.previous[self.last_turn_with[self.previous] != self.turn]
        if len(added) + len(removed) < len(tokens):
            self.overlaps = self.overlaps + self._count(added) - self._count(removed)
        else:
            self.overlaps = self._count(tokens)
        self.previous = tokens
        return self.overlaps

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        counts = np.zeros_like(self.overlaps)
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            bitmaps = self.holders[tokens[start : start + _TOKENS_PER_BATCH]]
            counts += np.unpackbits(bitmaps, axis=1, count=len(counts)).sum(
                axis=0, dtype=np.int32
            )
        return counts


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the tile's ``probing`` sets with its ``indexed`` sets without materializing pairs.

    Each row lists a set's ``shared`` tokens, rarest first. Private tokens sort before these and are
    reflected only in ``n_shingles``. To avoid double counting across tiles, a pair is counted only
    if its first common token is among this tile's ``own_positions``. Pairs within the same
    ``group`` are already accounted for and are skipped.

    Returns one row per linked set, where ``n_links`` is the total ``weight`` of its neighbors and
    ``root`` is the smallest node reachable within the tile.
    """
    nodes, sizes, weights = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "weight")
    )
    probing, indexed = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("probing", "indexed")
    )
    shared = tile["shared"].combine_chunks()
    own_positions = tile["own_positions"].combine_chunks()
    encoded = shared.flatten().dictionary_encode()
    offsets = lengths_to_offsets(list_lengths(shared))
    tokens = encoded.indices.to_numpy()
    n_tokens = len(encoded.dictionary)
    sets = np.split(tokens, offsets[1:-1])
    prefixes = [
        members[:length] for members, length in zip(sets, tile["n_prefix"].to_numpy())
    ]
    n_private = sizes - np.diff(offsets)
    is_bucket_token = np.zeros(n_tokens, bool)
    base_offsets = np.repeat(offsets[:-1], list_lengths(own_positions))
    is_bucket_token[tokens[base_offsets + own_positions.flatten().to_numpy()]] = True

    n_links = np.zeros_like(nodes)
    roots = nodes.copy()
    groups = tile["group"].to_numpy()
    if len(probing) and len(indexed):
        index = BlockIndex(
            [prefixes[row] for row in indexed], n_private[indexed], sizes[indexed]
        )
        overlaps = IncrementalOverlaps([sets[row] for row in indexed], n_tokens)
        has_probed = np.zeros(len(nodes), bool)
        # Sort by prefix so that similar sets are adjacent and can reuse overlap counts.
        for row in sorted(probing, key=lambda row: prefixes[row].tobytes()):
            has_probed[row] = True
            candidates, first_tokens = index.probe(
                prefixes[row], n_private[row], sizes[row], threshold
            )
            is_new_pair = ~has_probed[indexed[candidates]] & (
                groups[indexed[candidates]] != groups[row]
            )
            candidates = candidates[is_bucket_token[first_tokens] & is_new_pair]
            if len(candidates):
                required_overlap = min_overlap(
                    sizes[row], sizes[indexed[candidates]], threshold
                )
                neighbors = indexed[
                    candidates[overlaps.of(sets[row])[candidates] >= required_overlap]
                ]
                n_links[row] += weights[neighbors].sum()
                n_links[neighbors] += weights[row]
                merged_roots = np.append(roots[neighbors], roots[row])
                roots[
                    np.isin(roots, merged_roots[merged_roots > merged_roots.min()])
                ] = merged_roots.min()
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
