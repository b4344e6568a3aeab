"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
that accepts any sequence of base symbols. Each merge ``u v`` then applies a gadget: it adds a
transition ``uv`` alongside every path ``u``, ``v``, and redirects ``u`` to a copy of its target
state that has no transition on ``v``.

Each word matches exactly one path, whose labels are its tokens. Encoding finds that path using
lookup tables alone, without consulting merges or ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from abasto.llm.arrays import to_list_array, list_lengths, segment_sums

NO_TOKEN = -1

# Each state's transitions form a bitmap, stored in pages that are shared between states.
_PAGE_BYTES = 64
_PAGE_BITS = 8 * _PAGE_BYTES
_SYMBOL_BITS = 22

# One vectorized step over all words costs about as much as this many scalar steps.
_SMALL_BATCH_WORDS = 32


@dataclass(frozen=True)
class TransitionTable:
    """The DFA transition table. All transitions on a token lead to its state in ``targets``.

    The last entry of ``targets``, indexed by ``NO_TOKEN``, is the start state.
    """

    targets: np.ndarray
    columns: np.ndarray
    page_numbers: np.ndarray
    pages: np.ndarray

    def exist(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition on the corresponding token."""
        page, bit = np.divmod(self.columns[tokens], _PAGE_BITS)
        return (
            self.pages[self.page_numbers[states, page], bit >> 3] >> (bit & 7)
        ) & 1 == 1


@dataclass(frozen=True)
class LabelTrie:
    """A trie of token labels for prefix matching against a text. Edge n leads to node n + 1."""

    edges: pd.Index
    token_of_edge: np.ndarray
    lengths: np.ndarray
    next_shorter: np.ndarray

    def longest_tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position, plus a trailing ``NO_TOKEN``."""
        padded = np.append(symbols, 0)
        longest = np.full(len(padded), NO_TOKEN, np.int32)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            edges = self.edges.get_indexer(
                nodes << _SYMBOL_BITS | padded[starts + depth]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            tokens = self.token_of_edge[edges]
            longest[starts[tokens != NO_TOKEN]] = tokens[tokens != NO_TOKEN]
            nodes, depth = edges + 1, depth + 1
        return longest


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled BPE merges: the transition table, the label trie and the text of each token."""

    arcs: TransitionTable
    spellings: LabelTrie
    labels: pa.Array

    def walk(self, symbols: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Return the token that starts at each symbol position, or ``NO_TOKEN`` if none does.

        The traversal is vectorized across words. Each word tries its longest matching token first
        and backtracks on failure. Only one path reaches any position, so the running time is
        linear in the word length.
        """
        lengths = self.spellings.lengths
        next_shorter = self.spellings.next_shorter
        longest = self.spellings.longest_tokens(symbols)
        outgoing, incoming = np.full((2, len(longest)), NO_TOKEN, np.int32)
        ends = np.cumsum(word_lengths)
        pos = ends - word_lengths
        tokens = longest[pos]
        while len(pos) > _SMALL_BATCH_WORDS:
            accepted = self.arcs.exist(self.arcs.targets[incoming[pos]], tokens)
            outgoing[pos[accepted]] = tokens[accepted]
            pos = pos + accepted * lengths[tokens]
            incoming[pos[accepted]] = tokens[accepted]
            tokens = np.where(accepted, longest[pos], next_shorter[tokens])
            active = pos < ends
            pos = pos[active]
            ends = ends[active]
            tokens = tokens[active]
            while len(backtrack := np.flatnonzero(tokens == NO_TOKEN)):
                prev_tokens = incoming[pos[backtrack]]
                pos[backtrack] -= lengths[prev_tokens]
                outgoing[pos[backtrack]], tokens[backtrack] = (
                    NO_TOKEN,
                    next_shorter[prev_tokens],
                )
        buffers = tuple(map(memoryview, (longest, outgoing, incoming)))
        for word_state in zip(pos.tolist(), ends.tolist(), tokens.tolist()):
            self._walk_alone(*word_state, *buffers)
        return outgoing[:-1]

    def _walk_alone(self, pos: int, end: int, token: int, *buffers: memoryview) -> None:
        """Finish traversing a single word with a scalar loop, updating ``buffers`` in place."""
        longest, outgoing, incoming = buffers
        targets = memoryview(self.arcs.targets)
        columns = memoryview(self.arcs.columns)
        page_numbers = memoryview(self.arcs.page_numbers)
        pages = memoryview(self.arcs.pages)
        lengths = memoryview(self.spellings.lengths)
        next_shorter = memoryview(self.spellings.next_shorter)
        while pos < end:
            if token == NO_TOKEN:
                prev_token = incoming[pos]
                pos -= lengths[prev_token]
                outgoing[pos], token = NO_TOKEN, next_shorter[prev_token]
                continue
            page, bit = divmod(columns[token], _PAGE_BITS)
            if (
                pages[page_numbers[targets[incoming[pos]], page], bit >> 3] >> (bit & 7)
                & 1
            ):
                outgoing[pos] = token
                pos += lengths[token]
                incoming[pos], token = token, longest[pos]
            else:
                token = next_shorter[token]

    def emit(self, token_ids: pa.ListArray, separator: str) -> pa.Array:
        """Join the labels of each token list with ``separator``, skipping null and unknown ids."""
        tokens = token_ids.flatten().fill_null(NO_TOKEN).to_numpy()
        in_vocab = (tokens >= 0) & (tokens < len(self.labels))
        labels = to_list_array(
            segment_sums(list_lengths(token_ids), in_vocab),
            self.labels.take(tokens[in_vocab]),
        )
        return pc.binary_join(labels, separator)


def compile_merges(
    labels: Sequence[str],
    symbols: Mapping[int, int],
    merges: Sequence[tuple[int, int, int]],
) -> TokenAutomaton:
    """Compile BPE merges into an automaton.

    ``labels`` holds the text of each token id. ``symbols`` maps each base token (one not produced
    by a merge) to a positive integer below 2**22. ``merges`` holds (left, right, merged) ids in
    rank order.
    """
    token_symbols = {token: (symbol,) for token, symbol in symbols.items()}
    for left, right, merged in merges:
        if (
            merged in token_symbols
            or left not in token_symbols
            or right not in token_symbols
        ):
            raise ValueError(
                f"{labels[merged]!r} is merged twice, or before its parts are"
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    states, columns = _apply_gadgets(list(symbols), merges)
    reachable = {token: token_symbols[token] for token in states if token != NO_TOKEN}
    transitions = _build_transition_table(states, columns, len(labels))
    return TokenAutomaton(
        transitions, _build_trie(reachable, len(labels)), pa.array(labels, pa.string())
    )


def _apply_gadgets(
    alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's target state, as a bitmask of outgoing transitions, and its bit index.

    ``uv`` gets a transition wherever ``u`` has one at the time of the merge. To avoid revisiting
    states, each token reserves a bit range for all future tokens that extend it to the right, and
    each merge reassigns part of that range to the merged token. Removing a token's transition
    clears its entire remaining range.
    """
    widths = dict.fromkeys([*alphabet, *(merged for _, _, merged in merges)], 1)
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    bits, n_bits = {}, 0
    for token in alphabet:
        bits[token] = range(n_bits, n_bits + widths[token])
        n_bits += widths[token]

    states = dict.fromkeys([NO_TOKEN, *alphabet], (1 << n_bits) - 1)
    for left, right, merged in merges:
        right_mask = ((1 << len(bits[right])) - 1) << bits[right].start
        bits[merged], bits[left] = (
            bits[left][: widths[merged]],
            bits[left][widths[merged] :],
        )
        # A merge is unreachable if earlier merges never leave its two tokens adjacent.
        if right in states and states.get(left, 0) & right_mask:
            states[merged] = states[right]
            states[left] &= ~right_mask
    return states, {token: bit_range[-1] for token, bit_range in bits.items()}


def _build_transition_table(
    states: Mapping[int, int], columns: Mapping[int, int], n_tokens: int
) -> TransitionTable:
    """Assign ids to the distinct states and deduplicate their bitmap pages."""
    state_ids: dict[int, int] = {}
    targets = np.zeros(n_tokens + 1, np.int32)
    for token, state in states.items():
        targets[token] = state_ids.setdefault(state, len(state_ids))

    pages: dict[bytes, int] = {}
    n_pages = len(columns) // _PAGE_BITS + 1
    page_numbers = np.zeros((len(state_ids), n_pages), np.int32)
    for state, state_id in state_ids.items():
        row = np.frombuffer(
            state.to_bytes(n_pages * _PAGE_BYTES, "little"), f"V{_PAGE_BYTES}"
        )
        page_numbers[state_id] = [
            pages.setdefault(page, len(pages)) for page in row.tolist()
        ]
    return TransitionTable(
        targets,
        np.array([columns.get(token, 0) for token in range(n_tokens)], np.int32),
        page_numbers.astype(np.min_scalar_type(len(pages))),
        np.frombuffer(b"".join(pages), np.uint8).reshape(-1, _PAGE_BYTES),
    )


def _build_trie(
    token_symbols: Mapping[int, tuple[int, ...]], n_tokens: int
) -> LabelTrie:
    edges: dict[int, int] = {}
    token_of_edge: dict[int, int] = {}
    lengths = np.zeros(n_tokens, np.int32)
    next_shorter = np.full(n_tokens, NO_TOKEN, np.int32)
    for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
        edge, prefix_token = -1, NO_TOKEN
        for symbol in token_symbols[token]:
            prefix_token = token_of_edge.get(edge, prefix_token)
            edge = edges.setdefault((edge + 1) << _SYMBOL_BITS | symbol, len(edges))
        token_of_edge[edge] = token
        lengths[token], next_shorter[token] = len(token_symbols[token]), prefix_token
    tokens = np.array(
        [token_of_edge.get(edge, NO_TOKEN) for edge in edges.values()], np.int32
    )
    return LabelTrie(pd.Index(list(edges)), tokens, lengths, next_shorter)
