"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016).

The model runs on every character of a corpus, so it is small and uses clipped linear activations
instead of sigmoid and tanh, which cost three times as much as the rest of the computation. Arrays
have shape (position, feature, window), so each time step is vectorized across windows.

Tags follow the BIO scheme: 0 is "outside", followed by one "begin" tag per kind and then one
"inside" tag per kind.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from abasto.llm.arrays import concat_ranges
from abasto.llm.pii.patterns import KINDS

OUTSIDE = 0
BEGIN = np.arange(1, len(KINDS) + 1)
INSIDE = BEGIN + len(KINDS)
N_TAGS = 1 + 2 * len(KINDS)

# Each ASCII character has its own class, and all other characters share one. The network is too
# small to count, so characters in a number or alphanumeric code get that token's shape class instead.
_NON_ASCII_CLASS = 128
_MAX_NUMBER_LENGTH = 20
_MAX_WORD_LENGTH = 64
_CODE_LENGTHS = (8, 16, 24)
_NUMBER_CLASS_OFFSET = _NON_ASCII_CLASS + 1
_CODE_CLASS_OFFSET = _NUMBER_CLASS_OFFSET + 2 * _MAX_NUMBER_LENGTH
N_CLASSES = _CODE_CLASS_OFFSET + len(_CODE_LENGTHS) + 1
_IS_ALPHANUMERIC = np.array(
    [chr(code).isalnum() for code in range(_NON_ASCII_CLASS + 1)]
)

# A span has at least two characters, and two spans are never adjacent.
ALLOWED_TRANSITIONS = np.zeros((N_TAGS, N_TAGS), bool)
ALLOWED_TRANSITIONS[OUTSIDE, OUTSIDE] = ALLOWED_TRANSITIONS[OUTSIDE, BEGIN] = (
    ALLOWED_TRANSITIONS[INSIDE, OUTSIDE]
) = True
ALLOWED_TRANSITIONS[BEGIN, INSIDE] = ALLOWED_TRANSITIONS[INSIDE, INSIDE] = True


def encode_character_classes(windows: list[str], length: int) -> np.ndarray:
    """Encode texts of up to ``length`` characters as class IDs, right-padding with spaces."""
    padded_text = "".join(window.ljust(length + 1) for window in windows)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    classes = np.minimum(code_points, _NON_ASCII_CLASS).astype(np.uint8)
    _assign_shape_classes(classes)
    return np.ascontiguousarray(classes.reshape(-1, length + 1)[:, :length].T)


def _assign_shape_classes(classes: np.ndarray) -> None:
    """Assign shape classes in place: numbers by length and leading zero, codes by length.

    A code is a mix of digits and letters, or a run of letters longer than ``_MAX_WORD_LENGTH``.
    Such long runs never occur in training, so their per-character predictions would be unreliable.
    """
    boundaries = np.flatnonzero(np.diff(_IS_ALPHANUMERIC.take(classes), prepend=False))
    digit_idx = np.flatnonzero((classes >= ord("0")) & (classes <= ord("9")))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_digits = np.bincount(
        np.searchsorted(starts, digit_idx, "right") - 1, minlength=len(starts)
    )
    needs_shape = (n_digits > 0) | (lengths > _MAX_WORD_LENGTH)
    starts = starts[needs_shape]
    lengths = lengths[needs_shape]
    n_digits = n_digits[needs_shape]
    number_shapes = 2 * (np.minimum(lengths, _MAX_NUMBER_LENGTH) - 1) + (
        classes[starts] == ord("0")
    )
    code_shapes = np.searchsorted(_CODE_LENGTHS, lengths, "right")
    shapes = np.where(
        n_digits == lengths,
        _NUMBER_CLASS_OFFSET + number_shapes,
        _CODE_CLASS_OFFSET + code_shapes,
    )
    classes[concat_ranges(starts, lengths)] = np.repeat(shapes, lengths)


class StepCache(NamedTuple):
    """Activations of one time step in both directions, cached for backpropagation."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    cell: np.ndarray


class Tagger(NamedTuple):
    """The model weights, a few thousand in total. The last column of each layer is its bias."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def states(
        self, classes: np.ndarray, cache: list[StepCache] | None = None
    ) -> np.ndarray:
        """Return the forward and backward hidden states per position, plus a 1 for the bias."""
        (length, n_windows), embed_dim = classes.shape, len(self.embedding)
        hidden_size = self.recurrent.shape[1] // 4
        embedded = self.embedding.take(classes, axis=1)
        states = np.empty((length, 2 * hidden_size + 1, n_windows), embedded.dtype)
        inputs = np.zeros((2, embed_dim + hidden_size + 1, n_windows), embedded.dtype)
        inputs[:, -1] = states[:, -1] = 1
        state = inputs[:, embed_dim:-1]
        cell = np.zeros_like(state)
        for t_fwd, t_bwd in zip(range(length), reversed(range(length))):
            inputs[0, :embed_dim], inputs[1, :embed_dim] = (
                embedded[:, t_fwd],
                embedded[:, t_bwd],
            )
            gates = (self.recurrent @ inputs).reshape(2, 4, hidden_size, n_windows)
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            candidate.clip(-1, 1, out=candidate)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell.clip(-1, 1, out=cell)
            if cache is not None:
                cache.append(StepCache(inputs.copy(), gates, prev_cell, cell))
            np.multiply(output_gate, cell, out=state)
            states[t_fwd, :hidden_size], states[t_bwd, hidden_size:-1] = state
        return states

    def decode(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi decoding and return the windows with spans, their tags and emission scores.

        Scores are relative to the all-outside path, so any other best path scores above 0.
        """
        emissions = (self.output - self.output[OUTSIDE]) @ self.states(classes)
        transitions = np.where(
            ALLOWED_TRANSITIONS,
            self.transitions - self.transitions[OUTSIDE, OUTSIDE],
            -np.inf,
        )
        scores = _viterbi_scores(emissions, transitions)
        window_idx = np.flatnonzero(scores[-1].max(axis=0) > 0)
        scores = scores[:, :, window_idx]
        tags = np.zeros((len(scores), len(window_idx)), int)
        tags[-1] = scores[-1].argmax(axis=0)
        for t in reversed(range(len(scores) - 1)):
            tags[t] = (scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
        return (
            window_idx,
            tags,
            emissions[np.arange(len(tags))[:, None], tags, window_idx],
        )


def _viterbi_scores(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best path score for each tag and position, evaluating only allowed transitions."""
    o_to_b = transitions[OUTSIDE, BEGIN, None]
    i_to_o = transitions[INSIDE, OUTSIDE, None]
    b_to_i = transitions[BEGIN, INSIDE, None]
    i_to_i = transitions[INSIDE, INSIDE, None]
    scores = emissions.copy()
    outside = scores[:, OUTSIDE]
    begin = scores[:, BEGIN[0] : INSIDE[0]]
    inside = scores[:, INSIDE[0] :]
    for t in range(len(scores) - 1):
        outside[t + 1] = np.maximum(outside[t], (inside[t] + i_to_o).max(axis=0))
        begin[t + 1] += outside[t] + o_to_b
        inside[t + 1] += np.maximum(begin[t] + b_to_i, inside[t] + i_to_i)
    return scores
