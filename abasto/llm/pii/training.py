"""Tagger training on labeled spans, using CRF loss, backpropagation through time and Adam."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from abasto.llm.pii.examples import LabeledExample
from abasto.llm.pii.network import (
    ALLOWED_TRANSITIONS,
    BEGIN,
    INSIDE,
    N_CLASSES,
    N_TAGS,
    StepCache,
    Tagger,
    encode_character_classes,
)
from abasto.llm.pii.patterns import KINDS

_WINDOW = 64
_BATCH_SIZE = 64
_EMBEDDING_DIM = 7
_LEARNING_RATE = 0.02


def fit_tagger(
    examples: Sequence[LabeledExample],
    hidden_size: int = 12,
    steps: int = 700,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on random windows of the examples. Cost scales with ``steps``, not corpus size.

    Training is deterministic for the same examples and seed. Spans that the tagging scheme cannot
    represent are ignored: single-character spans, and those that adjoin or overlap an earlier one.
    """
    classes, tags = _encode_examples(examples)
    rng = np.random.default_rng(seed)
    tagger = init_random_tagger(hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        starts = rng.integers(len(tags) - _WINDOW + 1, size=_BATCH_SIZE)
        batch_idx = np.arange(_WINDOW)[:, None] + starts
        _, gradients = compute_loss_and_gradients(
            tagger, classes[batch_idx], tags[batch_idx]
        )
        clip_divisor = max(
            1.0, float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        )
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / clip_divisor - m)
            v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger


def init_random_tagger(hidden_size: int, rng: np.random.Generator) -> Tagger:
    """Initialize random weights, with a higher forget-gate bias so cells mostly retain state."""
    recurrent = rng.normal(
        0, 0.1, (2, 4 * hidden_size, _EMBEDDING_DIM + hidden_size + 1)
    )
    recurrent[:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0], hidden_size)
    embedding = rng.normal(0, 0.3, (_EMBEDDING_DIM, N_CLASSES))
    output = rng.normal(0, 0.3, (N_TAGS, 2 * hidden_size + 1))
    layers = embedding, recurrent, output, np.zeros((N_TAGS, N_TAGS))
    return Tagger(*(layer.astype(np.float32) for layer in layers))


def compute_loss_and_gradients(
    tagger: Tagger, classes: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the negative log-likelihood of the tags and its gradient for each layer."""
    cache: list[StepCache] = []
    states = tagger.states(classes, cache)
    loss, d_scores, d_transitions = _crf_loss(
        tagger.output @ states, tagger.transitions, tags
    )
    d_output = (d_scores @ states.swapaxes(1, 2)).sum(axis=0)
    d_recurrent, d_embedded = _backprop_through_time(
        tagger, cache, tagger.output.T @ d_scores
    )
    d_embedding = [
        np.bincount(classes.ravel(), row.ravel(), N_CLASSES) for row in d_embedded
    ]
    return loss, Tagger(np.array(d_embedding), d_recurrent, d_output, d_transitions)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients with the forward-backward algorithm.

    Each gradient is the model's expected counts minus the counts observed in the labels.
    """
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(float)) * ALLOWED_TRANSITIONS
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.ones((len(scores), 1, tags.shape[1]))
    for t in range(len(scores)):
        if t:
            alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    weighted_beta = exp_scores / scales
    for t in reversed(range(len(scores) - 1)):
        beta[t] = exp_transitions @ weighted_beta[t + 1]
        weighted_beta[t] *= beta[t]

    one_hot = tags[:, None] == np.arange(N_TAGS)[:, None]
    transition_ids = (tags[:-1] * N_TAGS + tags[1:]).ravel()
    observed_counts = np.bincount(transition_ids, minlength=N_TAGS**2).reshape(
        N_TAGS, N_TAGS
    )
    expected_counts = exp_transitions * (
        alpha[:-1] @ weighted_beta[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - shifted[one_hot].sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (alpha * beta - one_hot).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def _backprop_through_time(
    tagger: Tagger, cache: list[StepCache], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the recurrent weights and of each position's embedding."""
    embed_dim = len(tagger.embedding)
    hidden_size = tagger.recurrent.shape[1] // 4
    inputs, gates, prev_cells, cells = map(np.array, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    lower_bounds = np.array([0, 0, 0, -1], gates.dtype)[:, None, None]
    cell_clip_mask = (np.abs(cells) < 1).astype(cells.dtype)
    # Derivative of the cell (or hidden state, for the output gate) w.r.t. each gate's pre-activation.
    d_gates = np.stack([candidate, prev_cells, cells, input_gate], axis=2)
    d_gates *= (lower_bounds < gates) & (gates < 1)

    d_hidden = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:-1]], axis=1
    )
    d_inputs = np.empty_like(inputs)
    d_state = 0
    d_cell = 0
    d_stacked = d_gates.reshape(len(cache), 2, 4 * hidden_size, -1)
    for t in reversed(range(len(cache))):
        d_state = d_state + d_hidden[t]
        d_cell = (d_cell + d_state * output_gate[t]) * cell_clip_mask[t]
        for gate, d_upstream in enumerate((d_cell, d_cell, d_state, d_cell)):
            d_gates[t, :, gate] *= d_upstream
        d_inputs[t] = tagger.recurrent.swapaxes(1, 2) @ d_stacked[t]
        d_state = d_inputs[t, :, embed_dim:-1]
        d_cell = d_cell * forget_gate[t]
    d_embedded = d_inputs[:, 0, :embed_dim] + d_inputs[::-1, 1, :embed_dim]
    return (d_stacked @ inputs.swapaxes(2, 3)).sum(axis=0), d_embedded.swapaxes(0, 1)


def _encode_examples(
    examples: Sequence[LabeledExample],
) -> tuple[np.ndarray, np.ndarray]:
    """Join the examples with newlines and return the combined text's character classes and tags."""
    text = "\n".join(example.text for example in examples).ljust(_WINDOW)
    tags, offset = np.zeros(len(text), int), 0
    for example in examples:
        example_tags = tags[offset : offset + len(example.text)]
        for kind, start, end in example.spans:
            if (
                len(example_tags[start:end]) > 1
                and not example_tags[max(start - 1, 0) : end + 1].any()
            ):
                example_tags[start:end], example_tags[start] = (
                    INSIDE[KINDS.index(kind)],
                    BEGIN[KINDS.index(kind)],
                )
        offset += len(example.text) + 1
    return encode_character_classes([text], len(text))[:, 0], tags
