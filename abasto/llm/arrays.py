"""Vectorized NumPy and Arrow helpers for batches of variable-length rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in order and encoded as ``vocabulary`` indexes."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace. Null or blank texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), list_lengths(word_lists)
    )


def tokenize_lowercase(texts: pa.Array, token_chars: str) -> TokenizedTexts:
    """Split texts on every ASCII character not in ``token_chars`` and lowercase A-Z."""
    token_bytes = token_chars.encode() + bytes(range(128, 256))
    translation_table = bytes(
        byte if byte in token_bytes else ord(" ") for byte in range(256)
    ).lower()
    raw_texts = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    normalized = pa.array(
        [text.translate(translation_table) for text in raw_texts], pa.binary()
    )
    return split_words(normalized.view(pa.string()))


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert texts to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_int32_lists(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Like :func:`to_list_array`, but pack each list as little-endian int32 bytes."""
    offsets = (4 * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<i4"))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def segment_sums(lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash for each sliding window over unsigned ``values``."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes *= _HASH_MULTIPLIER
        hashes += values[offset : offset + n_windows]
    return hashes.view(np.int64)
