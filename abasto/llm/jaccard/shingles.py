"""Compute word shingle sets, with each shingle represented as a 64-bit hash."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from abasto.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    to_python_strings,
    rolling_hashes,
)
from abasto.llm.batches import add_batch_columns, sanitize_utf8


def with_shingles(docs: DataFrame, width: int, hash_share: float = 1.0) -> DataFrame:
    """Add ``n_shingles``, ``set_key`` and ``shingles``.

    Identical sets have the same key, and empty sets have a null key. The size and key always cover
    the full set, while ``shingles`` contains only the lowest ``hash_share`` of the hash range.
    """
    max_hash = min(int(hash_share * 2**64), 2**64 - 1) - 2**63

    def compute_columns(texts: pa.Array) -> tuple:
        sets = compute_shingle_sets(texts, width)
        keys = [
            hashlib.sha256(members).digest()[:16] if len(members) else None
            for members in sets
        ]
        sampled_sets = [
            members[: np.searchsorted(members, max_hash, "right")] for members in sets
        ]
        shingle_lists = to_list_array(
            [len(members) for members in sampled_sets], np.concatenate(sampled_sets)
        )
        return [len(members) for members in sets], keys, shingle_lists

    schema = "n_shingles bigint, set_key binary, shingles array<bigint>"
    return add_batch_columns(docs, sanitize_utf8("text"), compute_columns, schema)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingles. Shorter texts yield just one."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = pd.util.hash_array(
        to_python_strings(words.vocabulary), categorize=False
    )
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = word_hashes[words.ids]
    shingles = rolling_hashes(padded, width)
    counts = np.maximum(words.per_text - width + 1, np.minimum(words.per_text, 1))
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
