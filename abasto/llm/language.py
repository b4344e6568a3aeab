"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1 values. An n-gram is encoded by binding: each
letter vector is rotated by its position, and the results are multiplied elementwise. Summing
(bundling) the n-gram vectors gives the profile of a document or a language. Each document is
assigned the language whose profile has the highest cosine similarity to its own.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from abasto.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    to_python_strings,
    rolling_hashes,
)
from abasto.llm.batches import (
    add_batch_columns,
    releasing_memory,
    iter_slices,
    temp_column_name,
    sanitize_utf8,
)

UNDETERMINED = "und"

# Keep slices small, since each one builds a dense count matrix of texts by n-grams.
_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 128
_GRAMS_PER_BLOCK = 1024
_SPACE = ord(" ")


@dataclass(frozen=True)
class ProfileSpace:
    """Vector space for letters and n-grams. Vectors are derived from the seed, not stored."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def letter_vector(self, letter: str) -> np.ndarray:
        """Return the random vector for a letter or for the space that separates words."""
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions // 8 + 1
        )
        bits = np.unpackbits(np.frombuffer(digest, np.uint8), count=self.dimensions)
        return bits.view(np.int8) * 2 - 1

    def profiles(self, texts: Sequence[str], rows: Sequence[int]) -> np.ndarray:
        """Sum each text's n-gram vectors into its output row. Texts without letters add nothing.

        Each distinct n-gram is encoded once and weighted by its count.
        """
        grams, counts = self._count_grams(texts, rows)
        alphabet = np.unique(grams)
        letter_ids = np.searchsorted(alphabet, grams)
        vectors = np.array(
            [self.letter_vector(chr(code)) for code in alphabet], np.int8
        )
        rotated = [
            np.roll(vectors, position, axis=-1) for position in range(self.gram_length)
        ]
        profiles = np.zeros((len(counts), self.dimensions))
        for start in range(0, len(grams), _GRAMS_PER_BLOCK):
            block = slice(start, start + _GRAMS_PER_BLOCK)
            gram_vectors = rotated[0][letter_ids[block, 0]]
            for position in range(1, self.gram_length):
                gram_vectors *= rotated[position][letter_ids[block, position]]
            profiles += counts[:, block] @ gram_vectors.astype(np.float32)
        return profiles

    def _count_grams(
        self, texts: Sequence[str], rows: Sequence[int]
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct n-grams as code points, and their counts per row."""
        codes, offsets = _encode_letters(texts, self.gram_length - 1)
        encoded = pa.array(rolling_hashes(codes, self.gram_length)).dictionary_encode()
        gram_ids = encoded.indices.to_numpy()
        n_grams = len(encoded.dictionary)
        counts = np.zeros((max(rows) + 1, n_grams), np.float32)
        for row, start, end in zip(rows, offsets, offsets[1:] - self.gram_length + 1):
            counts[row] += np.bincount(gram_ids[start:end], minlength=n_grams)
        gram_starts = np.empty(n_grams, np.int64)
        gram_starts[gram_ids] = np.arange(len(gram_ids))
        return codes[gram_starts[:, None] + np.arange(self.gram_length)], counts


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with one profile row each in ``prototypes``."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Noise threshold of three standard deviations, rarely reached by an unknown script."""
        return 3 / self.space.dimensions**0.5

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = self.space.profiles(texts, range(len(texts)))
        norms = np.linalg.norm(profiles, axis=1)
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        similarities = profiles @ self.prototypes.T / np.maximum(norm_products, 1)
        best_matches = zip(similarities.argmax(axis=1), norms)
        labels = [
            self.languages[index] if norm else UNDETERMINED
            for index, norm in best_matches
        ]
        return labels, similarities.max(axis=1).clip(0, 1)


def fit_languages(
    docs: DataFrame, space: ProfileSpace = ProfileSpace(), max_languages: int = 1_000
) -> LanguageModel:
    """Fit one prototype per ``lang`` from its ``text``. Rows missing either value are ignored.

    Each task pre-aggregates to one profile per language, so language imbalance does not skew the
    shuffle. Raises ``ValueError`` if there are more than ``max_languages`` labels, because the
    model is sent to every task.
    """

    @releasing_memory
    def aggregate_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(space.dimensions))
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 4 * _SLICE_BYTES):
                langs, lang_ids = np.unique(
                    to_python_strings(batch["lang"][row_slice]), return_inverse=True
                )
                for lang, profile in zip(
                    langs,
                    space.profiles(
                        to_python_strings(batch["text"][row_slice]), lang_ids
                    ),
                ):
                    totals[lang] += profile
        for lang, total in totals.items():
            if total.any():
                yield pa.record_batch(
                    {"lang": [lang], "profile": [total.astype(np.int64)]}
                )

    training_df = docs.select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8("text").alias("text")
    )
    prototypes = (
        training_df.filter("lang IS NOT NULL")
        .mapInArrow(aggregate_profiles, "lang string, profile array<bigint>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            expr("sort_array(collect_list(struct(dimension, value))).value AS profile")
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(prototypes) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    profiles = np.array([row.profile for row in prototypes], float)
    return LanguageModel(space, tuple(row.lang for row in prototypes), profiles)


def identify_languages(
    docs: DataFrame, model: LanguageModel, column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, 0 to 1), using only each row's full text.

    Texts that are null or have no letters get ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken alphabetically.
    """
    return add_batch_columns(
        docs,
        sanitize_utf8(column),
        lambda texts: model.predict(to_python_strings(texts)),
        "lang_pred string, score double",
        _SLICE_BYTES,
        _SLICE_ROWS,
    )


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Filter to rows whose language is identified with a score of at least ``min_score``.

    ``min_score`` defaults to ``model.chance_score``. A model with no languages cannot score texts,
    so in that case only rows without any letters are dropped. Retained rows are unchanged.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    threshold = model.chance_score if min_score is None else min_score
    is_known_col = temp_column_name()

    def is_known(texts: pa.Array) -> list[np.ndarray]:
        labels, scores = model.predict(to_python_strings(texts))
        return [(np.array(labels) != UNDETERMINED) & (scores >= threshold)]

    schema = f"{is_known_col} boolean"
    flagged_df = add_batch_columns(
        docs, sanitize_utf8("text"), is_known, schema, _SLICE_BYTES, _SLICE_ROWS
    )
    return flagged_df.filter(is_known_col).drop(is_known_col)


def _encode_letters(
    texts: Sequence[str], left_pad: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized texts, and their offsets.

    Each text becomes ``left_pad`` spaces, then its lowercased words, each followed by one space.
    """
    padded = [f"{' ' * left_pad}{text} " for text in texts]
    raw_codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    normalization_table = np.full(raw_codes.max() + 1, _SPACE, np.uint32)
    for code in np.flatnonzero(np.bincount(raw_codes)):
        if chr(code).isalpha():
            normalization_table[code] = ord(chr(code).lower()[0])
    codes = normalization_table[raw_codes]
    lengths = np.array([len(text) for text in padded])
    is_letter = codes != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[lengths_to_offsets(lengths)[:-1, None] + np.arange(left_pad)] = True
    return codes[keep_mask], lengths_to_offsets(segment_sums(lengths, keep_mask))
