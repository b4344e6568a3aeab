"""Map-side term counting, which avoids shuffling texts or individual term occurrences."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from abasto.llm.arrays import tokenize_lowercase
from abasto.llm.batches import iter_slices, sanitize_utf8

GROUP_COLUMNS = ("lang", "source")

_SCHEMA = "lang string, source string, term string, n bigint, n_documents bigint"
_SLICE_BYTES = 1 << 24
_SLICE_ROWS = 1 << 16


def partial_term_counts(docs: DataFrame) -> DataFrame:
    """Compute partial term frequencies ``n`` and document frequencies ``n_documents`` by group.

    Counts are emitted for each slice of a few MB of text. Terms are runs of ASCII letters and
    non-ASCII characters, with A-Z lowercased.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
                yield from _count_terms(batch[part]).to_batches(_SLICE_ROWS)

    return select_filled_strings(docs, *GROUP_COLUMNS, "text").mapInArrow(
        count_partition, _SCHEMA
    )


def select_filled_strings(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` as strings, replacing nulls with empty strings."""
    return docs.select(
        *(coalesce(sanitize_utf8(name), lit("")).alias(name) for name in columns)
    )


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Count terms by sorting occurrences by term, group and document, then aggregating each run."""
    docs = docs.sort_by([(name, "ascending") for name in GROUP_COLUMNS])
    words = tokenize_lowercase(docs["text"], string.ascii_letters)
    codes = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_COLUMNS
    )
    group_ids = np.cumsum(_is_run_start(*codes))

    term_doc_keys = words.ids.astype(np.int64) * len(docs)
    term_doc_keys += np.repeat(np.arange(len(docs), dtype=np.int32), words.per_text)
    term_doc_keys, term_doc_counts = np.unique(term_doc_keys, return_counts=True)
    terms, rows = np.divmod(term_doc_keys, len(docs))
    run_starts = np.flatnonzero(_is_run_start(terms, group_ids[rows]))
    counts = {
        "term": words.vocabulary.take(terms[run_starts]),
        "n": np.add.reduceat(term_doc_counts, run_starts),
        "n_documents": np.diff(run_starts, append=len(terms)),
    }
    return pa.table(
        {name: docs[name].take(rows[run_starts]) for name in GROUP_COLUMNS} | counts
    )


def _is_run_start(*keys: np.ndarray) -> np.ndarray:
    return np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
