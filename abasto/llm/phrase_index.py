"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: a segment covers a few MB of text and has one row per term.
As a result, building it needs no shuffle, even the most frequent term is split into one small
posting list per segment, and every phrase match can be evaluated within a single segment.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from abasto.llm.arrays import (
    TokenizedTexts,
    tokenize_lowercase,
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    pack_int32_lists,
    concat_ranges,
    segment_sums,
)
from abasto.llm.batches import (
    add_batch_columns,
    releasing_memory,
    iter_slices,
    sanitize_utf8,
)
from abasto.llm.corpus import ROW_KEY, select_key_and_text
from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.tiles import tiled_join
from abasto.session import materialize, repartition_across_cores
from abasto.sources.store import publish_dataset

SEGMENT_BYTES = 1 << 23

# ``positions`` holds little-endian 32-bit word offsets within the segment. Each segment also has
# a directory row, with an empty term, that lists the segment's documents in order.
_INDEX_SCHEMA = (
    "segment bigint, term string, n_postings int, positions binary, "
    "documents array<struct<doc_id: bigint, text_hash: bigint, n_words: bigint>>"
)
_DIRECTORY_TERM = ""

_TERM_STRIDE = 1 << 32
_MISSING_POSITION = 1 << 31
_CANDIDATES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. To reuse one, wrap the table written by :func:`build_index`."""

    table: DataFrame

    def documents(self) -> DataFrame:
        """Return the row key and ``n_words`` of every indexed document."""
        return self.table.where(col("term") == _DIRECTORY_TERM).selectExpr(
            "inline(documents)"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, which has a ``label`` and a ``words`` array column.

        A phrase matches wherever its words appear in order with at most ``slop`` other words
        between them in total. Each match has the document's row key, the label, the word offsets
        ``start`` and ``end`` (exclusive, the earliest possible) and ``n_gaps``, which is 0 for an
        exact match. An empty phrase never matches.

        Each phrase is routed only to the segments that contain its rarest term. Nothing is
        collected to the driver, so the number of phrases is not limited.
        """
        schema = StructType.fromDDL(
            "doc_id bigint, text_hash bigint, start bigint, end bigint, n_gaps bigint"
        ).add("label", phrases.schema["label"].dataType)
        return self._probe(phrases, slop, _Segment.occurrences, schema)

    def coverage(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Aggregate the :meth:`search` matches within each segment to one row per document.

        ``n_covered`` is how many of the document's ``n_words`` fall inside an exact match.
        ``labels`` and ``near_labels`` hold the distinct labels of its exact and inexact matches
        respectively, cast to strings.
        """
        schema = StructType.fromDDL(
            "doc_id bigint, text_hash bigint, n_words bigint, n_covered bigint, "
            "labels array<string>, near_labels array<string>"
        )
        labeled_phrases = phrases.selectExpr("string(label) AS label", "words")
        return self._probe(labeled_phrases, slop, _Segment.coverage, schema)

    def _probe(
        self, phrases: DataFrame, slop: int, build_output: Callable, schema: StructType
    ) -> DataFrame:
        """Search each segment for its phrases and stream the matches to ``build_output``."""
        arrow_schema = to_arrow_schema(schema)

        @releasing_memory
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, probes in _iter_segments(batches):
                matches = (
                    hits for batch in probes for hits in segment.search(batch, slop)
                )
                for table in build_output(segment, matches):
                    yield from table.cast(arrow_schema).to_batches()

        df = repartition_across_cores(self._lists_and_probes(phrases), "segment")
        return df.sortWithinPartitions("segment", "is_probe").mapInArrow(
            search_partition, schema
        )

    def _lists_and_probes(self, phrases: DataFrame) -> DataFrame:
        """Union the required posting lists with the probe rows.

        Each phrase gets one probe row for every segment that contains its rarest term.
        """
        with_ids = phrases.select(
            "label", "words", monotonically_increasing_id().alias("phrase")
        )
        phrases = materialize(with_ids, "phrases")
        phrase_terms = phrases.selectExpr(
            "phrase", "explode(array_distinct(words)) AS term"
        )
        terms = (
            phrase_terms.select("term").where(col("term") != _DIRECTORY_TERM).distinct()
        )
        directory = self.table.sparkSession.range(1).select(lit(_DIRECTORY_TERM))
        postings = self.table.join(
            materialize(terms.union(directory), "terms"), "term", "left_semi"
        )

        term_counts = materialize(
            postings.select("segment", "term", "n_postings"), "term-extents"
        )
        frequencies = term_counts.groupBy("term").agg(
            F.sum("n_postings").alias("frequency")
        )
        rarest = (
            lookup_join(phrase_terms, frequencies, "term")
            .groupBy("phrase")
            .agg(expr("min(struct(coalesce(frequency, 0), term)).term AS term"))
        )
        probes = tiled_join(
            phrases.join(rarest, "phrase"), term_counts.drop("n_postings"), "term"
        )
        return union_all(
            [
                postings.selectExpr("*", "false AS is_probe"),
                probes.selectExpr("segment", "label", "words", "true AS is_probe"),
            ]
        )


def build_index(
    docs: DataFrame, output: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> PhraseIndex:
    """Build a positional index of ``docs`` and write it as the ``index`` dataset under ``output``.

    Without ``output``, the index is written to the shared scratch directory. A null or empty text
    is indexed with zero words, and a text longer than ``segment_bytes`` gets its own segment.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    @releasing_memory
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], segment_bytes):
                yield from _invert_segment(next(segment_ids), batch[row_slice], schema)

    texts = select_key_and_text(docs).withColumn("text", sanitize_utf8("text"))
    index_df = texts.mapInArrow(index_partition, _INDEX_SCHEMA)
    table = (
        publish_dataset(index_df, output, "index")
        if output
        else materialize(index_df, "index")
    )
    return PhraseIndex(table)


def with_words(df: DataFrame, column: str = "text") -> DataFrame:
    """Add a ``words`` column by tokenizing ``column`` with the index's tokenizer."""

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        tokens = _tokenize(texts)
        return [to_list_array(tokens.per_text, tokens.vocabulary.take(tokens.ids))]

    return add_batch_columns(
        df, sanitize_utf8(column), tokenize_batch, "words array<string>"
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return tokenize_lowercase(texts, string.ascii_letters + string.digits)


def _invert_segment(
    segment_id: int, docs: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    tokens = _tokenize(docs["text"])
    entries = docs.select(list(ROW_KEY)).append_column(
        "n_words", pa.array(tokens.per_text)
    )
    directory = {
        "segment": segment_id,
        "term": _DIRECTORY_TERM,
        "documents": entries.to_pylist(),
    }
    yield pa.RecordBatch.from_pylist(
        [directory | {"n_postings": 0, "positions": b""}], schema
    )

    n_terms = len(tokens.vocabulary)
    sorted_keys = np.sort(
        tokens.ids.astype(np.int64) * _TERM_STRIDE + np.arange(len(tokens.ids))
    )
    n_postings = np.bincount(tokens.ids, minlength=n_terms)
    postings = pack_int32_lists(n_postings, sorted_keys & (_TERM_STRIDE - 1))
    columns = [
        np.full(n_terms, segment_id),
        tokens.vocabulary,
        n_postings,
        postings,
        pa.nulls(n_terms),
    ]
    yield pa.record_batch(columns, schema=schema)


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Segment, Iterator[pa.RecordBatch]]]:
    """Yield each segment with its posting lists loaded, plus a lazy iterator over its probes.

    The input must be sorted by ``segment`` and ``is_probe``.
    """

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("segment", "is_probe")
            )
            splits = (
                np.flatnonzero(np.any([np.diff(key) != 0 for key in keys], axis=0)) + 1
            )
            yield from (
                batch[start:end]
                for start, end in zip([0, *splits], [*splits, len(batch)])
            )

    for _, chunks in groupby(split_by_key(), lambda chunk: chunk["segment"][0].as_py()):
        groups = (
            group
            for _, group in groupby(chunks, lambda chunk: chunk["is_probe"][0].as_py())
        )
        yield _Segment(pa.Table.from_batches(next(groups))), next(groups, iter(()))


class _Segment:
    """One segment's posting lists for the queried terms, stored as a single sorted array."""

    def __init__(self, postings: pa.Table) -> None:
        self.terms = postings["term"].combine_chunks()
        self.n_postings = postings["n_postings"].to_numpy().astype(np.int64)
        self.list_starts = lengths_to_offsets(self.n_postings)
        positions = np.frombuffer(b"".join(postings["positions"].to_numpy()), "<i4")
        keys = (
            np.repeat(np.arange(len(postings)) * _TERM_STRIDE, self.n_postings)
            + positions
        )
        self.keys = np.append(keys, len(postings) * _TERM_STRIDE)
        self.documents = postings["documents"].combine_chunks().flatten()
        self.document_starts = lengths_to_offsets(
            self.documents.field("n_words").to_numpy()
        )

    def occurrences(self, matches: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """Yield the matches with their row keys and document-relative word offsets."""
        for hits in matches:
            doc_idx = hits["owner"].to_numpy()
            columns = {
                name: self.documents.field(name).take(doc_idx) for name in ROW_KEY
            }
            for bound in ("start", "end"):
                columns[bound] = hits[bound].to_numpy() - self.document_starts[doc_idx]
            yield pa.table(columns | {name: hits[name] for name in ("n_gaps", "label")})

    def coverage(self, matches: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """Aggregate to one row per document, retaining only match end offsets and labels."""
        max_ends = np.zeros(self.document_starts[-1], np.int32)
        labels = {
            is_exact: [set() for _ in range(len(self.documents))]
            for is_exact in (True, False)
        }
        for hits in matches:
            hits = hits.append_column("is_exact", pc.equal(hits["n_gaps"], 0))
            exact = hits.filter(hits["is_exact"])
            starts, ends = (
                exact[bound].to_numpy().astype(np.int32) for bound in ("start", "end")
            )
            np.maximum.at(max_ends, starts, ends)
            grouped = hits.group_by(["is_exact", "owner", "label"], use_threads=False)
            for is_exact, doc_idx, label in zip(
                *grouped.aggregate([]).to_pydict().values()
            ):
                labels[is_exact][doc_idx].add(label)
        is_covered = np.maximum.accumulate(max_ends) > np.arange(len(max_ends))
        columns = {name: self.documents.field(name) for name in (*ROW_KEY, "n_words")}
        columns["n_covered"] = segment_sums(np.diff(self.document_starts), is_covered)
        for name, is_exact in (("labels", True), ("near_labels", False)):
            columns[name] = pa.array(map(list, labels[is_exact]), pa.list_(pa.string()))
        yield pa.table(columns)

    def search(self, phrases: pa.RecordBatch, slop: int) -> Iterator[pa.Table]:
        """Yield matches, processing phrases of equal length in bounded batches."""
        words = phrases["words"]
        lengths = list_lengths(words)
        term_ids = pc.index_in(words.flatten(), self.terms).fill_null(-1).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            terms = term_ids[
                lengths_to_offsets(lengths)[rows, None] + np.arange(length)
            ].astype(np.int64)
            matchable = np.flatnonzero((terms >= 0).all(axis=1))
            batch_ids = (
                np.cumsum(self.n_postings[terms[matchable]].min(axis=1))
                // _CANDIDATES_PER_BATCH
            )
            for batch in np.split(matchable, np.flatnonzero(np.diff(batch_ids)) + 1):
                phrase_idx, starts = self._intersect(terms[batch], slop)
                ends = self._ends(terms[batch], phrase_idx, starts)
                labels = phrases["label"].take(rows[batch][phrase_idx])
                yield self._matches(labels, starts, ends, ends - starts - length, slop)

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate phrase indices and start positions, given one row of terms per phrase.

        Posting lists are shifted by their term's offset in the phrase and intersected rarest first.
        """
        by_rarity = np.argsort(self.n_postings[terms], axis=1)
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        phrase_idx = np.repeat(np.arange(len(terms)), self.n_postings[rarest])
        rarest_keys = self.keys[
            concat_ranges(self.list_starts[rarest], self.n_postings[rarest])
        ]
        max_starts = rarest_keys % _TERM_STRIDE - by_rarity[phrase_idx, 0]
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        starts = (max_starts[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in by_rarity.T[1:]:
            expected = starts + offsets[phrase_idx]
            within_slop = (
                self._next(terms[phrase_idx, offsets[phrase_idx]], expected)
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        return np.divmod(np.unique(phrase_idx * _TERM_STRIDE + starts), _TERM_STRIDE)

    def _ends(
        self, terms: np.ndarray, phrase_idx: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's exclusive end, greedily matching each term as early as possible."""
        positions = np.where(
            self._next(terms[phrase_idx, 0], starts) == starts,
            starts,
            _MISSING_POSITION,
        )
        for column in terms.T[1:]:
            positions = self._next(column[phrase_idx], positions + 1)
        return positions + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the first occurrence of each term at or after the corresponding position."""
        base_keys = terms * _TERM_STRIDE
        next_keys = self.keys[np.searchsorted(self.keys, base_keys + positions)]
        return np.minimum(next_keys - base_keys, _MISSING_POSITION)

    def _matches(
        self,
        labels: pa.Array,
        starts: np.ndarray,
        ends: np.ndarray,
        n_gaps: np.ndarray,
        slop: int,
    ) -> pa.Table:
        """Keep the candidates that are within ``slop`` and do not cross a document boundary."""
        doc_idx = np.searchsorted(self.document_starts, starts, "right") - 1
        locations = {"owner": doc_idx, "start": starts, "end": ends}
        table = pa.table(locations | {"n_gaps": n_gaps, "label": labels})
        return table.filter(
            (n_gaps <= slop) & (ends <= self.document_starts[doc_idx + 1])
        )
