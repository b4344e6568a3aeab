"""Corpus operators with their production settings, exposed as functions of ``(spark, folder)``.

The folder contains the ``documents``, ``pages`` and ``benchmark`` Parquet tables. Every query except
the source audit returns one row per input row. Large outputs are reported as SHA-256 digests so that
runs are cheap to store and compare; call the operators directly for the texts, spans and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    transform,
    xxhash64,
)

from abasto.llm import bpe, pii
from abasto.llm.decontamination import detect_contamination
from abasto.llm.divergence import audit_sources
from abasto.llm.fill_in_middle import apply_fill_in_middle, restored
from abasto.llm.jaccard import jaccard_groups
from abasto.llm.language import fit_languages, identify_languages
from abasto.llm.licenses import scan_licenses
from abasto.llm.line_dedup import drop_common_lines
from abasto.llm.mixing import plan_mix, assign_cyclic_weights, type_token_ratio
from abasto.llm.phrase_index import build_index
from abasto.llm.pii.patterns import PATTERN_KINDS
from abasto.llm.quality import evaluate_quality
from abasto.llm.sharding import assign_shards, document_size_bytes
from abasto.llm.web import extract_main_text
from abasto.session import materialize_with_cleanup, repartition_if_small, tune_session
from abasto.sources.tables import get_table_path

N_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``folder``, after tuning the session to handle skewed keys."""
    return tune_session(spark).read.parquet(get_table_path(folder, name))


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE
) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.WordBpe:
    """Load the BPE tokenizer with the 49,000-token vocabulary."""
    return bpe.load_tokenizer(resolve_tokenizer_path(tokenizer_dir))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 40 size-balanced shards, co-locating identical texts."""
    doc_metadata = read_corpus_table(spark, folder).select(
        "doc_id",
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        xxhash64("text").alias("text_hash"),
        document_size_bytes().alias("size"),
    )
    sharded = assign_shards(doc_metadata, N_SHARDS, col("text_hash"), col("size"))
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last one."""
    deduplicated = drop_common_lines(read_corpus_table(spark, folder))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII: email and IP addresses, card and phone numbers, and secrets.

    The counts and digest cover pattern matches only. ``spans`` also includes the tagger's detections.
    """
    tagger = pii.fit_tagger(pii.planted_examples(read_corpus_table(spark, folder)))
    detections = pii.find_personal_data(
        _read_repartitioned_corpus(spark, folder), tagger
    )
    count_columns = (
        expr(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PATTERN_KINDS
    )
    return detections.select(
        "doc_id",
        *count_columns,
        sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        expr("bigint(size(spans) - size(pattern_spans)) AS n_added"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license, if any, and report the matching spans."""
    scanned = scan_licenses(_read_repartitioned_corpus(spark, folder))
    matches_expr = "transform(matches, match -> concat_ws(':', match.license, match.start, match.end))"
    return scanned.selectExpr(
        "doc_id",
        "license",
        "dice",
        "bigint(size(matches)) AS n_matches",
        f"array_join({matches_expr}, ',') AS matches",
    )


def bpe_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE encoding and decoding."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    encoded = bpe.encode(
        _read_repartitioned_corpus(spark, folder),
        tokenizer,
        packed=True,
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    groups = jaccard_groups(
        _read_repartitioned_corpus(spark, folder), count_links=False
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each web page."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that pass all quality rules, and report the metrics the basic rules use."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(
        _read_repartitioned_corpus(spark, folder), report=metric_names
    ).selectExpr(
        "doc_id",
        *metric_names,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on an 80% split, then predict the language of every document."""
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = _read_repartitioned_corpus(spark, folder).withColumn("held_out", held_out)
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination by 13-gram overlap.

    ``n_near_items`` counts additional benchmark items that match with one or two words inserted.
    """
    summary_columns = (
        expr("bigint(size(item_ids)) AS n_items"),
        expr("sha2(array_join(item_ids, ','), 256) AS items_sha256"),
        expr("bigint(size(near_item_ids)) AS n_near_items"),
    )

    def compute_overlap() -> DataFrame:
        index = build_index(_read_repartitioned_corpus(spark, folder))
        benchmark = read_corpus_table(spark, folder, "benchmark")
        return detect_contamination(
            index, benchmark, slop=2, item_columns=summary_columns
        ).select(
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
            "n_near_items",
        )

    return materialize_with_cleanup(spark, "benchmark-overlap", compute_overlap)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """For each language and source, rank the most divergent sources and top ten distinctive terms."""
    return audit_sources(_read_repartitioned_corpus(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to its original size, with source weights cycling through 1, 2 and 3.

    Each document is capped at three copies, and sampling favours a high type-token ratio.
    """
    weights = assign_cyclic_weights(read_corpus_table(spark, folder), SOURCE_WEIGHTS)
    plan = plan_mix(
        _read_repartitioned_corpus(spark, folder),
        weights,
        importance=type_token_ratio(),
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle (FIM) to 90% of documents, and restore each text from the output."""
    return apply_fill_in_middle(_read_repartitioned_corpus(spark, folder)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored(), 256).alias("restored_sha256"),
    )


def _read_repartitioned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, folder), "doc_id")


def _format_spans(spans_column: str) -> Column:
    formatted = transform(
        spans_column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
