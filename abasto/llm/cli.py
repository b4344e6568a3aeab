"""Run a ready-made corpus query over a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from abasto.llm import queries
from abasto.session import build_session
from abasto.sources.store import VersionedFolder, publish_dataset

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.personal_data,
    queries.license_scan,
    queries.line_dedup,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.source_divergence,
    queries.source_mix,
    queries.infilling_examples,
    queries.bpe_tokens,
    queries.document_shards,
)


def build_base_parser(description: str) -> argparse.ArgumentParser:
    """Build a parser with the input and output folder arguments shared by all corpus jobs."""
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument(
        "--tables", required=True, help="folder with the <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, publish its result and print the output path."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = build_base_parser(__doc__)
    parser.add_argument("query", choices=queries_by_name)
    args = parser.parse_args(argv)
    spark, name = build_session(), args.query
    publish_dataset(queries_by_name[name](spark, args.tables), args.output, name)
    print(f"Wrote {VersionedFolder(spark, args.output).current()}/{name}")
