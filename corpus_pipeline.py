"""Five-stage pipeline that cleans and tokenizes raw documents for training.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage; ``sf_dir`` is the directory containing the input tables. All stages except the last preserve
the columns of ``docs``. Every stage handles texts of any length without truncation, passes extra
columns through regardless of their names, and accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, count, count_if, size

from abasto.llm import bpe
from abasto.llm.cli import build_base_parser
from abasto.llm.decontamination import drop_contaminated
from abasto.llm.jaccard import drop_near_duplicates
from abasto.llm.language import drop_unknown_languages, fit_languages
from abasto.llm.line_dedup import drop_common_lines
from abasto.llm.queries import load_default_tokenizer, read_corpus_table
from abasto.session import build_session, materialize_with_cleanup
from abasto.sources.store import VersionedFolder, write_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    Rows with a null ``lang`` are excluded from training but are still classified. Duplicate rows
    are kept or dropped together, and a text that ties between two languages is kept.
    """
    return drop_unknown_languages(docs, fit_languages(docs))


def remove_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str, drop_emptied: bool = False
) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``.

    Null texts become empty strings. Documents left blank are kept unless ``drop_emptied`` is set.
    Duplicate rows count as one document and have the same lines removed.
    """
    deduped_df = drop_common_lines(docs, with_counts=False)
    result_df = deduped_df.withColumn("n_chars", char_length("text").cast("long"))
    return result_df.filter(col("text").rlike(r"\S")) if drop_emptied else result_df


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of copies and near copies, keep the document with the smallest id.

    Of repeated rows one stays. Null and blank texts are copies of nothing, and all stay.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are treated as clean. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and ``decoded`` (the text decoded from the token ids).

    Existing columns with these names are overwritten. Null and blank texts produce no tokens, and
    no rows are dropped.
    """
    encoded_df = bpe.encode(docs, load_default_tokenizer(), with_decoded=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, drop_emptied: bool = False) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder.

    Only the final output is retained. See :func:`remove_common_lines` for ``drop_emptied``.
    """
    *upstream_stages, (last_name, last_stage) = _stages(drop_emptied)

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for name, stage in upstream_stages:
            docs = materialize_with_cleanup(
                spark, name, partial(stage, spark, docs, sf_dir)
            )
        return last_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, last_name, run_stages)


def publish(
    spark: SparkSession, sf_dir: str, output: str, drop_emptied: bool = False
) -> dict[str, DataFrame]:
    """Like :func:`run`, but write each stage's result under its name to a new ``output`` version.

    The version becomes current only after the last stage is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    stage_outputs = {}
    with VersionedFolder(spark, output).new_version() as version:
        for name, stage in _stages(drop_emptied):
            docs = stage_outputs[name] = write_dataset(
                stage(spark, docs, sf_dir), f"{version}/{name}"
            )
    return stage_outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn raw documents into tokens, and say how many documents each stage keeps."""
    parser = build_base_parser(main.__doc__)
    parser.add_argument(
        "--drop-emptied",
        action="store_true",
        help="drop documents that have only common lines",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    stage_outputs = publish(spark, args.tables, args.output, args.drop_emptied)
    for name, docs in stage_outputs.items():
        n_rows, n_non_blank = docs.agg(
            count("*"), count_if(col("text").rlike(r"\S"))
        ).first()
        print(
            f"{name:20}{n_rows:>15,} documents, {n_rows - n_non_blank:,} of them blank"
        )
    print(f"Wrote {VersionedFolder(spark, args.output).current()}")


def _stages(drop_emptied: bool) -> list[tuple[str, Callable[..., DataFrame]]]:
    overrides = {
        remove_common_lines: partial(remove_common_lines, drop_emptied=drop_emptied)
    }
    return [(name, overrides.get(stage, stage)) for name, stage in STAGES]


if __name__ == "__main__":
    main()
