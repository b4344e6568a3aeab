from __future__ import annotations

import inspect
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from abasto.llm import queries
from abasto.session import materialize, run_concurrently, get_checkpoint_dir
from tests.llm.corpora import (
    LONG_TEXT,
    collect_checking_passthrough,
    corpus,
    generate_words,
)
from tests.support import sorted_rows, collect_sorted, settings


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer, question, article, *other_texts = (
        " ".join(generate_words(Random(n), 80)) for n in range(9)
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    unknown_language = [
        (20, None),
        (21, ""),
        (22, "12 34"),
        (23, "они пошли в сад"),
        (None, None),
    ]
    with_footer = [(n, f"{other_texts[n]}\n{footer}") for n in range(4)] + [
        (4, footer),
        (5, footer),
    ]
    footer_deduplicated = [(n, other_texts[n]) for n in range(4)] + [
        (4, ""),
        (5, footer),
    ]
    contaminated = [(30, f"{other_texts[4]} {question}")]
    duplicates = [(11, article), (12, f"{article} too"), (10, article), *contaminated]
    clean = [
        (10, article),
        (None, other_texts[5]),
        (31, f"{article * 900} {LONG_TEXT}"),
    ]
    expected_by_stage = [
        with_footer + duplicates + contaminated + clean,
        footer_deduplicated + duplicates + contaminated + clean,
        footer_deduplicated + contaminated + clean,
        footer_deduplicated + clean,
        footer_deduplicated + clean,
    ]

    docs_df = corpus(spark, unknown_language + expected_by_stage[0]).withColumns(
        {"lang": expr("IF(doc_id < 20, 'xx', NULL)"), "n_chars": lit(None).cast("long")}
    )
    input_dtypes = docs_df.dtypes
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        rows = collect_checking_passthrough(docs_df)
        assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(
            expected
        ), name
    for row in rows:
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        assert row.decoded.replace("</w>", "").replace(" ", "") == "".join(
            row.text.split()
        )


def test_run_drops_emptied_texts_and_removes_intermediate_checkpoints(spark, tmp_path):
    footer, *articles = (" ".join(generate_words(Random(n), 80)) for n in range(5))
    texts = [
        footer,
        f"{footer}\n \n{footer}",
        *(f"{article}\n{footer}" for article in articles),
    ]
    documents = pa.table({"doc_id": range(6), "text": texts, "lang": ["xx"] * 6})
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": ["none"]}), tmp_path / "benchmark.parquet"
    )
    get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}):
            result_df = corpus_pipeline.run(spark, str(tmp_path), drop_emptied=True)
    assert collect_sorted(result_df.selectExpr("doc_id", "n_tokens > 0")) == [
        (n, True) for n in range(2, 6)
    ]
    assert [path.name.partition("-")[0] for path in tmp_path.glob("scratch/*")] == [
        "bpe_tokens"
    ]


def test_empty_tables_produce_empty_results(spark, sample, tmp_path):
    for name in ("documents", "pages", "benchmark"):
        empty_table = pq.read_schema(f"{sample}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    functions = filter(inspect.isfunction, vars(queries).values())
    jobs = [
        job
        for job in functions
        if {"spark", "folder"} <= {*inspect.signature(job).parameters}
    ]
    assert len(jobs) >= 10

    def count_rows(job) -> int:
        return len(job(spark, str(tmp_path)).collect())

    counts = run_concurrently(
        spark, *(partial(count_rows, job) for job in [*jobs, corpus_pipeline.run])
    )
    assert set(counts) == {0}
