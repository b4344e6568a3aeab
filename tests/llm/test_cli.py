from __future__ import annotations

import pytest

import corpus_pipeline
from abasto.llm import cli, queries
from abasto.sources.store import read_published
from tests.llm.corpora import sample_rows
from tests.support import collect_sorted, stopped_at


def test_cli_publishes_query_to_printed_path(spark, sample, tmp_path, capsys):
    cli.main(["page_texts", "--tables", sample, "--output", str(tmp_path)])
    published_df = spark.read.parquet(capsys.readouterr().out.split()[-1])
    assert collect_sorted(published_df) == collect_sorted(
        queries.page_texts(spark, sample)
    )
    with pytest.raises(SystemExit):
        cli.main(["no_such_query", "--tables", sample, "--output", str(tmp_path)])


def test_pipeline_publishes_stages_atomically(
    spark, sample, tmp_path, capsys, monkeypatch
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    stages = [
        ("even", make_filter_stage("doc_id % 2 = 0")),
        ("thirds", make_filter_stage("doc_id % 3 = 0")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(["--tables", sample, "--output", str(tmp_path)])
    expected = sorted((doc_id,) for doc_id, _ in sample_rows(sample) if doc_id % 6 == 0)
    assert capsys.readouterr().out.splitlines()[1].split()[:2] == [
        "thirds",
        f"{len(expected):,}",
    ]

    stages[0] = "even", make_filter_stage("false")
    with stopped_at("v0000000001"):
        corpus_pipeline.publish(spark, sample, str(tmp_path))
    assert (
        collect_sorted(read_published(spark, str(tmp_path), "thirds"), "doc_id")
        == expected
    )
