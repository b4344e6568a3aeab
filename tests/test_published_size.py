"""Tests for output size and shuffled columns when publishing the side tables."""

from abasto.plans import postings, requesters, side_tables
from abasto.plans.report import ReportSettings
from abasto.sources.store import write_dataset, write_datasets
from abasto.sources.tables import read_extracts
from tests.support import (
    AS_OF,
    make_requester_master,
    collect_sorted,
    settings,
    get_shuffles,
)


def test_hashed_keys_compress_to_half_size_unless_codec_is_overridden(spark, tmp_path):
    def measure_bytes_per_key(name):
        keys_df = spark.range(0, 5000, 1, 1).selectExpr("sha2(string(id), 256) AS key")
        write_dataset(keys_df, str(tmp_path / name))
        return (
            sum(file.stat().st_size for file in (tmp_path / name).glob("*.parquet"))
            / 5000
        )

    assert measure_bytes_per_key("default") < 40
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert measure_bytes_per_key("named") > 60


def test_latest_receipts_are_pruned_to_key_and_date_before_reshuffle(
    spark, awkward, tmp_path
):
    extracts = read_extracts(spark, awkward)
    matches = requesters.materialize_matches(
        [extracts["postings"]], make_requester_master(spark)
    )
    tables = side_tables.build_side_tables(extracts, matches, ReportSettings(AS_OF))
    state_df = side_tables.derive_reduced_extracts(
        write_datasets(spark, tables, str(tmp_path))
    ).document_state
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ["order_ref", "last_receipt"] in [
            columns for _, columns in get_shuffles(state_df)
        ]
    expected_df = postings.document_state(postings.documents(extracts["postings"]))
    assert collect_sorted(state_df, *expected_df.columns) == collect_sorted(expected_df)
