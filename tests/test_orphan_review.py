"""Tests for the review list of orphan postings."""

from pyspark.sql import DataFrameWriter

from abasto.plans import orphans
from abasto.sources.tables import read_tables
from tests.support import collect_sorted


def test_review_list_keeps_source_values_and_scans_postings_once(
    spark, awkward, tmp_path, monkeypatch
):
    input_files = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        input_files.append("".join(writer._df.inputFiles()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    tables = read_tables(spark, awkward, "postings", "po_lines")
    result = orphans.match_postings(**tables, output=str(tmp_path))
    assert sum("/postings.parquet" in files for files in input_files) == 1
    expected_df = tables["postings"].join(result.matches.filter("is_orphan"), "src_row")
    columns = *tables["postings"].columns, "order_row", "score"
    assert (
        collect_sorted(result.review, *columns)
        == collect_sorted(expected_df, *columns)
        != []
    )
