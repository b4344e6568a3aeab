"""Tests for reading folders of many small CSV files."""

from abasto.sources import csv_files
from tests.support import collect_sorted, settings


def test_small_files_are_coalesced_and_keep_per_file_record_numbers(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    file_ids = range(1, 6 * n_cores)
    for n in file_ids:
        (tmp_path / f"{n:05}.csv").write_text(f"a,b\n{n},x\n")
    # Spark adds a 4 MB open cost per file, so a 1 MB limit gives each file its own split.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        records_df = csv_files.read_folders(spark, {"stock": str(tmp_path)}).records
    assert 0 < sum("csv-lines" in file for file in records_df.inputFiles()) <= n_cores
    assert collect_sorted(records_df, "file_id", "record_no", "record") == [
        row for n in file_ids for row in [(n, 1, "a,b"), (n, 2, f"{n},x")]
    ]
