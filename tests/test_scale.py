"""Tests for query plans at scale, simulating tables too large to broadcast with one hot key."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from abasto.operators import fuzzy, ordering, word_sets
from abasto.operators.lookups import lookup_join
from abasto.plans import audit, postings, publishing, report
from abasto.queries import cleaning, line_facts
from abasto.sources.tables import read_extracts, read_table
from abasto.streaming.receipts import OrderReceipts
from abasto.streaming.runner import read_stream
from tests.support import (
    AS_OF,
    assert_same_rows,
    get_physical_plan,
    settings,
    get_shuffles,
    table,
    write_table,
)

# Scale Spark's size thresholds down to the sample data, keeping the default skew factor. As on a
# cluster, there are enough partitions to detect a skewed one even though its rows compress well.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def with_skewed_values(df, **values):
    """Introduce skew by setting the given column values on every second row."""
    is_hot = col("src_row") % 2 == 0
    return df.withColumns(
        {c: when(is_hot, v).otherwise(col(c)) for c, v in values.items()}
    )


def test_null_join_keys_are_spread_across_partitions_without_aqe(spark):
    df = spark.range(8000).selectExpr(
        "id AS src_row", "IF(id % 10 = 0, id, NULL) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("nullif(id, 1) AS key", "true AS found")
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        by_partition = lookup_join(df, lookup_df, "key").groupBy(spark_partition_id())
        _, sizes, match_counts = zip(
            *by_partition.agg(count("*"), count("found")).collect()
        )
    assert (sum(sizes), sum(match_counts)) == (8000, 800) and max(sizes) < 1200


def test_report_lookups_use_skew_joins_for_hot_keys(spark, sample):
    tables = read_extracts(spark, sample)
    tables["requisitions"] = with_skewed_values(
        tables["requisitions"],
        po_no=4400000017,
        material="700017",
        req_po_item=10,
        description="x",
        requester="x",
    )

    def build_report():
        master_df = read_table(spark, sample, "requester_master")
        return report.build_procurement_report(
            tables, master_df, report.ReportSettings(AS_OF)
        )

    expected = build_report().collect()
    with settings(spark, LARGE_SCALE_CONF):
        report_df = build_report()
        assert_same_rows(report_df.collect(), expected)
    skew_join_keys = set(
        re.findall(
            r"Join\(skew=true\) \[coalesce\((\w+)#", get_physical_plan(report_df)
        )
    )
    assert skew_join_keys >= {
        "order_ref",
        "material",
        "po_year",
        "requester",
        "description",
    }


def test_lookup_shuffles_of_requisition_lines_exclude_payload_columns(spark, awkward):
    master_df = read_table(spark, awkward, "requester_master")
    inputs = read_extracts(spark, awkward), master_df, report.ReportSettings(AS_OF)
    with settings(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffles(report.build_procurement_report(*inputs))
    # Skip the monthly FX join: the rates stay small, so it only shuffles when broadcast is disabled.
    line_shuffles = [
        set(columns)
        for keys, columns in shuffles
        if "req_no" in columns and "po_year" not in keys
    ]
    assert line_shuffles and not any(
        {"supplier", "payment_terms"} & columns for columns in line_shuffles
    )


def test_blanket_order_history_is_split_across_partitions(spark, sample):
    skewed_postings_df = with_skewed_values(
        read_table(spark, sample, "postings"),
        po_no=4400000017,
        material="700017",
        po_item=10,
    )
    requisitions_df = read_table(spark, sample, "requisitions")
    expected = postings.build_line_posting_history(
        requisitions_df, skewed_postings_df
    ).collect()
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        history_df = postings.build_line_posting_history(
            requisitions_df, skewed_postings_df, tile_size=100
        )
        rows = history_df.select(spark_partition_id(), "*").collect()
    assert_same_rows([row[1:] for row in rows], expected)
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 5


def test_scan_in_order_parallelizes_a_single_group(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 256)
    df = spark.range(40_000).withColumn("key", lit("hot"))
    scanned_df = ordering.scan_in_order(df, ["key"], ["id"], position="position")
    counts_df = scanned_df.groupBy(spark_partition_id()).agg(
        expr("count_if(position = id + 1) AS n")
    )
    sizes = [row.n for row in counts_df.collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 10_000


@pytest.mark.parametrize("conf", [{}, NO_AQE_NO_BROADCAST_CONF])
def test_score_names_uses_all_cores_on_small_input(spark, sample, conf):
    requisitions_df, master_df = (
        read_table(spark, sample, n) for n in ("requisitions", "requester_master")
    )
    with settings(spark, conf):
        scores_df = fuzzy.score_names(requisitions_df, "requester", master_df)
        n_nonempty_partitions = (
            scores_df.select(spark_partition_id()).distinct().count()
        )
    assert n_nonempty_partitions == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "query",
    [cleaning.latest_posting, cleaning.requisition_lines, cleaning.distinct_postings],
)
def test_deduplication_uses_partial_aggregation_and_a_single_shuffle(
    spark, sample, query
):
    after_shuffle, before_shuffle = get_physical_plan(query(spark, sample)).split(
        "Exchange"
    )
    assert "partial_min" in before_shuffle and "Window" not in after_shuffle


def test_report_shuffles_ordering_key_once_per_row_not_per_column(spark, awkward):
    shuffles = []

    def record_shuffles(df, label):
        shuffles.extend(get_shuffles(df))
        return df

    master_df = read_table(spark, awkward, "requester_master")
    inputs = read_extracts(spark, awkward), master_df, report.ReportSettings(AS_OF)
    report.build_parts_from_extracts(*inputs, store=record_shuffles)
    large_shuffles = [
        columns for keys, columns in shuffles if "req_no" in keys or "order_ref" in keys
    ]
    assert max(columns.count("extremumOrdering") for columns in large_shuffles) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(line_facts.pending_approver(spark, sample))
    scanned_columns = {
        column
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    key_columns = {
        "src_row",
        "req_no",
        "req_item",
        "material",
        "po_no",
        "req_po_item",
        "po_item",
    }
    assert scanned_columns == key_columns | {
        "release_strategy",
        "release_state",
        "open_qty",
    }
    assert "PushedFilters: [IsNotNull(po_no)" in plan


def count_rows_per_partition(df):
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


def test_many_to_many_line_posting_join_is_spread_across_partitions(spark):
    requisitions_df = table(
        spark, "requisitions", *({"req_no": n, "po_no": 1} for n in range(2_000))
    )
    postings_df = table(spark, "postings", *[{"po_no": 1}] * 9_000)
    with settings(spark, NO_BROADCAST_CONF):
        sizes = count_rows_per_partition(
            postings.build_line_posting_history(requisitions_df, postings_df)
        )
    assert sum(sizes) == 18_000_000 and max(sizes) < sum(sizes) / 4


def test_many_to_many_order_receipt_join_is_spread_across_partitions(spark, tmp_path):
    order, receipt = (
        {"po_no": 1, date_col: "2023-01-01"} for date_col in ("po_date", "receipt_date")
    )
    streams = {"po_lines": [order] * 2_000, "postings": [receipt] * 9_000}
    for name, rows in streams.items():
        write_table(tmp_path / name / "all.parquet", name, rows)
    with settings(spark, NO_BROADCAST_CONF):
        job = OrderReceipts(spark, f"{tmp_path}/output")
        job.start(
            *(read_stream(spark, tmp_path / n, n) for n in streams)
        ).awaitTermination()
    sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("matches/*.parquet")
    ]
    assert sum(sizes) == 18_000_000 and max(sizes) < sum(sizes) / 4


def test_many_to_many_text_similarity_join_is_spread_across_partitions(spark):
    spelling_expr = (
        "concat('a', repeat(' ', id % 50 + 1), 'b', repeat(' ', id div 50 + 1), 'c d')"
    )
    texts_df = spark.range(11_000).selectExpr(
        f"IF(id < 2000, {spelling_expr}, 'a b c d ' || id) AS text"
    )
    with settings(spark, NO_BROADCAST_CONF):
        sizes = count_rows_per_partition(word_sets.find_similar_texts(texts_df, "text"))
    assert (
        sum(sizes) == 2_000 * 9_000 + 2_000 * 1_999 // 2 and max(sizes) < sum(sizes) / 4
    )


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [("report", (2, 1, 2)), ("side tables", (2, 2, 5)), ("counts", (3, 1, 2))],
)
def test_large_table_scan_counts_are_bounded(
    spark, sample, tmp_path, monkeypatch, job, most_scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    master_df = read_table(spark, sample, "requester_master")
    inputs = read_extracts(spark, sample), master_df, report.ReportSettings(AS_OF)
    if job == "counts":
        audit.count_rows_by_stage(*inputs).write.parquet(f"{tmp_path}/counts")
    else:
        publishing.publish_report(
            *inputs, str(tmp_path), with_side_tables=job == "side tables"
        )
    for name, limit in zip(("requisitions", "po_lines", "postings"), most_scans):
        assert 0 < "".join(plans).count(f"/{name}.parquet") <= limit, name
