"""Tests for the control totals of exported side tables."""

from decimal import Decimal

from pyspark.sql.functions import coalesce

from abasto.plans import prepare
from abasto.plans.side_tables import SIDE_TABLE_HEADERS, compute_control_totals
from tests.support import create_df, get_shuffles


def test_control_totals_are_exact_and_do_not_shuffle_label_columns(spark):
    # The corrupt keys are synthetic; one mimics the string that a valid key is derived from.
    corrupt_keys = [None, None, "abc", '["1","7","10"]']
    rows = [(1, "7", 10, Decimal("9999999999999999.99"), key) for key in corrupt_keys]
    schema = "po_no bigint, material string, po_item int, net_price decimal(18,2), damaged string"
    keyed_df = prepare.with_published_keys(
        create_df(spark, schema, [*rows, (None,) * 5])
    )
    exported_df = keyed_df.withColumn("po_key", coalesce("damaged", "po_key")).drop(
        "damaged"
    )
    totals_df = compute_control_totals({"ME2N_OC": exported_df})
    assert not {"dataset", "header"} & {
        c for _, columns in get_shuffles(totals_df) for c in columns
    }
    totals_by_header = {row.header: row[2:] for row in totals_df.collect()}
    headers = SIDE_TABLE_HEADERS["ME2N_OC"]
    assert totals_by_header[headers["po_key"]] == (5, 4, 3, None)
    assert totals_by_header[headers["net_price"]] == (
        5,
        4,
        1,
        Decimal("39999999999999999.96"),
    )
