"""Record linkage for orphan postings, which the report drops due to a missing or corrupt join key.

A posting has the same value and requester as its order line and is dated after the order. That is
usually enough to identify the line without the order number. Postings with a valid key serve as
ground truth: they are matched with the order number masked, and the result is compared with the
line they actually reference.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from abasto.functions.sqltext import quoted
from abasto.operators.linkage import (
    Comparison,
    LinkModel,
    banded_comparison,
    equality,
    link_records,
)
from abasto.operators.lookups import lookup_join
from abasto.operators.neighbourhoods import generate_candidate_pairs
from abasto.plans import prepare
from abasto.session import materialize, run_concurrently
from abasto.sources.store import VersionedFolder, write_dataset, write_json

log = logging.getLogger(__name__)

# Each field is absent from at least one blocking key, so any single corrupt field is tolerated.
BLOCKING_KEYS = (
    ("value", "article"),
    ("value", "po_item", "requester"),
    ("article", "po_item", "requester"),
    ("po_no", "po_item"),
    ("po_no", "article"),
)

_DAYS_AFTER_ORDER = "datediff(record.day, target.day)"
COMPARISONS = (
    *map(equality, ("po_no", "article", "po_item", "requester", "value")),
    banded_comparison(
        "days_to_approval",
        f"IF(record.is_approved, {_DAYS_AFTER_ORDER}, NULL)",
        (3, 14, 45),
    ),
    banded_comparison(
        "days_to_document",
        f"IF(record.is_approved, NULL, {_DAYS_AFTER_ORDER})",
        (90, 365),
    ),
    Comparison("line", "int(target.is_deleted)", ("live", "deleted")),
)

# Services have no material, so a null material is informative and is compared as an empty string.
# Reversals negate the value, so values are compared with abs().
_SHARED_MATCH_COLUMNS = (
    "coalesce(material, '') AS article",
    "po_item",
    "trim(requester) AS requester",
)

_REVIEW_COLUMNS = (*prepare.ORDER_KEY, "requester", "supplier", "po_date", "net_price")


class PostingMatches(NamedTuple):
    """The persisted results of :func:`match_postings`."""

    matches: DataFrame
    review: DataFrame
    quality: dict[str, float | None]
    model: LinkModel


def match_postings(
    postings: DataFrame,
    po_lines: DataFrame,
    output: str,
    min_score: float = 0.5,
    max_neighbours: int = 4,
) -> PostingMatches:
    """Publish each posting's likeliest order line, the orphans for review, and ``quality.json``.

    ``matches`` has ``is_orphan``, and the line's ``src_row`` as ``order_row`` if its ``score`` is
    above ``min_score``. Lines that fit equally well share the score, so by default neither of two
    twins is proposed. Copies of a posting get the same line. Where more lines agree in a whole
    block, the ``reach`` nearest in time on either side are weighed.

    ``quality`` has the shares of intact postings that got their own line, another, or none.
    """
    lines = prepare.order_lines(
        po_lines, ("src_row", "po_deletion_flag", *_REVIEW_COLUMNS)
    )
    lines = materialize(
        lines.select("order_ref", "src_row", "po_deleted", *_REVIEW_COLUMNS),
        "order-lines",
    )
    posting_records = materialize(
        _build_match_records(postings, lines), "posting-evidence"
    )
    records = materialize(
        posting_records.selectExpr("record_id AS id", "record.*").distinct(), "records"
    )
    targets = lines.selectExpr(
        "src_row AS id",
        "po_no",
        *_SHARED_MATCH_COLUMNS,
        "abs(net_price) AS value",
        "po_date AS day",
        "po_deleted <> '' AS is_deleted",
    )
    candidate_pairs = generate_candidate_pairs(
        records, targets, BLOCKING_KEYS, "day", max_neighbours
    )
    links, model = link_records(
        records, targets, candidate_pairs, COMPARISONS, n_strata=2
    )
    accepted_links = links.filter(col("score") > min_score).withColumnRenamed(
        "target_id", "order_row"
    )
    accepted_links = materialize(accepted_links, "links")
    matches = lookup_join(posting_records, accepted_links, "record_id").selectExpr(
        "src_row", "own_row IS NULL AS is_orphan", "order_row", "score", "own_row"
    )

    spark = postings.sparkSession
    with VersionedFolder(spark, output).new_version() as path:
        matches = write_dataset(matches, f"{path}/matches")
        review, quality = run_concurrently(
            spark,
            lambda: write_dataset(
                _build_review_table(posting_records, accepted_links, lines),
                f"{path}/review",
            ),
            lambda: _compute_quality_metrics(matches),
        )
        write_json(
            spark,
            f"{path}/quality.json",
            {**quality, "weights_in_bits": model.weights()},
        )
    log.info("Intact postings, matched without their order number: %s", quality)
    return PostingMatches(matches.drop("own_row"), review, quality, model)


def _build_match_records(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each posting's match features (``record``) and, if its key is valid, its ``own_row``.

    Many postings share a record, so a blanket order is compared once and counts once in model
    fitting. Orphans with an order number form a separate stratum, because usually their order line
    no longer exists. The ``orphan`` struct keeps the raw columns, so the review table does not need
    to join back to the postings.
    """
    order_row_lookup = lines.selectExpr("order_ref", "src_row AS own_row")
    document_date_expr = (
        "coalesce(receipt_date, date(entered_at), posting_date, invoice_date)"
    )
    feature_exprs = (
        "IF(own_row IS NULL, po_no, NULL) AS po_no",
        *_SHARED_MATCH_COLUMNS,
        "abs(req_net_value) AS value",
        f"coalesce(approval_date, {document_date_expr}) AS day",
        "approval_date IS NOT NULL AS is_approved",
        "int(own_row IS NULL AND po_no IS NOT NULL) AS stratum",
    )
    raw_aliases = {c: f"extracted_{c}" for c in (*prepare.CODE_COLUMNS, "requester")}
    raw_columns = {raw_aliases[c]: col(c) for c in postings.columns if c in raw_aliases}
    raw_fields_sql = ", ".join(
        f"{quoted(raw_aliases.get(c, c))} AS {quoted(c)}" for c in postings.columns
    )
    normalized_df = prepare.normalize_keys(postings.withColumns(raw_columns))
    return lookup_join(normalized_df, order_row_lookup, "order_ref").selectExpr(
        "src_row",
        "own_row",
        f"IF(own_row IS NULL, struct({raw_fields_sql}), NULL) AS orphan",
        f"struct({', '.join(feature_exprs)}) AS record",
        "unhex(md5(to_json(record))) AS record_id",
    )


def _build_review_table(
    posting_records: DataFrame, links: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each orphan's raw columns joined to its proposed order line, if any."""
    line_lookup = lines.selectExpr(
        "src_row AS order_row", *(f"{c} AS line_{c}" for c in _REVIEW_COLUMNS)
    )
    orphans = lookup_join(posting_records.filter("own_row IS NULL"), links, "record_id")
    return lookup_join(
        orphans.select("orphan.*", "order_row", "score"), line_lookup, "order_row"
    )


def _compute_quality_metrics(matches: DataFrame) -> dict[str, float | None]:
    conditions = {
        "share_right": "order_row = own_row",
        "share_wrong": "order_row <> own_row",
        "share_unmatched": "order_row IS NULL AND NOT is_orphan",
    }
    metrics_df = matches.selectExpr(
        "count(own_row) AS n_tested",
        *(
            f"try_divide(count_if({c}), count(own_row)) AS {name}"
            for name, c in conditions.items()
        ),
        "count_if(is_orphan) AS n_orphans",
        "count_if(is_orphan AND order_row IS NOT NULL) AS n_proposed",
    )
    return metrics_df.first().asDict()
