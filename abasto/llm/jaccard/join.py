"""Distributed Jaccard similarity join. Each stage reduces the work without losing any link.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many private shingles (found in no other document) to link.
3. Sort each remaining set by ascending shingle frequency. Linked sets that differ only in private
   shingles, such as pages from one template, are equally similar to every other set and are merged
   into one equivalence class.
4. Compare classes that share a prefix token in tiles of bounded size (see ``homes``).
5. Compute connected components from the link counts and spanning forest that each tile emits.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from abasto.llm.corpus import (
    ROW_KEY,
    join_materialized,
    select_key_and_text,
    semi_join_rows,
    anti_join_rows,
)
from abasto.llm.jaccard.homes import TILE_SETS, find_links, assign_component_roots
from abasto.llm.jaccard.shingles import with_shingles
from abasto.operators.lookups import lookup_join, union_all
from abasto.session import materialize, materialize_with_cleanup


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's key with ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct ``width``-word n-grams, or a single shingle of all its words if it is shorter. Two rows
    are linked if the Jaccard similarity of their sets is at least ``threshold``. ``n_links`` counts
    a row's neighbors, including exact duplicates, and ``component_id`` is the smallest ``doc_id``
    in its connected component.

    Null or blank text has an empty set and no links. Repeated rows count as duplicates of each
    other. Rows with a null id link normally, but only non-null ids are used for ``component_id``.
    Linked rows also get an opaque ``group_key``, which distinguishes groups even without ids.

    Counting links compares each member of a large near-duplicate cluster that is outside its
    verified clique with the whole cluster. Disabling ``count_links`` skips that work and omits
    ``n_links``; the groups are the same.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    build_groups = partial(
        _group_similar_rows, docs, width, ratio, tile_sets, count_links
    )
    return materialize_with_cleanup(docs.sparkSession, "jaccard", build_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row of each group of :func:`jaccard_groups`: the one with the smallest id.

    Of repeated rows one stays, and a row without an id stays only if its group has no other. Rows
    that link with nothing all stay, even those without words.
    """
    groups = jaccard_groups(docs, width, threshold, count_links=False)
    linked = groups.filter("group_key IS NOT NULL").groupBy("group_key", *ROW_KEY)
    linked = materialize(linked.agg(count("*").alias("n_rows")), "jaccard-linked")
    sort_key = expr("struct(doc_id IS NULL AS nameless, doc_id, text_hash)")
    representatives = linked.groupBy("group_key").agg(F.min(sort_key).alias("keeper"))
    flagged = lookup_join(linked, representatives, "group_key").withColumn(
        "stays", sort_key == col("keeper")
    )
    flagged = materialize(flagged.select(*ROW_KEY, "n_rows", "stays"), "jaccard-linked")
    unique_docs = anti_join_rows(docs, flagged.filter("NOT stays OR n_rows > 1"))
    repeated_keys = flagged.filter("stays AND n_rows > 1")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_rows(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _group_similar_rows(
    docs: DataFrame, width: int, ratio: Fraction, tile_sets: int, count_links: bool
) -> DataFrame:
    rows = materialize(_prefilter_rows(docs, width, ratio), "rows")
    sets = materialize(_deduplicate_sets(rows), "sets")
    ordered_sets = materialize(
        _order_shingles_by_rarity(docs, sets.filter("may_link"), width, ratio),
        "ordered",
    )
    classes = materialize(_build_equivalence_classes(ordered_sets, ratio), "classes")
    links = find_links(classes, ratio, tile_sets, count_links)

    exact_duplicate_groups = sets.selectExpr(
        "set_key", "first_id AS component_id", "weight - 1 AS n_links"
    )
    class_members = ordered_sets.select("set_key", "class_key")
    near_duplicate_groups = lookup_join(
        class_members, _assign_class_components(classes, links), "class_key"
    )
    groups = (
        union_all([exact_duplicate_groups, near_duplicate_groups])
        .groupBy("set_key")
        .agg(
            F.min("component_id").alias("component_id"),
            F.max("n_links").alias("n_links"),
            coalesce(F.max("group_key"), "set_key").alias("group_key"),
        )
        .filter("n_links > 0")
    )
    result = lookup_join(rows, groups, "set_key").selectExpr(
        *ROW_KEY,
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "group_key",
    )
    return result if count_links else result.drop("n_links")


def _prefilter_rows(docs: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Return each row's set size and key, and whether it may share enough shingles to link.

    A set is pruned once more than ``1 - ratio`` of its shingles are known to be private. Sampling
    1.5 times that fraction of the hash range prunes nearly all unrelated documents with a much
    smaller shuffle. Sets that the sample cannot rule out are counted in full later.
    """
    shingled = with_shingles(
        select_key_and_text(docs), width, hash_share=1.5 * (1 - ratio)
    )
    shingled = shingled.withColumn("n_counted", size("shingles"))
    shingled = materialize(shingled.drop("text"), "shingles")
    private_shingles = (
        shingled.selectExpr("explode(shingles) AS shingle", "doc_id")
        .groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.min("doc_id").alias("doc_id"))
        .filter("n_holders = 1")
    )
    # Shared counts are summed across rows with the same id, which can only loosen the filter.
    shared_counts = (
        shingled.select("doc_id", "n_counted")
        .union(private_shingles.select("doc_id", lit(-1)))
        .groupBy("doc_id")
        .agg(F.sum("n_counted").alias("n_shared"))
    )
    shared_upper_bound = expr("n_shingles - n_counted + n_shared")
    return lookup_join(shingled, shared_counts, "doc_id", null_safe=True).select(
        *ROW_KEY,
        "n_shingles",
        "set_key",
        (shared_upper_bound >= _min_shared_shingles(ratio)).alias("may_link"),
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a representative row key and row count."""
    return (
        rows.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            count("*").alias("weight"),
            F.min("doc_id").alias("first_id"),
            F.min("n_shingles").alias("n_shingles"),
            bool_or("may_link").alias("may_link"),
            F.min(struct(*ROW_KEY)).alias("example"),
        )
        .select("*", "example.*", monotonically_increasing_id().alias("node"))
        .drop("example")
    )


def _order_shingles_by_rarity(
    docs: DataFrame, sets: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return the candidate sets, with ``shared`` shingles sorted by ascending global frequency."""
    texts = select_key_and_text(semi_join_rows(docs, sets)).dropDuplicates(ROW_KEY)
    node_texts = lookup_join(
        texts, sets.select(*ROW_KEY, "node"), *ROW_KEY, null_safe=True
    )
    shingled = materialize(
        with_shingles(node_texts, width).select("node", "shingles"), "shingles"
    )
    postings = shingled.selectExpr("node", "explode(shingles) AS shingle")
    shingle_counts = (
        postings.groupBy("shingle").agg(count("*").alias("n")).filter("n > 1")
    )
    shared_shingles = (
        lookup_join(postings, shingle_counts, "shingle")
        .filter("n IS NOT NULL")
        .groupBy("node")
        .agg(expr("sort_array(collect_list(struct(n, shingle))).shingle AS shared"))
    )
    n_shared = size("shared").cast("long")
    intra_class_union_size = 2 * col("n_shingles") - n_shared
    is_mergeable = (
        n_shared * ratio.denominator >= intra_class_union_size * ratio.numerator
    )
    equivalence_key = expr("unhex(md5(concat(n_shingles, string(shared))))")
    return (
        sets.select("node", "set_key", "weight", "first_id", "n_shingles")
        .join(shared_shingles, "node")
        .filter(n_shared >= _min_shared_shingles(ratio))
        .withColumn(
            "class_key", when(is_mergeable, equivalence_key).otherwise(col("set_key"))
        )
    )


def _build_equivalence_classes(ordered_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per class with its prefix length. All rows within a class are linked."""
    return (
        ordered_sets.groupBy("class_key")
        .agg(
            F.min("node").alias("node"),
            F.sum("weight").alias("weight"),
            F.min("first_id").alias("first_id"),
            first("n_shingles").alias("n_shingles"),
            first("shared").alias("shared"),
        )
        .withColumn(
            "n_prefix", (size("shared") - _min_shared_shingles(ratio) + 1).cast("int")
        )
    )


def _assign_class_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each class's connected component and the link count for each of its rows."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_outside"))
    classes_with_counts = classes.select(
        "class_key", "node", "weight", "first_id"
    ).join(link_counts, "node", "left")
    classes_with_root = assign_component_roots(classes_with_counts, links)
    component_ids = classes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.min("class_key").alias("group_key")
    )
    return join_materialized(classes_with_root, component_ids, "root").selectExpr(
        "class_key",
        "component_id",
        "group_key",
        "weight - 1 + coalesce(n_outside, 0) AS n_links",
    )


def _min_shared_shingles(ratio: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another set to link."""
    ceil_numerator = f"n_shingles * {ratio.numerator} + {ratio.denominator - 1}"
    return expr(f"({ceil_numerator}) div {ratio.denominator}")
