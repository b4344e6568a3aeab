"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), without Python UDFs.

A source whose target is 2.4 times its word count contributes two full copies of every document,
plus a sample for the remaining 0.4. Documents are ranked by ``odds(random) / odds(inclusion)`` and
a predetermined number with the lowest ratios is selected. Each document's selection probability is
then very close to its inclusion probability.

A fixed sample size only gives a fixed word count if documents have similar lengths. Each source is
therefore stratified into narrow length classes, which also preserves its length distribution.
All ranking uses distributed sorts, so there is no limit on the number or size of sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from abasto.llm.batches import temp_column_name
from abasto.llm.corpus import ROW_KEY
from abasto.operators.lookups import lookup_join
from abasto.operators.ordering import number_rows, scan_in_order
from abasto.session import materialize, materialize_with_cleanup

MAX_COPIES = 3

# Lengths within a class differ by less than 20%.
CLASSES_PER_DOUBLING = 4

_UNIT_KEY = ("source", *ROW_KEY)
_STRATUM_KEY = ("source", "length_class")
_RANDOM_STEPS = 1 << 52
_LEAST_IMPORTANCE = 1e-100
_MOST_IMPORTANCE = 1e100


def words(column: str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(column, lit("")), lit(r"\S+"), 0)


def type_token_ratio(column: str = "text") -> Column:
    """Return the fraction of distinct words, an importance score that penalizes repetition."""
    return try_divide(F.size(array_distinct(words(column))), F.size(words(column)))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    numbered_sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered_sources.select(
        "source", get(lit([*map(float, cycle)]), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with its ``copies`` in the mix and their total size, ``taken``.

    The mix is ``share`` times the corpus size, allocated by :func:`compute_source_targets`. ``size``
    defaults to the word count but can be any column, such as a token count. Within a source and
    length class, the probability of the sampled copy is proportional to ``importance``. It is capped
    at 1, and the other documents' odds scale up equally to fill the sample. The output also includes
    the row key, ``source``, ``size``, ``source_size``, ``target`` and the ``inclusion`` probability.

    The random draw depends only on ``seed`` and the row keys, which also break ties. A null source
    is treated as its own source. Null or blank text has size 0 and gets no copies, and documents are
    never truncated. Null, NaN or non-positive importance ranks last. Duplicate rows are sampled
    together, and empty input produces an empty plan. All other columns are ignored, regardless of
    their names.
    """
    if share < 0 or max_copies < 1 or max_copies != int(max_copies):
        raise ValueError(
            "share must not be negative, and max_copies must be a whole number from 1"
        )

    def build_plan() -> DataFrame:
        units = materialize(_build_sampling_units(docs, size, importance), "mix-units")
        strata = units.groupBy(*_STRATUM_KEY).agg(
            expr("count(*) AS n_units"),
            expr("sum(unit_size) AS class_size"),
            expr("sum(importance) AS class_importance"),
            expr(
                "float(sum(importance * unit_size) / sum(importance)) AS size_per_draw"
            ),
        )
        strata = materialize(strata, "mix-strata")
        source_sizes = strata.groupBy("source").agg(
            F.sum("class_size").alias("source_size")
        )
        allocation = _allocate_sample_sizes(
            strata, compute_source_targets(source_sizes, weights, share, max_copies)
        )
        allocated_units = lookup_join(
            units, materialize(allocation, "mix-design"), *_STRATUM_KEY, null_safe=True
        )
        return _explode_units(_pareto_sample(allocated_units, seed)).selectExpr(
            *_UNIT_KEY,
            "size",
            "source_size",
            "target",
            "inclusion",
            "copies",
            "copies * size AS taken",
        )

    return materialize_with_cleanup(docs.sparkSession, "mix", build_plan)


def compute_source_targets(
    source_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return each source's ``source_size`` and its ``target`` size, computed by water-filling.

    Targets are proportional to ``weight`` but capped at ``max_copies`` times the source size, with
    the excess redistributed to the other sources by weight. Every target is therefore
    ``min(cap, level * weight)`` for a common level. Taken in the order in which they reach their
    caps, each source gives a candidate level: the budget left after the earlier sources, divided by
    the remaining weight. The highest candidate is the actual level.

    Sources without a positive weight get a target of 0. Multiple weights for a source are summed.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('infinity')")
    source_weights = valid_weights.groupBy("source").agg(
        expr("double(sum(weight)) AS weight")
    )
    sources = lookup_join(
        source_sizes, source_weights, "source", null_safe=True
    ).selectExpr(
        "source", "source_size", "weight", f"{int(max_copies)} * source_size AS most"
    )
    sources = materialize(sources, "mix-sources")
    running_totals = scan_in_order(
        sources.filter("weight IS NOT NULL"),
        [],
        [expr("most / weight").desc(), "source"],
        running={"open_weight": "weight", "open_most": "most"},
    )
    shortfall_sql = f"{float(share)}D * sum(source_size) - sum(most) FILTER (WHERE weight IS NOT NULL)"
    candidates = running_totals.withColumn(
        "shortfall", sources.agg(expr(shortfall_sql)).scalar()
    )
    level = candidates.agg(expr("max((shortfall + open_most) / open_weight)")).scalar()
    target = least(col("most").cast("double"), zeroifnull(level * col("weight")))
    return sources.select("source", "source_size", target.alias("target"))


def build_mixed_corpus(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned by :func:`plan_mix`, adding a 1-based ``copy`` number."""
    plan_column = temp_column_name()
    selected = plan.filter("copies > 0").select(*_UNIT_KEY, "copies").distinct()
    join_condition = expr(
        f"source <=> {plan_column}.source AND doc_id <=> {plan_column}.doc_id "
        f"AND xxhash64(text) = {plan_column}.text_hash"
    )
    copy_number = explode(sequence(lit(1), col(plan_column)["copies"]))
    joined = docs.join(selected.select(struct("*").alias(plan_column)), join_condition)
    return joined.withColumn("copy", copy_number).drop(plan_column)


def _build_sampling_units(
    docs: DataFrame, size: Column | None, importance: Column | None
) -> DataFrame:
    """Group duplicate rows into sampling units with a size, importance, row count and length class."""
    size = F.size(words()) if size is None else size
    importance = nanvl(
        lit(1.0) if importance is None else importance.cast("double"), lit(0)
    )
    doc_stats = docs.select(
        "source",
        expr("bigint(doc_id) AS doc_id"),
        xxhash64("text").alias("text_hash"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        greatest(importance, lit(_LEAST_IMPORTANCE)).alias("importance"),
    )
    return (
        doc_stats.groupBy(*_UNIT_KEY)
        .agg(
            F.max("size").alias("size"),
            least(F.max("importance"), lit(_MOST_IMPORTANCE)).alias("importance"),
            count("*").alias("n_rows"),
        )
        .selectExpr(
            "*",
            "size * n_rows AS unit_size",
            f"IF(unit_size = 0, -1, int({CLASSES_PER_DOUBLING} * log2(unit_size))) AS length_class",
        )
    )


def _allocate_sample_sizes(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each stratum's full copies (``whole``) and sample size for one more (``n_drawn``).

    A source has at most a few hundred length classes. Their sample sizes are rounded from the
    longest class to the shortest, carrying the rounding error forward in ``owed``.
    """
    fields = "length_class, n_units, class_size, class_importance, size_per_draw"
    strata_by_source = strata.groupBy("source").agg(
        expr(f"sort_array(collect_list(struct({fields})), false) AS classes")
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_size = acc["owed"] + (col("rate") - col("whole")) * stratum["class_size"]
        rounded_count = F.round(try_divide(target_size, stratum["size_per_draw"])).cast(
            "long"
        )
        n_drawn = least(greatest(rounded_count, lit(0)), stratum["n_units"])
        expected_size = when(
            n_drawn == stratum["n_units"], stratum["class_size"]
        ).otherwise(n_drawn * stratum["size_per_draw"].cast("double"))
        sample_counts = array_append(acc["drawn"], n_drawn)
        return struct(
            (target_size - expected_size).alias("owed"), sample_counts.alias("drawn")
        )

    initial_state = expr(
        "named_struct('owed', 0D, 'drawn', CAST(array() AS array<bigint>))"
    )
    return (
        lookup_join(strata_by_source, targets, "source", null_safe=True)
        .selectExpr("*", "zeroifnull(try_divide(target, source_size)) AS rate")
        .selectExpr("*", "int(rate) AS whole")
        .withColumn(
            "drawn", aggregate("classes", initial_state, allocate_stratum)["drawn"]
        )
        .selectExpr("*", "posexplode(classes) AS (place, stratum)")
        .selectExpr(
            "source",
            "stratum.length_class",
            "stratum.n_units",
            "stratum.class_importance",
            "source_size",
            "target",
            "whole",
            "drawn[place] AS n_drawn",
        )
    )


def _pareto_sample(units: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: ``whole``, plus one for the ``n_drawn`` lowest odds ratios in each stratum."""
    random_int_sql = f"pmod(xxhash64({int(seed)}L, doc_id, text_hash), {_RANDOM_STEPS})"
    inclusion_sql = "n_drawn * importance / class_importance"
    scored = units.selectExpr(
        "*",
        f"IF(n_drawn = n_units, 1D, least({inclusion_sql}, 1D)) AS inclusion",
        f"({random_int_sql} + 0.5D) / {_RANDOM_STEPS} AS random",
        "try_divide(random * (1 - inclusion), (1 - random) * inclusion) AS odds_ratio",
    )
    ranked = scan_in_order(
        scored, _STRATUM_KEY, ["odds_ratio", *ROW_KEY], position="rank"
    )
    return ranked.selectExpr(
        "*", "IF(size = 0, 0, whole + int(rank <= n_drawn)) AS copies"
    )


def _explode_units(units: DataFrame) -> DataFrame:
    """Repeat each unit ``n_rows`` times, using two explodes to limit arrays to ``sqrt(n_rows)``."""
    chunk_size_sql = "bigint(ceil(sqrt(n_rows)))"
    chunks = units.selectExpr(
        "*", f"explode(sequence(0, n_rows - 1, {chunk_size_sql})) AS done"
    )
    return chunks.selectExpr(
        "*", f"explode(sequence(1, least({chunk_size_sql}, n_rows - done))) AS repeat"
    )
