"""Score idle materials by their similarity to the listed critical spares.

Materials are hashed into folds, and each fold is scored by a logistic regression trained on the
other folds, so a material's own label never leaks into its score.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from abasto.models.fitting import Predictions, log_scale
from abasto.operators.lookups import union_all
from abasto.plans import prepare
from abasto.plans.stock import with_criticality
from abasto.session import materialize, run_concurrently, new_scratch_path

# Part names come from a small vocabulary, so few hash buckets are enough.
_TERM_BUCKETS = 1 << 12
# Number of score bins used to compute the AUC.
_SCORE_STEPS = 10_000


def score_criticality(
    idle_stock: DataFrame, critical_parts: DataFrame, num_folds: int = 3
) -> Predictions:
    """Predict a 0 to 1 ``score`` per material from its description, unit, currency and stock."""
    materials = with_criticality(
        prepare.deduplicate_by_code(idle_stock, "material"), critical_parts
    )
    features_df = _build_features(materials, num_folds)
    fold_counts = features_df.groupBy("fold", "is_critical").count().collect()

    def score_fold(fold: int) -> DataFrame:
        label_counts = Counter()
        for other_fold, is_critical, count in fold_counts:
            label_counts[is_critical] += count if other_fold != fold else 0
        return _fit_and_score(
            features_df.filter(f"fold = {fold}"),
            features_df.filter(f"fold <> {fold}"),
            label_counts,
        )

    scored_folds = run_concurrently(
        idle_stock.sparkSession, *(partial(score_fold, n) for n in range(num_folds))
    )
    scores_df = union_all(
        fold_df.select("material", "is_critical", "score") for fold_df in scored_folds
    )
    return Predictions(scores_df, {"held_out_auc": _compute_auc(scores_df)})


def _build_features(materials: DataFrame, num_folds: int) -> DataFrame:
    """Build roughly unit-scale features, so one regularization strength suits terms and amounts."""
    inputs_df = materials.selectExpr(
        "material",
        "is_critical",
        "double(is_critical) AS label",
        f"int(pmod(xxhash64(material), {num_folds})) AS fold",
        r"""array_union(
            regexp_extract_all(upper(coalesce(description, '')), r'(?<!\S)\p{L}++(?![0-9-])', 0),
            array(concat_ws('=', 'unit', unit), concat_ws('=', 'currency', currency))
        ) AS terms""",
        f"{log_scale('stock_value')} / 4 AS value",
        f"{log_scale('stock_qty')} / 4 AS quantity",
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=_TERM_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=["hashed", "value", "quantity"], outputCol="features"
    )
    assembled_df = assembler.transform(hashing_tf.transform(inputs_df)).withMetadata(
        "features", {}
    )
    return materialize(
        assembled_df.select("material", "is_critical", "label", "fold", "features"),
        "criticality",
    )


def _fit_and_score(
    test_df: DataFrame, train_df: DataFrame, label_counts: Counter
) -> DataFrame:
    if not (label_counts[True] and label_counts[False]):
        return test_df.withColumn(
            "score", lit((label_counts[True] + 1) / (label_counts.total() + 2))
        )
    estimator = LogisticRegression(
        regParam=1 / label_counts.total(), standardization=False, tol=1e-3
    )
    # A newly fitted model references its session, which Spark 4.1 cannot serialize for executors
    # once it has observed any metrics. Saving and reloading the model drops that reference.
    model_path = new_scratch_path(train_df.sparkSession, "criticality-model")
    estimator.fit(train_df).save(model_path)
    predictions_df = LogisticRegressionModel.load(model_path).transform(test_df)
    return predictions_df.withColumn("score", vector_to_array(col("probability"))[1])


def _compute_auc(scores_df: DataFrame) -> float | None:
    """Compute ROC AUC over binned scores, counting ties as half. Return None without both classes."""
    bin_counts = scores_df.groupBy(expr(f"floor(score * {_SCORE_STEPS})")).agg(
        expr("count_if(is_critical)"), expr("count_if(NOT is_critical)")
    )
    concordant_pairs = n_positive = n_negative = 0
    for _, positives, negatives in sorted(bin_counts.collect()):
        concordant_pairs += positives * (n_negative + negatives / 2)
        n_positive = n_positive + positives
        n_negative = n_negative + negatives
    return (
        concordant_pairs / (n_positive * n_negative)
        if n_positive and n_negative
        else None
    )
