"""Shared utilities for fitting models and publishing predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from abasto.sources.store import VersionedFolder, write_dataset, write_json

log = logging.getLogger(__name__)


class Predictions(NamedTuple):
    """Predicted rows and held-out quality metrics. A metric is None if there are no test rows."""

    rows: DataFrame
    quality: dict[str, float | None]

    def publish(self, output_path: str) -> DataFrame:
        """Write the rows and ``quality.json`` as one version, and return the rows as read back."""
        spark = self.rows.sparkSession
        log.info("Held-out quality: %s", self.quality)
        with VersionedFolder(spark, output_path).new_version() as version_path:
            write_json(spark, f"{version_path}/quality.json", self.quality)
            return write_dataset(self.rows, f"{version_path}/predictions")


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a linear regression on SQL ``features`` in one pass and return it as an expression."""
    if train_df.isEmpty():
        return lit(0.0)
    feature_exprs = [f"double({feature})" for feature in features]
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(feature_exprs)})")
    ).alias("features")
    estimator = LinearRegression(labelCol=label_col, solver="normal", regParam=1e-4)
    model = estimator.fit(train_df.select(label_col, feature_vector))
    weighted_terms = (
        f"{float(weight)}D * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(" + ".join([f"{model.intercept}D", *weighted_terms]))


def log_scale(amount: str) -> str:
    """Return SQL that log-scales ``amount`` and stays finite for null, zero or negative values."""
    return f"log1p(abs(coalesce({amount}, 0)))"
