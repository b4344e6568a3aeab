"""Discover approximate keys and functional dependencies in the extracts, and list violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from abasto.operators.dependencies import Dependency, find_violations, near_dependencies
from abasto.operators.lookups import union_all
from abasto.plans import prepare
from abasto.session import run_concurrently

MAX_VIOLATION_RATE = 0.02

# Identifier and categorical columns only. Amounts and free text are nearly unique, so they would
# yield uninformative dependencies.
PROFILED_COLUMNS = {
    "requisitions": "req_no req_item material requester req_date unit".split(),
    "po_lines": "po_no po_item material supplier po_date currency release_strategy".split(),
    "work_orders": "work_order work_center location_name object_name equipment".split(),
}

_RULE_SCHEMA = (
    "extract string, determinant array<string>, dependent string, "
    "n_rows bigint, n_tested bigint, n_exceptions bigint"
)


def profile_dependencies(
    extracts: Mapping[str, DataFrame],
    max_violation_rate: float = MAX_VIOLATION_RATE,
    columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS,
) -> DataFrame:
    """Return each extract's minimal keys and dependencies that hold within ``max_violation_rate``.

    ``dependent`` is null for a key. Codes are normalized and requesters upper-cased first.
    """
    spark = next(iter(extracts.values())).sparkSession
    dependencies = _discover_per_extract(extracts, max_violation_rate, columns)
    return spark.createDataFrame(
        [(name, *dep) for name in dependencies for dep in dependencies[name]],
        _RULE_SCHEMA,
    )


def find_dependency_violations(
    extracts: Mapping[str, DataFrame],
    max_violation_rate: float = MAX_VIOLATION_RATE,
    columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS,
) -> DataFrame:
    """Return the rows that violate a :func:`profile_dependencies` result, with the expected value.

    A dependency is only checked if it also holds within ``max_violation_rate`` among the tested
    rows. Duplicate keys are not reported here.
    """
    violation_dfs = []
    for name, dependencies in _discover_per_extract(
        extracts, max_violation_rate, columns
    ).items():
        confirmed = [
            dep
            for dep in dependencies
            if dep.n_exceptions <= max_violation_rate * dep.n_tested
        ]
        violations = find_violations(
            _normalize_extract(extracts[name]), confirmed, "src_row"
        )
        violation_dfs.append(violations.select(lit(name).alias("extract"), "*"))
    return union_all(violation_dfs)


def _discover_per_extract(
    extracts: Mapping[str, DataFrame],
    max_violation_rate: float,
    columns: Mapping[str, Sequence[str]],
) -> dict[str, list[Dependency]]:
    spark = next(iter(extracts.values())).sparkSession
    tasks = (
        partial(
            near_dependencies, _normalize_extract(df), columns[name], max_violation_rate
        )
        for name, df in extracts.items()
    )
    return dict(zip(extracts, run_concurrently(spark, *tasks)))


def _normalize_extract(df: DataFrame) -> DataFrame:
    return (
        prepare.normalize_keys(df)
        if "requester" in df.columns
        else prepare.normalize_codes(df)
    )
