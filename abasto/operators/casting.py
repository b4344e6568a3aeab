"""Cast the raw string columns of a DataFrame to their target types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from abasto.functions import parsing
from abasto.functions.sqltext import quoted


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], fill: bool = False
) -> DataFrame:
    """Cast the string columns listed in ``column_types``, ignoring any missing from ``df``.

    Unparseable values become null. With ``fill``, nulls are replaced with a default: 0, 1970-01-01
    or ``Unknown``.
    """
    parse = parsing.parsed_or_default if fill else parsing.parsed

    def build_cast_expr(column: str) -> str:
        quoted_name = quoted(column)
        return (
            f"{parse(quoted_name, column_types[column])} AS {quoted_name}"
            if column in column_types
            else quoted_name
        )

    return df.selectExpr(*map(build_cast_expr, df.columns))


def count_cast_failures(
    df: DataFrame, column_types: Mapping[str, str]
) -> dict[str, int]:
    """Count values that :func:`cast_columns` cannot parse, omitting columns without failures."""
    count_exprs = [
        f"count_if({parsing.fails_to_parse(quoted(column), column_types[column])}) AS {quoted(column)}"
        for column in df.columns
        if column in column_types
    ]
    failure_counts = df.selectExpr(*count_exprs).first().asDict() if count_exprs else {}
    return {column: count for column, count in failure_counts.items() if count}
