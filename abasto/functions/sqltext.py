"""Identifier quoting and literal formatting for Spark SQL expression strings.

Parsing one SQL expression takes a single JVM call, whereas a chain of Column methods takes
dozens. This keeps planning fast for a 60-column report.
"""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal


def quoted(name: str) -> str:
    """Quote a column name so it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | Decimal | date | list | tuple) -> str:
    """Format a Python value as a SQL literal. Lists and tuples become arrays."""
    if isinstance(value, str):
        # Also escape braces to prevent Spark's variable substitution of "${name}".
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"No SQL literal for {value!r}")
