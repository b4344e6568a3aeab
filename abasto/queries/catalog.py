"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from abasto.queries import (
    backfills,
    cleaning,
    data_quality,
    ingestion,
    line_facts,
    predictions,
    purchasing,
    reports,
    stores,
)

QUERY_MODULES = (
    reports,
    ingestion,
    cleaning,
    line_facts,
    data_quality,
    purchasing,
    stores,
    predictions,
    backfills,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``QUERY_MODULES`` by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
