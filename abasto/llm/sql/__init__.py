"""DuckDB SQL reference implementations of the corpus queries, used to validate the Spark plans."""

from __future__ import annotations

from importlib import resources


def load_statement(name: str) -> str:
    """Load a self-contained SQL statement that expects a ``documents`` view."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
