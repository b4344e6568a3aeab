"""DuckDB SQL reference implementations of the exact queries, used to validate the Spark plans.

The statements favour clarity over performance and share no code with the library. They expect the
input tables as views and use 2024-01-01 as the as-of date. A file can declare dependencies on other
files in a ``-- uses:`` line.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the names of all statements, including intermediate ones that others depend on."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
