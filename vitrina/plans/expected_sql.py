"""Expected results of the named queries, written in DuckDB SQL.

Each ``<query>.sql`` beside the plans states what the query returns, over
views named after the raw source tables, independently of the Spark code. The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL text for query ``name``."""
    return resources.files("vitrina.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have an expected-result SQL file."""
    return sorted(p.name[:-4] for p in resources.files("vitrina.plans").iterdir()
                  if p.name.endswith(".sql"))
