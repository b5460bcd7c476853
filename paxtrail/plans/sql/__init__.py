"""Reference SQL: one DuckDB-compatible statement per query, stating what the
query returns over the raw feed tables registered as views by name. Tests
compare each Spark job with its statement."""

from __future__ import annotations

from importlib import resources


def reference_queries() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
