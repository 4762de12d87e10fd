"""Reference SQL (DuckDB dialect) stating what each query returns.

One ``<query>.sql`` file per query, over the input tables registered as views
under their own names.  Tests run it next to the Spark job and compare.
Lists whose element order is open are ordered the way the Spark jobs order
them, so list text compares equal.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
