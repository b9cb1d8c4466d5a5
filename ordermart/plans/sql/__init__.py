"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is a self-contained statement over the warehouse tables registered
as views under their own names.  The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
