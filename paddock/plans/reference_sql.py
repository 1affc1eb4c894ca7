"""Reference SQL for the analytic jobs, as a second statement of what they compute.

Each ``sql/<job>.sql`` file states a job's result as one DuckDB-dialect query over
the raw tables registered as views under their own names. The test-suite runs
both and compares the results; the SQL is never used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference query of job ``name``."""
    return resources.files("paddock.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have a reference query."""
    folder = resources.files("paddock.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
