"""SQL statements that state what some jobs return, for checking them with DuckDB.

Each ``sql/<job>.sql`` file is written in DuckDB's dialect over the model's
tables registered as views under their own names, with the job's default
parameters.  They are test oracles, not part of any job's plan.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(job: str) -> str:
    """The SQL text that states the result of ``job`` with default parameters."""
    return resources.files("ledgerline.plans").joinpath("sql", f"{job}.sql").read_text()


def oracle_jobs() -> list[str]:
    """Names of the jobs that have an SQL statement."""
    folder = resources.files("ledgerline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
