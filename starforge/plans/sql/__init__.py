"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it states and reads the source tables as
views named ``pr_events``, ``event_lines`` and ``user_dim_prior``. Tests run
the SQL with DuckDB on small inputs and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs with a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of a job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
