"""Jobs over a folder of exported tables.

Each job takes ``(spark, source_dir)`` plus keyword parameters with the
defaults of the scheduler (``as_of`` = 2026-07-01T00:00:00Z, page size 10,
snapshot cap 1,000, enqueue batch 100), reads the tables it needs with their
declared schemas, runs operators and returns a DataFrame. Jobs that store
results write under ``lake_root`` and return what they read back.

Reference SQL for DuckDB sits beside the jobs as ``<job>.sql``: it states, over
views named after the tables, what the job returns for the default
parameters, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns by default."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
