"""Preconfigured plans that run each job against a directory of input tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Time-dependent plans also take a
``run``. Any files a plan writes go to a new workspace in the shared directory.

Each module's companion ``*_sql.py`` holds DuckDB reference queries that the tests compare against.
"""

PLAN_MODULES = (
    "publishing",
    "metrics",
    "store",
    "loading",
    "quality",
    "devices",
    "audience",
    "learning",
    "streams",
)
