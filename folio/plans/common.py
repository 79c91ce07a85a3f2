"""Shared wiring of the jobs: loading tables and the output store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from folio.session import work_dir
from folio.sources.store import Store
from folio.sources.tables import read_table

# The snapshot date the circulation jobs run at by default.
AS_OF = dt.date(2026, 9, 1)
# The load date applied to desk checkouts by default.
LOAD_DATE = dt.date(2026, 11, 1)


def load(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def output_store(spark: SparkSession, job: str, store: str | None) -> str:
    return store or work_dir(spark, job)


def opened(spark: SparkSession, root: str, job: str, store: str | None) -> Store:
    """The store a job changes: the named one, or a new one for this run."""
    return Store(spark, root, output_store(spark, job, store))
