"""Collision jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import incidents as inc
from roadcast.session import fresh_dir
from roadcast.sources import counts_file, tables

MIN_YEAR = 2019
BEFORE = "2020-04-01"


def daily_crash_counts_table(spark: SparkSession, tables_dir: str, min_year: int = MIN_YEAR,
                             before: str | None = BEFORE) -> DataFrame:
    return inc.daily_crash_counts(tables.incidents(spark, tables_dir), min_year, before)


def daily_crash_counts(spark: SparkSession, tables_dir: str, min_year: int = MIN_YEAR,
                       before: str | None = BEFORE, path: str | None = None) -> DataFrame:
    """Incident job: count collisions per day in a window and write the counts file."""
    path = path or fresh_dir(spark, "daily-counts")
    counts = daily_crash_counts_table(spark, tables_dir, min_year, before)
    counts_file.write_daily_counts(counts, path)
    return counts_file.read_daily_counts(spark, path)


def incident_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision rows whose date cannot be read."""
    return inc.incident_date_rejects(tables.incidents(spark, tables_dir))


def daily_counts_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counts file, then read it back into a typed table."""
    path = fresh_dir(spark, "daily-counts")
    counts_file.write_daily_counts(daily_crash_counts_table(spark, tables_dir), path)
    return counts_file.read_daily_counts(spark, path)
