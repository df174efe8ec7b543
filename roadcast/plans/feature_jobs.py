"""Feature jobs: city-wide daily covariates and the per-segment feature panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import covariates as cov
from roadcast.operators import speeds as spd
from roadcast.operators import weather as wo
from roadcast.plans import incident_jobs, speed_jobs, weather_jobs
from roadcast.sources import tables

STATION = "ZZW00010001"
START, END = "2019-01-01", "2020-03-31"


def daily_covariates(spark: SparkSession, tables_dir: str, station: str = STATION) -> DataFrame:
    """One station's replayed daily weather and the same-day collision counts."""
    reports = tables.weather_reports(spark, tables_dir).filter(F.col("station") == station)
    weather = wo.daily_weather_covariates(wo.forward_fill(wo.hourly_weather(reports, weather_jobs.YEAR)))
    counts = incident_jobs.daily_crash_counts_table(spark, tables_dir)
    return cov.daily_covariates(spark, weather, counts, START, END, origin=START)


def daily_feature_panel(spark: SparkSession, tables_dir: str, station: str = STATION,
                        quarantine: str | None = None) -> DataFrame:
    """Feature job: daily speeds with split and five regressors per matched segment.

    Malformed speed lines are written to a quarantine folder.
    """
    lines = speed_jobs.quarantined_lines(spark, tables_dir, quarantine)
    panel = spd.daily_speed_panel(lines, split_date=speed_jobs.SPLIT_DATE)
    return cov.feature_panel(panel, daily_covariates(spark, tables_dir, station))


def feature_panel_table(spark: SparkSession, tables_dir: str, station: str = STATION, only: DataFrame | None = None) -> DataFrame:
    panel = speed_jobs.daily_speed_panel(spark, tables_dir, only)
    return cov.feature_panel(panel, daily_covariates(spark, tables_dir, station))
