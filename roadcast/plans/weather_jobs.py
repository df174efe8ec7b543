"""Weather jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import weather as wo
from roadcast.session import fresh_dir
from roadcast.sources import tables, weather_files

YEAR = "2019"


def clean_weather_reports(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """One year of non-summary reports with numeric measures, intensities and flags."""
    return wo.clean_weather_reports(tables.weather_reports(spark, tables_dir), year)


def weather_report_rejects(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Present but unreadable measure fields of kept reports."""
    return wo.weather_report_rejects(tables.weather_reports(spark, tables_dir), year)


def hourly_weather_table(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    return wo.hourly_weather(tables.weather_reports(spark, tables_dir), year)


def hourly_weather(spark: SparkSession, tables_dir: str, year: str = YEAR, path: str | None = None) -> DataFrame:
    """Weather job: reduce reports to station hours, write the hourly files and return them."""
    path = path or fresh_dir(spark, "hourly-weather")
    weather_files.write_hourly_weather(hourly_weather_table(spark, tables_dir, year), path)
    return weather_files.read_hourly_weather(spark, path)


def hourly_weather_readback(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Write the hourly files, then read them back into a typed table."""
    return hourly_weather(spark, tables_dir, year)


def hourly_weather_filled(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Station hours with missing measures carried forward."""
    return wo.forward_fill(hourly_weather_table(spark, tables_dir, year))


def daily_weather_covariates(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Daily visibility, rain, snow and freezing maxima per station, and their score."""
    return wo.daily_weather_covariates(hourly_weather_filled(spark, tables_dir, year))
