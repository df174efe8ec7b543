"""Jobs on slow traffic: what weather costs, where speed broke down, and how that spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import incidents as inc
from roadcast.operators import slowdowns as slow
from roadcast.operators import speeds as spd
from roadcast.operators import weather as wo
from roadcast.plans.feature_jobs import STATION
from roadcast.session import materialize, ship_package
from roadcast.sources import tables


def _hourly(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    exports = tables.speed_exports(spark, tables_dir).filter(F.col("period") == period)
    return spd.unpivot_hours(spd.parse_speed_lines(exports))


def _station_hours(spark: SparkSession, tables_dir: str, station: str, years) -> DataFrame:
    reports = tables.weather_reports(spark, tables_dir).filter(F.col("station") == station)
    hours = wo.hourly_weather(reports, years[0])
    for year in years[1:]:
        hours = hours.unionByName(wo.hourly_weather(reports, year))
    return hours


def weather_speed_effect(spark: SparkSession, tables_dir: str, station: str = STATION) -> DataFrame:
    """How much rain and snow of each intensity slow every segment, against its usual dry speed."""
    return slow.weather_speed_effect(_hourly(spark, tables_dir, "2019"), _station_hours(spark, tables_dir, station, ["2019"]))


def unusual_slowdowns(spark: SparkSession, tables_dir: str, ratio: float = 0.7, station: str = STATION) -> DataFrame:
    """Every spell in which a segment ran far below its usual speed, with the crashes and the weather of its hours."""
    ship_package(spark)
    speeds = slow.segment_speeds(spd.parse_speed_lines(tables.speed_exports(spark, tables_dir)))
    hours = materialize(slow.slow_spells(speeds, ratio), "slow-hours")
    log = tables.incidents(spark, tables_dir)
    hour = F.regexp_extract(F.trim("crash_time"), r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$", 1).try_cast("int")
    crash_hour = F.expr("timestampadd(HOUR, hour, CAST(ds AS TIMESTAMP_NTZ))")
    crashes = inc.dated_incidents(log).withColumn("hour", hour).select("crash_id", "segment_id", crash_hour.alias("crash_hour")).dropna()
    return slow.describe_spells(hours, _station_hours(spark, tables_dir, station, ["2019", "2020"]), crashes)


def slowdown_spread(spark: SparkSession, tables_dir: str, max_lag: int = 3) -> DataFrame:
    """How slowdowns spread along roads: each segment's deviations against those of the segment ahead, by lag."""
    ship_package(spark)
    lines = spd.parse_speed_lines(tables.speed_exports(spark, tables_dir))
    return slow.slowdown_spread(slow.segment_speeds(lines), slow.following_pairs(lines), max_lag)
