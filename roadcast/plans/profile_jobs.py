"""Descriptive jobs on segments: typical weekly speed profile and collisions per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import incidents as inc
from roadcast.operators import speeds as spd
from roadcast.plans import speed_jobs
from roadcast.sources import tables


def segment_weekly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed of every segment by weekday and local hour, all periods pooled."""
    hourly = spd.unpivot_hours(spd.parse_speed_lines(tables.speed_exports(spark, tables_dir)))
    return spd.weekly_profile(hourly)


def segment_daily_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions per segment and day in the modelling window."""
    return inc.segment_daily_crashes(tables.incidents(spark, tables_dir))


def segment_crash_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel day's mean speed beside that segment's collisions on the day (0 if none)."""
    panel = speed_jobs.daily_speed_panel(spark, tables_dir)
    crashes = inc.segment_daily_crashes(tables.incidents(spark, tables_dir))
    out = panel.join(crashes, ["segment_id", "ds"], "left")
    return out.select("segment_id", "ds", "split", "y", F.coalesce("crashes", F.lit(0)).alias("crashes"))
