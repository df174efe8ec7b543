"""City-wide daily covariates and the feature panel the models read.

The covariate table has one row per modelling day, so it is small by construction and
is broadcast into the panel join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGRESSORS = ("rain", "snow", "freezing", "visibility", "crashes")


def date_spine(spark: SparkSession, start: str, end_inclusive: str) -> DataFrame:
    """One row per day ``ds`` from ``start`` to ``end_inclusive``."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end_inclusive).cast("date"))
    return spark.range(1).select(F.explode(days).alias("ds"))


def replay_date(ds, origin: str, period_days: int = 365):
    """``origin + ((ds - origin) mod period)``: later days reuse the first period's
    values by position, so 2020-02-29 takes 2019-03-01."""
    o = F.lit(origin).cast("date")
    return F.date_add(o, F.pmod(F.datediff(ds, o), F.lit(period_days)))


def daily_covariates(spark: SparkSession, daily_weather: DataFrame, counts: DataFrame, start: str,
                     end_inclusive: str, origin: str, period_days: int = 365) -> DataFrame:
    """Per modelling day: weather of the replay date and the same day's collision count.

    ``daily_weather`` is one station's ``ds, rain, snow, freezing, visibility,
    weather_score``; a day without weather stays NULL.  A day without collisions has
    ``crashes = 0``.  Both inputs are cut to the window first, so the broadcast sides
    hold at most one row per day.
    """
    spine = date_spine(spark, start, end_inclusive).withColumn("_replay", replay_date(F.col("ds"), origin, period_days))
    o = dt.date.fromisoformat(origin)
    w = daily_weather.filter(
        (F.col("ds") >= F.lit(o)) & (F.col("ds") < F.lit(o + dt.timedelta(days=period_days)))
    ).select(F.col("ds").alias("_replay"), "rain", "snow", "freezing", "visibility", "weather_score")
    c = counts.filter((F.col("ds") >= F.lit(start).cast("date")) & (F.col("ds") <= F.lit(end_inclusive).cast("date")))
    out = spine.join(F.broadcast(w), "_replay", "left").join(F.broadcast(c), "ds", "left")
    return out.select(
        "ds", "rain", "snow", "freezing", "visibility", "weather_score",
        F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes"),
    )


def feature_panel(panel: DataFrame, covariates: DataFrame) -> DataFrame:
    """Each panel row once, with its day's regressors (a broadcast of one row per day)."""
    cov = covariates.select("ds", *REGRESSORS)
    out = panel.join(F.broadcast(cov), "ds", "left")
    return out.select("segment_id", "ds", "split", "y", *REGRESSORS)
