"""Hourly weather files: one folder per station of headerless comma-separated lines.

A line is the hour as 'yyyy-MM-dd HH:mm:ss', the five measures with two decimals or
'NaN', then the six integer levels and flags, in hour order within a station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.functions import weather as wx
from roadcast.sources.schemas import HOURLY_WEATHER_LEVELS, HOURLY_WEATHER_MEASURES


def write_hourly_weather(hourly: DataFrame, path: str) -> None:
    """Write one folder per station, lines in hour order; fails if ``path`` exists.

    A station has at most one row per hour, so each station's file is small and
    written by one task in order.
    """
    line = F.concat_ws(
        ",",
        F.date_format("ds", "yyyy-MM-dd HH:mm:ss"),
        *[wx.format_measure(F.col(m)) for m in HOURLY_WEATHER_MEASURES],
        *[F.col(c).cast("string") for c in HOURLY_WEATHER_LEVELS],
    )
    rows = hourly.repartition("station").sortWithinPartitions("station", "ds")
    rows.select("station", line.alias("value")).write.mode("errorifexists").partitionBy("station").text(path)


_FILE_SCHEMA = T.StructType(
    [T.StructField("ds", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in HOURLY_WEATHER_MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in HOURLY_WEATHER_LEVELS]
    + [T.StructField("station", T.StringType())]
)


def read_hourly_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the station folders back; 'NaN' becomes NULL, the station comes from the
    folder name."""
    raw = spark.read.schema(_FILE_SCHEMA).option("header", False).csv(path)
    return raw.select(
        "station",
        F.to_timestamp_ntz("ds", F.lit("yyyy-MM-dd HH:mm:ss")).alias("ds"),
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in HOURLY_WEATHER_MEASURES],
        *HOURLY_WEATHER_LEVELS,
    )
