"""Explicit schemas of the raw tables and of the tables the jobs produce.

Raw tables are read with these schemas so that a renamed or retyped column fails the
read instead of silently changing a result, and so the reader only scans the columns a
job needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

SPEED_EXPORTS = T.StructType([T.StructField("period", S), T.StructField("line", S)])

SEGMENT_LISTS = T.StructType(
    [T.StructField("list_name", S), T.StructField("ordinal", I), T.StructField("entry", S)]
)

WEATHER_REPORT_TEXT_FIELDS = [
    "station", "obs_time", "report_type", "source", "temp", "dew_point", "rel_humidity",
    "precip", "present_weather", "sky_conditions", "visibility", "wind_direction",
    "wind_speed", "wind_gust", "station_pressure", "remarks",
]

WEATHER_REPORTS = T.StructType(
    [T.StructField(c, S) for c in WEATHER_REPORT_TEXT_FIELDS]
    + [T.StructField("received_at", T.TimestampType())]
)

INCIDENTS = T.StructType([
    T.StructField("crash_id", L), T.StructField("crash_date", S),
    T.StructField("crash_time", S), T.StructField("district", S),
    T.StructField("zip_code", S), T.StructField("latitude", D),
    T.StructField("longitude", D), T.StructField("on_street", S),
    T.StructField("segment_id", S), T.StructField("persons_injured", I),
    T.StructField("persons_killed", I), T.StructField("vehicles", I),
    T.StructField("contributing_factor", S), T.StructField("reported_at", T.TimestampType()),
])

MODEL_GRID = T.StructType([
    T.StructField("growth", S), T.StructField("seasonality_mode", S),
    T.StructField("regressor_mode", S),
])

RAW_TABLES = {
    "speed_exports": SPEED_EXPORTS,
    "segment_lists": SEGMENT_LISTS,
    "weather_reports": WEATHER_REPORTS,
    "incidents": INCIDENTS,
    "model_grid": MODEL_GRID,
}

HOURLY_WEATHER_MEASURES = ["temp", "precipitation", "visibility", "wind_gust", "wind_speed"]
HOURLY_WEATHER_LEVELS = ["rain", "snow", "mist", "fog", "haze", "freezing"]

HOURLY_WEATHER = T.StructType(
    [T.StructField("station", S), T.StructField("ds", T.TimestampNTZType())]
    + [T.StructField(c, D) for c in HOURLY_WEATHER_MEASURES]
    + [T.StructField(c, I) for c in HOURLY_WEATHER_LEVELS]
)
