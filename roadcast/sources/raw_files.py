"""Readers of the inputs as they are delivered: text and comma-separated files.

Each returns the columns of its raw table, so the jobs work on either.  A path is a file
or a folder of files.  Repeated lines and reports stay repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.sources import schemas

#: Fields of the wide weather layout that the jobs read, by position from 0.
WEATHER_FIELDS = {
    "station": 0, "obs_time": 1, "report_type": 2, "temp": 43, "precip": 44, "present_weather": 45,
    "sky_conditions": 50, "visibility": 52, "wind_gust": 55, "wind_speed": 56,
}
WEATHER_WIDTH = 57
CSV = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "enforceSchema": False}


def _lines(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    parts = [spark.read.text(path).select(F.lit(key).alias(name), F.col("value").alias("line")) for key, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def read_speed_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw export lines, ``period`` and ``line``, from the headerless text files of each period."""
    return _lines(spark, paths, "period")


def read_segment_list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Allow-list lines (ordinal, tab, entry) of each list as ``list_name``, ``ordinal`` and ``entry``.

    An ordinal that is no integer is NULL, as is an empty entry; a line without a tab has neither.
    """
    tab = F.instr("line", "\t")
    entry = F.when(tab > 0, F.nullif(F.expr("substring(line, instr(line, '\t') + 1)"), F.lit("")))
    ordinal = F.when(tab > 0, F.substring_index("line", "\t", 1)).try_cast("int")
    return _lines(spark, paths, "list_name").select("list_name", ordinal.alias("ordinal"), entry.alias("entry"))


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """The weather fields that the jobs read, as text, from wide files with a header line."""
    names = {at: name for name, at in WEATHER_FIELDS.items()}
    wide = ", ".join(f"`{names.get(i, f'field_{i}')}` string" for i in range(WEATHER_WIDTH))
    options = CSV | {"enforceSchema": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    reports = spark.read.options(**options).schema(wide).csv(path)
    return reports.select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in WEATHER_FIELDS])


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """The collision log from files with a header line; columns are found by name.

    ``crash_date`` stands under "CRASH DATE", the others under their own names.  A missing
    column raises an error that names it.
    """
    log = spark.read.options(**CSV).csv(path)
    source = {f.name: "CRASH DATE" if f.name == "crash_date" else f.name for f in schemas.INCIDENTS.fields}
    if missing := sorted(set(source.values()) - set(log.columns)):
        raise ValueError(f"the collision log lacks the columns {', '.join(missing)}")
    text = {f.name: F.nullif(F.col(f"`{source[f.name]}`"), F.lit("")) for f in schemas.INCIDENTS.fields}
    return log.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in schemas.INCIDENTS.fields])
