"""Checks of the raw inputs before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions import speed as sp
from roadcast.functions import weather as wx
from roadcast.operators import incidents as inc
from roadcast.operators import segments as seg
from roadcast.operators import speeds as spd
from roadcast.operators import weather as wo
from roadcast.plans.weather_jobs import YEAR
from roadcast.sources import tables


def _speed_counts(exports: DataFrame) -> DataFrame:
    lines = spd.classify_lines(exports)
    valid = F.col("reason").isNull()
    junk = F.size(F.filter("texts", lambda t: (t != "") & (t != "NaN"))) - sp.count_present(sp.speed_values_from_text(F.col("body")))
    return lines.agg(*_pair("line", F.count(F.lit(1)), F.count_if(~valid)), *_pair("speed", F.sum(F.when(valid, F.col("n_values"))), F.sum(F.when(valid, junk))))


def _pair(field: str, checked, unreadable):
    return [F.coalesce(c, F.lit(0)).cast("long").alias(f"{field}_{n}") for c, n in ((checked, "n_checked"), (unreadable, "n_unreadable"))]


def input_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """How many values of each raw field were checked and how many can't be read.

    One row per ``source`` and ``field``, zeros for an empty table.  Each table is scanned once, into one
    row of counts.  With ``strict`` any unreadable value raises an error that names its
    source and field.
    """
    rows = F.count(F.lit(1))
    lists = tables.segment_lists(spark, tables_dir)
    reports = wo.kept_reports(tables.weather_reports(spark, tables_dir), YEAR)
    counts = {
        "speed_exports": (_speed_counts(tables.speed_exports(spark, tables_dir)), ["line", "speed"]),
        "segment_lists": (lists.agg(*_pair("entry", rows, F.count_if(seg.entry_ids(F.col("entry"))["start_id"].isNull()))), ["entry"]),
        "weather_reports": (reports.agg(*[c for f in wo.MEASURE_FIELDS for c in _pair(f, F.count_if(F.col(f) != ""), F.count_if(wo.is_unreadable(f)))]), wo.MEASURE_FIELDS),
        "incidents": (tables.incidents(spark, tables_dir).agg(*_pair("crash_date", rows, F.count_if(inc.crash_day(F.col("crash_date")).isNull()))), ["crash_date"]),
    }
    checks = []
    for source, (table, fields) in counts.items():
        each = [F.struct(F.lit(source).alias("source"), F.lit(f).alias("field"), *[F.col(f"{f}_{n}").alias(n) for n in ("n_checked", "n_unreadable")]) for f in fields]
        checks.append(table.select(F.inline(F.array(*each))))
    result = reduce(DataFrame.unionByName, checks)
    if strict:
        found = result.collect()  # one row per check
        if bad := [f"{r.source}.{r.field} ({r.n_unreadable})" for r in found if r.n_unreadable]:
            raise ValueError(f"unreadable values in {', '.join(bad)}")
        return spark.createDataFrame(found, result.schema)
    return result


def weather_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per station and year with a kept report, and with a readable visibility."""
    kept = wo.kept_reports(tables.weather_reports(spark, tables_dir), "")
    year = F.substring("obs_time", 1, 4)
    hours = (
        kept.filter(year.rlike("^[0-9]{4}$"))
        .groupBy("station", year.cast("int").alias("year"), "hour")
        .agg(F.max(wx.clean_visibility(F.col("visibility")).isNotNull().cast("int")).alias("seen"))
    )
    return hours.groupBy("station", "year").agg(F.count(F.lit(1)).alias("hours"), F.sum("seen").alias("visibility_hours"))
