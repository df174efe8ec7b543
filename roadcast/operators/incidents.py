"""Collision log operators: date parsing, rejects and daily counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def crash_day(text: Column) -> Column:
    """month/day/year text (one- or two-digit month and day, four-digit year, white
    space at both ends ignored) as a DATE; NULL for any other text or an impossible day."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(_MDY), F.try_to_date(t, "M/d/yyyy"))


def dated_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("ds", crash_day(F.col("crash_date")))


def daily_crash_counts(incidents: DataFrame, min_year: int = 2019, before: str | None = "2020-04-01") -> DataFrame:
    """Collisions per date with a readable date, year at least ``min_year`` and date
    before ``before``.  Every row counts (a report sent twice counts twice); dates
    without a collision have no row.  Counted with map-side partial aggregation, so a
    hot date or location does not concentrate rows."""
    d = dated_incidents(incidents)
    keep = F.col("ds").isNotNull() & (F.year("ds") >= min_year)
    if before is not None:
        keep = keep & (F.col("ds") < F.lit(before).cast("date"))
    return d.filter(keep).groupBy("ds").agg(F.count(F.lit(1)).alias("crashes"))


def incident_date_rejects(incidents: DataFrame) -> DataFrame:
    """Rows whose crash date cannot be read (no date window applies)."""
    return dated_incidents(incidents).filter(F.col("ds").isNull()).select("crash_id", "crash_date")


def segment_daily_crashes(incidents: DataFrame, min_year: int = 2019, before: str | None = "2020-04-01") -> DataFrame:
    """Collisions per road segment and date (dated rows in the window with a segment).

    Partial counts are combined map-side, so a notorious location holding a large share
    of all reports still reaches the shuffle as one row per task and day.
    """
    d = dated_incidents(incidents).filter(F.col("segment_id").isNotNull())
    keep = F.col("ds").isNotNull() & (F.year("ds") >= min_year)
    if before is not None:
        keep = keep & (F.col("ds") < F.lit(before).cast("date"))
    return d.filter(keep).groupBy("segment_id", "ds").agg(F.count(F.lit(1)).alias("crashes"))
