"""Hour-slot calendars of the speed exports.

An export line holds one value per hour slot from the start of its period.  Two readings
of a slot exist:

* ``elapsed`` (default): slot ``i`` is the wall time ``i`` elapsed hours after the period
  start in the road network's time zone.  The spring-forward hour is skipped, the
  autumn hour occurs twice, and slots at or after the period end are dropped (the
  first quarter of 2020 has 2,183 elapsed hours for 2,184 exported values).
* ``wall``: slot ``i`` is the period start plus ``i`` plain clock hours, 24 per day, no
  daylight-saving change and nothing dropped.

The slot expressions are plain Spark columns, so unpacking a line stays inside
whole-stage code generation.  ``day_spans`` gives the slot range of every local day,
which lets daily means be computed from the packed arrays without exploding hours.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TZ = "America/New_York"


@dataclass(frozen=True)
class ExportPeriod:
    """One export period: name, local start and exclusive end, values per line."""

    name: str
    start: str
    end: str
    n_values: int

    @property
    def start_date(self) -> dt.date:
        return dt.date.fromisoformat(self.start[:10])

    @property
    def end_date(self) -> dt.date:
        return dt.date.fromisoformat(self.end[:10])


# The two export periods of the speed data: a calendar year of 8,760 hourly values and
# the first quarter of 2020 with 2,184 values (91 days of 24).
DEFAULT_PERIODS = (
    ExportPeriod("2019", "2019-01-01 00:00:00", "2020-01-01 00:00:00", 8760),
    ExportPeriod("2020Q1", "2020-01-01 00:00:00", "2020-04-01 00:00:00", 2184),
)

CLOCKS = ("elapsed", "wall")


def _check_clock(clock: str) -> None:
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, got {clock!r}")


def _utc_instant(local: str, tz: str) -> dt.datetime:
    naive = dt.datetime.fromisoformat(local)
    return naive.replace(tzinfo=zoneinfo.ZoneInfo(tz)).astimezone(dt.timezone.utc)


def n_slots(period: ExportPeriod, tz: str = DEFAULT_TZ, clock: str = "elapsed") -> int:
    """Number of slots of the period that map to a local hour."""
    _check_clock(clock)
    if clock == "wall":
        return period.n_values
    hours = (_utc_instant(period.end, tz) - _utc_instant(period.start, tz)).total_seconds() // 3600
    return int(min(hours, period.n_values))


def offset_changes(period: ExportPeriod, tz: str = DEFAULT_TZ):
    """[(first_slot, minutes)]: from ``first_slot`` on, local time runs ``minutes`` ahead
    of the period start's offset (daylight-saving changes within the period)."""
    origin = _utc_instant(period.start, tz)
    zone = zoneinfo.ZoneInfo(tz)
    base = origin.astimezone(zone).utcoffset()
    changes, last = [], base
    for slot in range(n_slots(period, tz, "elapsed") + 1):
        off = (origin + dt.timedelta(hours=slot)).astimezone(zone).utcoffset()
        if off != last:
            changes.append((slot, int((off - base).total_seconds() // 60)))
            last = off
    return changes


def slot_time(slot: Column, period: ExportPeriod, tz: str = DEFAULT_TZ, clock: str = "elapsed") -> Column:
    """Local wall time (TIMESTAMP_NTZ) of a 0-based slot of ``period``.

    Elapsed clock: the period start plus ``slot`` hours plus the zone's offset change
    since the start, which is a step function of the slot read off the zone rules once.
    Plain arithmetic, so it stays in generated code.
    """
    _check_clock(clock)
    start = F.lit(period.start).cast("timestamp_ntz")
    if clock == "wall":
        return F.timestamp_add("HOUR", slot, start)
    shift = F.lit(0)
    for first, minutes in offset_changes(period, tz):
        shift = F.when(slot >= first, F.lit(minutes)).otherwise(shift)
    return F.timestamp_add("MINUTE", slot * 60 + shift, start)


def by_period(period_col: Column, periods, build) -> Column:
    """CASE over the period name, applying ``build(period)`` for each known period."""
    expr = None
    for p in periods:
        branch = build(p)
        expr = F.when(period_col == p.name, branch) if expr is None else expr.when(period_col == p.name, branch)
    return expr


def expected_values(period_col: Column, periods=DEFAULT_PERIODS) -> Column:
    """Number of values a line of the period must hold; NULL for an unknown period."""
    return by_period(period_col, periods, lambda p: F.lit(p.n_values))


def hourly_calendar(spark: SparkSession, period: ExportPeriod, tz: str = DEFAULT_TZ,
                    clock: str = "elapsed") -> DataFrame:
    """Slots of one period with local time and a unique text label.

    The label is the local time as text, except that the earlier of two slots with the
    same wall time (the repeated autumn hour) is shifted by 30 minutes, so every slot of
    the period has its own label.
    """
    slots = spark.range(n_slots(period, tz, clock)).select(F.col("id").cast("int").alias("slot"))
    ts = slot_time(F.col("slot"), period, tz, clock)
    ts_next = slot_time(F.col("slot") + 1, period, tz, clock)
    label = F.when(ts == ts_next, F.timestamp_add("MINUTE", F.lit(30), ts)).otherwise(ts)
    return slots.select(
        "slot",
        ts.alias("ts_local"),
        ts.cast("date").alias("local_date"),
        F.date_format(label, "yyyy-MM-dd HH:mm:ss").alias("label"),
    )


def day_spans(period: ExportPeriod, tz: str = DEFAULT_TZ, clock: str = "elapsed"):
    """[(local_date, first_slot, n_slots)] for every local day of the period.

    Days follow ``slot_time``: with the elapsed clock a spring-forward day has 23 slots
    and an autumn day 25.  Derived from the zone rules, at most one entry per day.
    """
    _check_clock(clock)
    total = n_slots(period, tz, clock)
    spans = []
    day = period.start_date
    if clock == "wall":
        first = 0
        while first < total:
            spans.append((day, first, min(24, total - first)))
            first += 24
            day += dt.timedelta(days=1)
        return spans
    origin = _utc_instant(period.start, tz)
    while day < period.end_date:
        nxt = day + dt.timedelta(days=1)
        first = int((_utc_instant(f"{day} 00:00:00", tz) - origin).total_seconds() // 3600)
        last = int((_utc_instant(f"{nxt} 00:00:00", tz) - origin).total_seconds() // 3600)
        first, last = max(first, 0), min(last, total)
        if last > first:
            spans.append((day, first, last - first))
        day = nxt
    return spans
