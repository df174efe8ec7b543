"""Where and when traffic is slower than usual: against weather, in spells, and along roads.

Export slots count elapsed hours, as standard time does, so ``hour`` (a period's first
midnight plus its slot) is the clock of the weather reports.  What is usual follows the
local clock.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions import calendar as cal

KINDS = ("rain", "snow")
#: Deviations that vary less than this are those of a flat series.
LEAST_SPREAD = 0.001


def standard_hour(periods=cal.DEFAULT_PERIODS):
    """The standard-time hour of an hourly row, from its ``period`` and ``slot``."""
    return cal.by_period(F.col("period"), periods, lambda p: F.expr(f"timestampadd(HOUR, slot, TIMESTAMP_NTZ'{p.start}')"))


def _local_week_hour():
    return [F.dayofweek("ts_local").alias("weekday"), F.hour("ts_local").alias("local_hour")]


def weather_speed_effect(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean speed per segment, kind and intensity of precipitation, beside its usual dry speed.

    ``hourly``: hourly speed rows; ``weather``: one station's ``ds``, ``rain`` and ``snow``, one row an hour.
    The usual speed is the mean over dry hours of the same weekday and local hour;
    rows without weather or without a usual speed drop out.  Hourly rows are first summed per
    segment, week hour and weather, so what is usual is found among those few sums.
    """
    # One station and one row an hour: a bounded broadcast.
    sky = F.broadcast(weather.select(F.col("ds").alias("hour"), *KINDS))
    rows = hourly.filter(F.col("speed").isNotNull()).withColumn("hour", standard_hour()).join(sky, "hour")
    sums = rows.groupBy("segment_id", *_local_week_hour(), *KINDS).agg(F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n"))
    dry = (F.col("rain") == 0) & (F.col("snow") == 0)
    week_hour = Window.partitionBy("segment_id", "weekday", "local_hour")
    usual = F.sum(F.when(dry, F.col("total"))).over(week_hour) / F.sum(F.when(dry, F.col("n"))).over(week_hour)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("int").alias("intensity")) for k in KINDS])
    wet = sums.withColumn("usual", usual).filter(F.col("usual").isNotNull() & ~dry).select("segment_id", "total", "n", "usual", F.inline(kinds))
    out = wet.filter(F.col("intensity") > 0).groupBy("segment_id", "kind", "intensity").agg(
        F.sum("n").alias("n_hours"), (F.sum("total") / F.sum("n")).alias("mean_speed"), (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_speed")
    )
    return out.withColumn("ratio", F.try_divide("mean_speed", "usual_speed"))


def _slots(periods) -> pd.DataFrame:
    """Every hour slot of the periods in order: ``period``, ``hour``, ``ts_local`` and ``week_hour``, a number per period, weekday and local hour."""
    parts = []
    for number, p in enumerate(periods):
        slot = np.arange(cal.n_slots(p))
        shift = np.zeros(len(slot), "int64")
        for first, minutes in cal.offset_changes(p):
            shift[first:] = minutes
        start = np.datetime64(p.start, "m")
        local = start + slot * 60 + shift
        week_hour = local.astype("datetime64[h]").astype("int64") % 168 + 168 * number
        parts.append(pd.DataFrame({"period": p.name, "hour": (start + slot * 60).astype("datetime64[us]"), "ts_local": local.astype("datetime64[us]"), "week_hour": week_hour}))
    return pd.concat(parts, ignore_index=True)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(data, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd"), kind)


def segment_speeds(parsed: DataFrame, periods=cal.DEFAULT_PERIODS) -> DataFrame:
    """One row per segment: its mean speed in every hour slot of the periods, packed as ``speeds``.

    Repeated lines are averaged hour by hour.  Lines travel packed, and those of one segment
    are summed before the shuffle, so a segment exported many times doesn't gather in one task.
    """
    size = {p.name: cal.n_slots(p) for p in periods}

    def add_up(batches):
        for batch in batches:
            lines = batch.column("speeds")
            values, at = lines.values.to_numpy(zero_copy_only=False), lines.offsets.to_numpy()
            sums = {}
            for i, key in enumerate(zip(batch.column("segment_id").to_pylist(), batch.column("period").to_pylist(), strict=True)):
                speeds = values[at[i] : at[i + 1]][: size[key[1]]]
                known = ~np.isnan(speeds)
                total, n = sums.get(key, (0.0, 0))
                sums[key] = total + np.where(known, speeds, 0.0), n + known.astype("int32")
            rows = [(*key, _pack(total), _pack(n)) for key, (total, n) in sums.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["segment_id", "period", "total", "n"])

    def average(rows: pa.Table) -> pa.Table:
        total, n = ({p: np.zeros(k, kind) for p, k in size.items()} for kind in ("float64", "int64"))
        for row in rows.to_pylist():
            p = row["period"]
            total[p] += _unpack(row["total"], "float64", size[p])
            n[p] += _unpack(row["n"], "int32", size[p])
        total, n = (np.concatenate(list(v.values())) for v in (total, n))
        speeds = np.divide(total, n, out=np.full(len(n), np.nan), where=n > 0)
        return pa.table({"segment_id": rows["segment_id"][:1], "speeds": [_pack(speeds)]})

    sums = parsed.select("segment_id", "period", "speeds").mapInArrow(add_up, "segment_id string, period string, total binary, n binary")
    return sums.groupBy("segment_id").applyInArrow(average, "segment_id string, speeds binary")


def _with_usual(data, week_hour: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A segment's speeds (NaN where there is none) and what is usual in each slot.

    Usual is the mean over the same period's hours with the same weekday and local hour.
    """
    speeds = _unpack(data, "float64", len(week_hour))
    known = ~np.isnan(speeds)
    n = np.bincount(week_hour[known], minlength=week_hour.max() + 1)
    total = np.bincount(week_hour[known], speeds[known], minlength=len(n))
    return speeds, np.divide(total, n, out=np.full(len(n), np.nan), where=n > 0)[week_hour]


def slow_spells(speeds: DataFrame, ratio: float = 0.7, periods=cal.DEFAULT_PERIODS) -> DataFrame:
    """The hours in which a segment ran below ``ratio`` of its usual speed, with the ``first_hour`` of their spell.

    ``speeds`` is that of ``segment_speeds``.  Consecutive slow hours form a spell.
    """
    slots = _slots(periods).sort_values("hour", kind="stable")
    order, week_hour = slots.index.to_numpy(), slots["week_hour"].sort_index().to_numpy()
    hour, local = slots["hour"].to_numpy(), slots["ts_local"].to_numpy()

    def find(batches):
        for batch in batches:
            for segment, data in zip(batch.column("segment_id").to_pylist(), batch.column("speeds"), strict=True):
                speed, usual = (v[order] for v in _with_usual(data.as_buffer(), week_hour))
                slow = np.flatnonzero(speed < ratio * usual - 0.000001)
                if len(slow):
                    begins = np.diff(hour[slow], prepend=hour[slow[0]] - np.timedelta64(2, "h")) > np.timedelta64(1, "h")
                    first = hour[slow][begins][np.cumsum(begins) - 1]
                    columns = [pa.array([segment] * len(slow)), *map(pa.array, (hour[slow], local[slow], speed[slow], usual[slow], first))]
                    yield pa.RecordBatch.from_arrays(columns, ["segment_id", "hour", "ts_local", "speed", "usual", "first_hour"])

    kinds = "segment_id string, hour timestamp_ntz, ts_local timestamp_ntz, speed double, usual double, first_hour timestamp_ntz"
    return speeds.mapInArrow(find, kinds)


def describe_spells(hours: DataFrame, weather: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row per spell of ``slow_spells`` with its speeds, its weather and the crashes on the segment.

    ``weather``: one station's hourly rows; ``crashes``: ``crash_id``, ``segment_id`` and ``crash_hour`` by the local clock.
    """
    keys = ["segment_id", "first_hour"]
    sky = F.broadcast(weather.select(F.col("ds").alias("hour"), *KINDS))  # one row an hour
    spells = hours.join(sky, "hour", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("speed").alias("mean_speed"), F.avg("usual").alias("mean_usual"), *[F.max(k).alias(k) for k in KINDS]
    )
    local = hours.select(*keys, F.col("ts_local").alias("crash_hour"))
    found = local.join(crashes, ["segment_id", "crash_hour"]).groupBy(*keys).agg(F.count_distinct("crash_id").alias("crashes"))
    out = spells.join(found, keys, "left")
    return out.select(*keys, "n_hours", "mean_speed", "mean_usual", F.coalesce("crashes", F.lit(0).cast("long")).alias("crashes"), *KINDS)


def _correlate(max_lag: int, periods):
    slots = _slots(periods)
    week_hour, hour = slots["week_hour"].to_numpy(), slots["hour"].to_numpy()
    at = (hour - hour.min()) // np.timedelta64(1, "h")
    n_hours = int(at.max()) + 1

    def deviations(data) -> np.ndarray:
        speeds, usual = _with_usual(data.as_buffer(), week_hour)
        hours = np.full(n_hours, np.nan)
        hours[at] = speeds - usual
        return hours

    def correlate(batches):
        for batch in batches:
            rows = []
            for segment, following, behind, ahead in zip(*(batch.column(c) for c in ("segment_id", "next_segment_id", "speeds", "next_speeds")), strict=True):
                late, early = deviations(behind), deviations(ahead)
                for lag in range(max_lag + 1):
                    x, y = early[: n_hours - lag], late[lag:]
                    both = ~(np.isnan(x) | np.isnan(y))
                    x, y = x[both], y[both]
                    varied = len(x) > 1 and min(x.std(), y.std()) >= LEAST_SPREAD
                    rows.append((segment.as_py(), following.as_py(), lag, len(x), float(np.clip(np.corrcoef(x, y)[0, 1], -1, 1)) if varied else None))
            if rows:
                kinds = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.float64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["segment_id", "next_segment_id", "lag", "n", "correlation"])

    return correlate


def following_pairs(lines: DataFrame) -> DataFrame:
    """Each segment with those that start at its end node, apart from itself and its reverse direction."""
    ends = lines.select("segment_id", "start_id", "end_id").distinct()
    ahead = ends.select(F.col("segment_id").alias("next_segment_id"), F.col("start_id").alias("node"), F.col("end_id").alias("next_end"))
    pairs = ends.withColumnRenamed("end_id", "node").join(ahead, "node")
    return pairs.filter((F.col("next_end") != F.col("start_id")) & (F.col("segment_id") != F.col("next_segment_id"))).select("segment_id", "next_segment_id").distinct()


def slowdown_spread(speeds: DataFrame, pairs: DataFrame, max_lag: int = 3, periods=cal.DEFAULT_PERIODS) -> DataFrame:
    """How closely each segment's deviation from its usual speed follows that of the segment ahead, hours before.

    ``speeds`` is that of ``segment_speeds``, ``pairs`` that of ``following_pairs``.  One row per pair
    and lag with the number of hours both have and their Pearson correlation, NULL with
    under two hours or a flat series.  Segments meet their pairs as packed speeds; deviations
    are only worked out where two of them are compared.
    """
    both = pairs.join(speeds, "segment_id").join(speeds.toDF("next_segment_id", "next_speeds"), "next_segment_id")
    kinds = "segment_id string, next_segment_id string, lag int, n long, correlation double"
    return both.select("segment_id", "next_segment_id", "speeds", "next_speeds").mapInArrow(_correlate(max_lag, periods), kinds)
