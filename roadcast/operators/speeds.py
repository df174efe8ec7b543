"""Speed export operators: parse, quarantine, profile, unpack and match export lines.

A raw export line is ``start_id,end_id<TAB>v0,v1,...`` with one value per hour slot of
its period.  Lines stay packed (one array per line) for as long as possible: profiling,
daily means and cross-period matching all work on the arrays, and only the hourly
outputs explode them into one row per slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions import calendar as cal
from roadcast.functions import speed as sp
from roadcast.operators.panel import densify_days
from roadcast.session import materialize

REJECT_REASONS = ("no_tab", "bad_ids", "value_count")

FIRST, SECOND = "2019", "2020Q1"

#: Tables known to hold at most so many short rows are broadcast.
BROADCAST_ROWS = 100_000
#: The lines of one segment are ranked in so many slices first.
DIGEST_SLICES = 64


def classify_lines(exports: DataFrame, periods=cal.DEFAULT_PERIODS) -> DataFrame:
    """Every export line with its parts and ``reason`` (NULL for a well-formed line).

    A line is well formed when it holds exactly one tab, the text before the tab is two
    non-empty ids joined by one comma, and the text after it splits on commas into
    exactly the period's number of values.  The first failing rule names the reason.
    """
    parts = exports.select("period", "line", F.split("line", "\t", -1).alias("_parts"))
    parts = parts.select(
        "period", "line",
        F.coalesce(F.size("_parts") - 1, F.lit(0)).alias("_tabs"),
        F.split(F.get("_parts", 0), ",", -1).alias("_ids"),
        F.get("_parts", 1).alias("_body"),
    ).withColumn("_texts", F.split("_body", ",", -1))
    ids_ok = (F.size("_ids") == 2) & (F.get("_ids", 0) != "") & (F.get("_ids", 1) != "")
    n_values = F.size("_texts")
    expected = cal.expected_values(F.col("period"), periods)
    reason = (
        F.when(F.col("_tabs") != 1, F.lit("no_tab"))
        .when(~F.coalesce(ids_ok, F.lit(False)), F.lit("bad_ids"))
        .when(expected.isNull() | (n_values != expected), F.lit("value_count"))
    )
    return parts.select(
        "period", "line",
        reason.alias("reason"),
        n_values.cast("int").alias("n_values"),
        F.get("_ids", 0).alias("start_id"),
        F.get("_ids", 1).alias("end_id"),
        F.col("_texts").alias("texts"),
        F.col("_body").alias("body"),
    )


def parse_speed_lines(exports: DataFrame, periods=cal.DEFAULT_PERIODS, keep_text: bool = False) -> DataFrame:
    """Well-formed lines as ``period, segment_id, start_id, end_id, speeds, n_present``.

    Ids stay text (they exceed 32 bits and are ordered as text).  Repeated lines stay
    repeated.  With ``keep_text`` the raw cell texts are kept as ``texts`` for writers
    that must reproduce them.
    """
    valid = classify_lines(exports, periods).filter(F.col("reason").isNull())
    cols = [
        "period",
        sp.segment_id(F.col("start_id"), F.col("end_id")).alias("segment_id"),
        "start_id", "end_id",
        sp.speed_values_from_text(F.col("body")).alias("speeds"),
    ]
    if keep_text:
        cols.append("texts")
    parsed = valid.select(*cols)
    return parsed.withColumn("n_present", sp.count_present(F.col("speeds")).cast("int"))


def split_lines(exports: DataFrame, periods=cal.DEFAULT_PERIODS, packed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parsed lines, as ``parse_speed_lines`` gives them, and rejects, as ``speed_line_rejects`` does.

    The raw lines are read and parsed once: both are written as one table, parted by the
    reason of rejection, when this is called.  With ``packed`` the lines keep the text of their
    values as ``body`` instead of ``speeds`` and ``n_present``: readers hold thousands of rows
    at a time, and arrays with their cell texts take several times the memory.
    """
    valid = F.col("reason").isNull()
    body = F.col("body")
    values = F.when(valid, body).alias("body") if packed else F.when(valid, sp.speed_values_from_text(body)).alias("speeds")
    both = classify_lines(exports, periods).select(
        "period", "reason",
        F.when(F.col("reason") == "value_count", F.col("n_values")).alias("n_values"),
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, sp.segment_id(F.col("start_id"), F.col("end_id"))).alias("segment_id"),
        "start_id", "end_id", values,
    )
    if not packed:
        both = both.withColumn("n_present", F.when(valid, sp.count_present(F.col("speeds"))).cast("int"))
    staged = materialize(both, "speed-lines", partition_by="reason")
    parsed = staged.filter(valid).drop("reason", "n_values", "line")
    return parsed, staged.filter(~valid).select("period", "reason", "n_values", "line")


def speed_line_rejects(exports: DataFrame, periods=cal.DEFAULT_PERIODS) -> DataFrame:
    """Malformed lines with the first reason that applies, raw text unchanged."""
    bad = classify_lines(exports, periods).filter(F.col("reason").isNotNull())
    return bad.select(
        "period", "reason",
        F.when(F.col("reason") == "value_count", F.col("n_values")).cast("int").alias("n_values"),
        "line",
    )


def speed_export_quality(exports: DataFrame, periods=cal.DEFAULT_PERIODS) -> DataFrame:
    """Coverage profile per (period, segment_id) over the well-formed lines.

    Values are counted per line on the packed arrays, then summed per segment, so the
    profile never explodes hours.
    """
    lines = parse_speed_lines(exports, periods, keep_text=True)
    per_line = lines.select(
        "period", "segment_id",
        F.col("n_present").cast("long").alias("n_present"),
        F.size(F.filter("texts", lambda t: (t == "") | (t == "NaN"))).cast("long").alias("n_missing"),
        F.size("texts").cast("long").alias("n_values"),
        F.size(F.filter("speeds", lambda v: v == 0)).cast("long").alias("n_zero"),
        F.array_min("speeds").alias("lo"),
        F.array_max("speeds").alias("hi"),
    )
    return per_line.groupBy("period", "segment_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_present").alias("n_present"),
        F.sum("n_missing").alias("n_missing"),
        (F.sum("n_values") - F.sum("n_present") - F.sum("n_missing")).alias("n_junk"),
        F.sum("n_zero").alias("n_zero"),
        F.min("lo").alias("min_speed"),
        F.max("hi").alias("max_speed"),
    )


def unpivot_hours(parsed: DataFrame, periods=cal.DEFAULT_PERIODS, tz: str = cal.DEFAULT_TZ,
                  clock: str = "elapsed") -> DataFrame:
    """One row per line and slot: ``segment_id, period, slot, ts_local, local_date, speed``.

    Slot ``i`` takes the i-th value; values beyond the period's last slot are dropped.
    """
    exploded = parsed.select("segment_id", "period", F.posexplode("speeds").alias("slot", "speed"))
    period = F.col("period")
    last = cal.by_period(period, periods, lambda p: F.lit(cal.n_slots(p, tz, clock)))
    ts = cal.by_period(period, periods, lambda p: cal.slot_time(F.col("slot"), p, tz, clock))
    hours = exploded.filter(F.col("slot") < last).select(
        "segment_id", "period", F.col("slot").cast("int").alias("slot"), ts.alias("ts_local"), "speed"
    )
    # The date comes from the computed local time, so each zone conversion runs once.
    return hours.select("segment_id", "period", "slot", "ts_local",
                        F.col("ts_local").cast("date").alias("local_date"), "speed")


def _day_spans_column(periods, tz: str, clock: str):
    """Per line, the (local date, first slot, slot count) spans of its period's days.

    Built as one SQL expression: the spans are constants of the calendar, at most one
    per day of a period.
    """
    def spans(p):
        items = ", ".join(
            f"named_struct('ds', DATE'{day}', 'start', {first + 1}, 'len', {n})"
            for day, first, n in cal.day_spans(p, tz, clock)
        )
        return f"array({items})"
    cases = " ".join(f"WHEN period = '{p.name}' THEN {spans(p)}" for p in periods)
    return F.expr(f"CASE {cases} END")


def daily_line_sums(parsed: DataFrame, periods=cal.DEFAULT_PERIODS, tz: str = cal.DEFAULT_TZ,
                    clock: str = "elapsed") -> DataFrame:
    """Per line and local day: the sum and number of present values, from the arrays.

    Each local day is a contiguous slot range, so a line yields one row per day instead
    of one per hour: 24 times fewer rows to shuffle than exploding hours first.  Lines are dealt
    to tasks before their days become rows.
    """
    def day_sums(speeds):
        def values(s):
            return F.struct(s["ds"].alias("ds"), F.array_compact(F.slice(speeds, s["start"], s["len"])).alias("_v"))

        def sums(day):
            total = F.aggregate(day["_v"], F.lit(0.0), lambda acc, x: acc + x)
            return F.struct(day["ds"].alias("ds"), total.alias("total"), F.size(day["_v"]).cast("long").alias("n"))

        # Each day's slice is compacted once, for its sum and its count.
        return F.transform(F.transform(_day_spans_column(periods, tz, clock), values), sums)

    # Speeds are handed over as a value: the days would otherwise each parse the line's text again.
    days = F.transform(F.array("speeds"), day_sums)[0]
    lines = parsed.select("segment_id", "period", days.alias("_days"))
    return _deal_lines(lines).select("segment_id", "period", F.inline("_days"))


def _deal_lines(lines: DataFrame) -> DataFrame:
    """``lines`` dealt evenly to as many tasks as a shuffle has.

    A file can hold tens of thousands of lines in one block, which one task reads.  If that task also
    summed their days, it would hold hundreds of rows for each of them.  A segment's lines stay
    apart if different tasks read them, so one exported very often doesn't end up in one task.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(tasks, F.spark_partition_id(), "segment_id")


def daily_mean_speed(parsed: DataFrame, periods=cal.DEFAULT_PERIODS, tz: str = cal.DEFAULT_TZ,
                     clock: str = "elapsed") -> DataFrame:
    """Mean speed per segment and local day over present values, all lines pooled.

    ``y`` is NULL for a day whose slots are all missing; ``n_hours`` counts the values
    that contributed.  Partial sums are combined map-side before the shuffle, so a
    segment exported many times does not concentrate rows in one task.
    """
    return _daily_with_periods(parsed, periods, tz, clock).select("segment_id", "ds", "y", "n_hours")


def _daily_with_periods(parsed, periods, tz, clock, first=FIRST, second=SECOND):
    sums = daily_line_sums(parsed, periods, tz, clock)
    return sums.groupBy("segment_id", "ds").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("y"),
        F.sum("n").alias("n_hours"),
        F.max(F.col("period") == first).alias("_first"),
        F.max(F.col("period") == second).alias("_second"),
    )


def matched_segments(parsed: DataFrame, first: str = FIRST, second: str = SECOND) -> DataFrame:
    """Segments with well-formed lines in both periods and the number of line pairs."""
    counts = parsed.groupBy("segment_id").agg(
        F.count_if(F.col("period") == first).alias("n_2019"),
        F.count_if(F.col("period") == second).alias("n_2020"),
    )
    return counts.filter((F.col("n_2019") > 0) & (F.col("n_2020") > 0)).withColumn(
        "n_pairs", F.col("n_2019") * F.col("n_2020")
    )


def first_n_segments(matched: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` smallest matched ids in binary text order, ranked from 1.

    Planned as a top-k (``TakeOrderedAndProject``); the ranking window sees at most
    ``n`` rows.
    """
    top = matched.select("segment_id").orderBy("segment_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("segment_id")).cast("int").alias("rank"), "segment_id"
    )


def _period_side(parsed: DataFrame, period: str, suffix: str, ids: bool, keep_text: bool):
    cols = ["segment_id"]
    if ids:
        cols += ["start_id", "end_id"]
    cols.append(F.col("speeds").alias(f"speeds_{suffix}"))
    if keep_text:
        cols.append(F.col("texts").alias(f"texts_{suffix}"))
    return parsed.filter(F.col("period") == period).select(*cols)


def match_periods(parsed: DataFrame, first: str = FIRST, second: str = SECOND,
                  keep_text: bool = False) -> DataFrame:
    """Inner match of the two periods on segment_id: one row per pair of lines.

    Ids come from the first period's line.  Repeated ids multiply, as an inner join does.
    """
    a = _period_side(parsed, first, "2019", True, keep_text)
    b = _period_side(parsed, second, "2020", False, keep_text)
    return a.join(b, "segment_id", "inner")


def first_n_pairs(parsed: DataFrame, n: int = 1000, first: str = FIRST, second: str = SECOND,
                  packed: bool = False) -> DataFrame:
    """The first ``n`` rows of ``match_periods`` in segment_id order, without a global sort.

    The ids that hold those rows are found from key counts alone (a top-k over at most
    ``n`` ids), and each chosen id contributes exactly the pairs it needs: lines are
    numbered per segment and period, and pairs are enumerated by number, so a segment
    exported a million times neither produces its full cross product nor sends its lines
    to one task.  Which pairs of the boundary id are kept is arbitrary but deterministic.
    The lines in use, at most ``2 * n``, are written below the shared folder when this is
    called, so both sides of the pairing read them once.  ``packed`` lines (see ``split_lines``)
    are unpacked at the end, with their cell texts.
    """
    keys = matched_segments(parsed, first, second).orderBy("segment_id").limit(n)
    before = F.coalesce(
        F.sum("n_pairs").over(Window.orderBy("segment_id").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    need = F.least(F.col("n_pairs"), F.lit(n) - F.col("before"))
    chosen = (
        keys.withColumn("before", before)
        .withColumn("need", need)
        .filter(F.col("need") > 0)
        .withColumn("b", F.least(F.col("n_2020"), F.col("need")))
        .withColumn("a", F.ceil(F.col("need") / F.col("b")))
        .select("segment_id", "need", "a", "b", "n_2019", "n_2020")
    )
    in_first = F.col("period") == first
    lines = (
        parsed.filter(F.col("period").isin(first, second))
        .join(_broadcast_up_to(chosen, n), "segment_id")
        .withColumn("_wanted", F.when(in_first, F.col("a")).otherwise(F.col("b")))
        .withColumn("_digest", F.when(F.when(in_first, F.col("n_2019")).otherwise(F.col("n_2020")) > 1,
                                      _line_digest(packed)).otherwise(""))
        .drop("n_2019", "n_2020")
    )
    numbered = _first_lines(lines, n)
    pairs = _pairs_by_index(materialize(numbered, "first-n-lines"), first, second, "body" if packed else "speeds")
    if not packed:
        return pairs
    bodies = {suffix: F.col(f"body_{suffix}") for suffix in ("2019", "2020")}
    return pairs.select(
        "segment_id", "start_id", "end_id",
        *[sp.speed_values_from_text(body).alias(f"speeds_{suffix}") for suffix, body in bodies.items()],
        *[F.split(body, ",", -1).alias(f"texts_{suffix}") for suffix, body in bodies.items()],
    )


def _broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, known to hold at most ``rows`` short rows, broadcast if those are few."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _line_digest(packed: bool):
    values = F.col("body") if packed else F.array_join(F.col("speeds").cast("array<string>"), ",", "")
    return F.md5(F.concat_ws(",", "start_id", "end_id", values).cast("binary"))


def _first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The ``_wanted`` first lines of every segment and period by digest, numbered from 1 as ``_idx``.

    Only digests are ranked, first within slices of a segment's lines and then across them.
    Equal lines travel as one row and are repeated at the end.
    """
    group = ["segment_id", "period"]
    digests = lines.groupBy(*group, "_digest").agg(F.count(F.lit(1)).alias("_copies"), F.max("_wanted").alias("_most"))
    in_slice = Window.partitionBy(*group, F.crc32(F.col("_digest").cast("binary")) % DIGEST_SLICES).orderBy("_digest")
    in_group = Window.partitionBy(*group).orderBy("_digest").rowsBetween(Window.unboundedPreceding, -1)
    taken = (
        digests.withColumn("_rank", F.row_number().over(in_slice))
        .filter(F.col("_rank") <= n)
        .withColumn("_before", F.coalesce(F.sum("_copies").over(in_group), F.lit(0)))
        .filter(F.col("_before") < F.col("_most"))
        .select(*group, "_digest", "_copies", "_before")
    )
    once = lines.join(_broadcast_up_to(taken, 2 * n), [*group, "_digest"]).dropDuplicates([*group, "_digest"])
    numbers = F.sequence(F.col("_before") + 1, F.least(F.col("_before") + F.col("_copies"), F.col("_wanted")))
    return once.withColumn("_idx", F.explode(numbers)).drop("_digest", "_copies", "_before", "_wanted")


def _pairs_by_index(numbered: DataFrame, first: str, second: str, values: str) -> DataFrame:
    a_cols = ["segment_id", "start_id", "end_id", "need", "b", F.col("_idx").alias("_i"),
              F.col(values).alias(f"{values}_2019")]
    b_cols = ["segment_id", F.col("_idx").alias("_j"), F.col(values).alias(f"{values}_2020")]
    a = numbered.filter((F.col("period") == first) & (F.col("_idx") <= F.col("a"))).select(*a_cols)
    b = numbered.filter((F.col("period") == second) & (F.col("_idx") <= F.col("b"))).select(*b_cols)
    pairs = a.join(b, "segment_id").filter((F.col("_i") - 1) * F.col("b") + (F.col("_j") - 1) < F.col("need"))
    return pairs.select("segment_id", "start_id", "end_id", f"{values}_2019", f"{values}_2020")


def _periods_tile(periods) -> bool:
    """True when the periods cover their date range day after day without gaps, so a
    segment with lines in every period has a daily row for every day."""
    spans = sorted((p.start_date, p.end_date) for p in periods)
    return all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and all(
        p.start.endswith("00:00:00") and p.end.endswith("00:00:00") for p in periods
    )


def daily_speed_panel(parsed: DataFrame, periods=cal.DEFAULT_PERIODS, tz: str = cal.DEFAULT_TZ,
                      split_date: str = "2020-01-01", first: str = FIRST, second: str = SECOND) -> DataFrame:
    """Dense daily panel of matched segments over all periods, with a train/test label.

    One row per matched segment and day from the first period's start to the last
    period's end, days without data included (``y`` NULL).  Days before ``split_date``
    are 'train', the rest 'test'.
    """
    start = min(p.start_date for p in periods)
    end = max(p.end_date for p in periods)
    # Every line yields a row for each day of its period, so the daily table also tells
    # which segments have lines in both periods: the raw lines are scanned once, and
    # the check is a window over the small daily table.
    daily = _daily_with_periods(parsed, periods, tz, "elapsed", first, second)
    w = Window.partitionBy("segment_id")
    matched = daily.select(
        "segment_id", "ds", "y",
        F.max("_first").over(w).alias("_a"), F.max("_second").over(w).alias("_b"),
    ).filter(F.col("_a") & F.col("_b")).select("segment_id", "ds", "y")
    if _periods_tile(periods):
        panel = matched
    else:
        panel = densify_days(matched, str(start), str(end - dt.timedelta(days=1)))
    split = F.when(F.col("ds") < F.lit(split_date).cast("date"), F.lit("train")).otherwise(F.lit("test"))
    return panel.select("segment_id", "ds", split.alias("split"), "y")


def weekly_profile(hourly: DataFrame) -> DataFrame:
    """Typical week per segment: mean speed and present hours by ISO weekday (1 = Monday)
    and local hour, over hourly rows of any clock."""
    weekday = ((F.dayofweek("ts_local") + 5) % 7 + 1).alias("weekday")
    return hourly.groupBy("segment_id", weekday, F.hour("ts_local").alias("hour")).agg(
        F.avg("speed").alias("mean_speed"), F.count("speed").alias("n_hours")
    )
