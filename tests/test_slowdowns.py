"""Weather effects, slow spells and their spread, on made-up hours and against plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.operators import slowdowns as slow
from roadcast.operators import speeds as spd
from roadcast.plans import slowdown_jobs, weather_jobs

HOUR = dt.timedelta(hours=1)


def export_line(ids, values, n=8760):
    cells = [""] * n
    for slot, value in values.items():
        cells[slot] = str(value)
    return f"{ids}\t{','.join(cells)}"


def slot_of(hour):
    """The slot of an hour of 2019 by standard time."""
    return int((dt.datetime.fromisoformat(hour) - dt.datetime(2019, 1, 1)) / HOUR)


@pytest.mark.parametrize("night", ["2019-03-10", "2019-11-03"])
def test_weather_is_matched_by_standard_time_across_clock_changes(spark, night):
    # Made-up speeds around a Sunday on which the clocks change, and the Sundays a week before and after.
    day = dt.date.fromisoformat(night)
    before, after = (str(day + dt.timedelta(days=d)) for d in (-7, 7))
    summer = night == "2019-03-10"
    # 08:00 by the local clock is 08:00 standard time in winter and 07:00 in summer.
    local_8 = {before: 8 if summer else 7, night: 7 if summer else 8, after: 7 if summer else 8}
    values = {slot_of(f"{d} {h:02d}:00"): v for (d, h), v in zip(local_8.items(), (50.0, 30.0, 40.0))}
    exports = spark.createDataFrame([("2019", export_line("1,2", values))], "period string, line string")
    hourly = spd.unpivot_hours(spd.parse_speed_lines(exports))
    sky = [(dt.datetime.fromisoformat(f"{d} {h:02d}:00"), 2 if d == night else 0, 1 if d == night else 0) for d, h in local_8.items()]
    weather = spark.createDataFrame(sky, "ds timestamp_ntz, rain int, snow int")
    rows = sorted(tuple(r) for r in slow.weather_speed_effect(hourly, weather).collect())
    # The wet hour counts under both kinds; its usual speed is that of the two dry Sundays.
    assert rows == [("1-2", "rain", 2, 1, 30.0, 45.0, 30 / 45), ("1-2", "snow", 1, 1, 30.0, 45.0, 30 / 45)]


def test_weather_effect_equals_plain_means(spark, odd_dir):
    hourly = spd.unpivot_hours(spd.parse_speed_lines(spark.read.parquet(f"{odd_dir}/speed_exports.parquet").filter("period = '2019'")))
    busiest = hourly.groupBy("segment_id").agg(F.count("speed").alias("n")).orderBy(F.desc("n"), "segment_id").first()[0]
    sky = {r.ds: (r.rain, r.snow) for r in weather_jobs.hourly_weather_table(spark, odd_dir).filter("station = 'ZZW00010001'").collect()}
    dry, wet = defaultdict(list), defaultdict(list)
    for r in hourly.filter((F.col("segment_id") == busiest) & F.col("speed").isNotNull()).collect():
        rain, snow = sky.get(dt.datetime(2019, 1, 1) + r.slot * HOUR, (None, None))
        week_hour = r.ts_local.weekday(), r.ts_local.hour
        if (rain, snow) == (0, 0):
            dry[week_hour].append(r.speed)
        for kind, level in (("rain", rain), ("snow", snow)):
            if level:
                wet[kind, level].append((r.speed, week_hour))
    want = {}
    for key, found in wet.items():
        if known := [(v, np.mean(dry[w])) for v, w in found if dry[w]]:
            want[key] = (len(known), *np.mean(known, axis=0))
    got = {(r.kind, r.intensity): (r.n_hours, r.mean_speed, r.usual_speed) for r in slowdown_jobs.weather_speed_effect(spark, odd_dir).filter(F.col("segment_id") == busiest).collect()}
    assert got.keys() == want.keys() and got
    assert all(np.allclose(got[k], want[k]) for k in want)


def plain_speeds(rows):
    """Speed and usual speed per segment and hour, from hourly rows."""
    lines, usual, local = defaultdict(list), defaultdict(list), {}
    for r in rows:
        if r.speed is not None:
            hour = dt.datetime(2019 if r.period == "2019" else 2020, 1, 1) + r.slot * HOUR
            lines[r.segment_id, hour].append(r.speed)
            local[r.segment_id, hour] = (r.period, r.ts_local.weekday(), r.ts_local.hour), r.ts_local
    speed = {k: np.mean(v) for k, v in lines.items()}
    for k, v in speed.items():
        usual[k[0], local[k][0]].append(v)
    return {k: (v, np.mean(usual[k[0], local[k][0]]), local[k][1]) for k, v in speed.items()}


def test_spells_and_spread_equal_plain_python(spark, small_dir):
    hourly = spd.unpivot_hours(spd.parse_speed_lines(spark.read.parquet(f"{small_dir}/speed_exports.parquet")))
    speeds = plain_speeds(hourly.collect())
    slow_hours = {k for k, (v, usual, _) in speeds.items() if v < 0.7 * usual - 0.000001}
    spells = {}
    for segment, hour in slow_hours:
        if (segment, hour - HOUR) not in slow_hours:
            run = [hour]
            while (segment, run[-1] + HOUR) in slow_hours:
                run.append(run[-1] + HOUR)
            spells[segment, hour] = run
    log = spark.read.parquet(f"{small_dir}/incidents.parquet").collect()
    crashed = defaultdict(set)
    for r in log:
        try:
            day = dt.datetime.strptime(r.crash_date.strip(), "%m/%d/%Y")
            crashed[r.segment_id, day + int(r.crash_time.split(":")[0]) * HOUR].add(r.crash_id)
        except (AttributeError, ValueError):
            pass
    got = {(r.segment_id, r.first_hour): r for r in slowdown_jobs.unusual_slowdowns(spark, small_dir).collect()}
    assert got.keys() == spells.keys() and got
    for (segment, hour), run in spells.items():
        row = got[segment, hour]
        assert row.n_hours == len(run) and np.isclose(row.mean_speed, np.mean([speeds[segment, h][0] for h in run]))
        assert row.crashes == len(set().union(*(crashed[segment, speeds[segment, h][2]] for h in run)))

    rows = slowdown_jobs.slowdown_spread(spark, small_dir).collect()
    assert rows and len(rows) == 4 * len({(r.segment_id, r.next_segment_id) for r in rows})
    for r in rows:
        assert r.segment_id.split("-")[1] == r.next_segment_id.split("-")[0] and r.segment_id != "-".join(reversed(r.next_segment_id.split("-")))
        ahead = {h: v - u for (s, h), (v, u, _) in speeds.items() if s == r.next_segment_id}
        behind = {h: v - u for (s, h), (v, u, _) in speeds.items() if s == r.segment_id}
        both = [(x, behind[h + r.lag * HOUR]) for h, x in ahead.items() if h + r.lag * HOUR in behind]
        assert r.n == len(both)
        spread = np.std(both, axis=0).min() if len(both) > 1 else 0
        assert r.correlation is None if spread < 0.001 else np.isclose(r.correlation, np.corrcoef(np.array(both).T)[0, 1])


def test_a_segment_is_one_row_however_often_it_is_exported(spark):
    # Made-up speeds: eight lines of one segment, whose hours are averaged over those that have a speed.
    lines = [("2019", export_line("1,2", {5: 10.0 * i, 9: 40.0} if i else {9: 48.0})) for i in range(8)]
    exports = spark.createDataFrame(lines, "period string, line string").repartition(3)
    (row,) = slow.segment_speeds(spd.parse_speed_lines(exports)).collect()
    speeds = slow._unpack(row.speeds, "float64", 8760 + 2183)
    assert {int(i): speeds[i] for i in np.flatnonzero(~np.isnan(speeds))} == {5: 40.0, 9: 41.0}


def test_slow_hours_form_spells_across_new_year(spark):
    # Made-up speeds: 50 mph, but 10 in the last hour of 2019 and the first two of 2020.
    year, quarter = dict.fromkeys(range(8760), 50.0) | {8759: 10.0}, dict.fromkeys(range(2184), 50.0) | {0: 10.0, 1: 10.0}
    lines = [("2019", export_line("1,2", year)), ("2020Q1", export_line("1,2", quarter, 2184))]
    speeds = slow.segment_speeds(spd.parse_speed_lines(spark.createDataFrame(lines, "period string, line string")))
    rows = slow.slow_spells(speeds).orderBy("hour").collect()
    last = dt.datetime(2019, 12, 31, 23)
    assert [(r.hour, r.first_hour, r.speed) for r in rows] == [(last + i * HOUR, last, 10.0) for i in range(3)]
