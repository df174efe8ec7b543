from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadcast.functions import calendar as cal
from roadcast.operators import speeds as spd
from roadcast.plans import speed_jobs
from roadcast.sources import extract, tables

# Two tiny made-up export periods (3 and 2 values per line) for hand-checked cases.
TINY = (
    cal.ExportPeriod("A", "2019-01-01 00:00:00", "2019-01-01 03:00:00", 3),
    cal.ExportPeriod("B", "2019-01-01 03:00:00", "2019-01-01 05:00:00", 2),
)


def lines(spark, rows):
    return spark.createDataFrame(rows, "period string, line string")


def test_parse_and_reject_reasons(spark):
    df = lines(spark, [
        ("A", "9,10\t20.0,,26.0"),
        ("A", "10,9\t30.0,NaN,34.0"),
        ("A", "5000000001,7\t0.0,6.0,12.0"),
        ("A", "5000000001,7\t0.0,err,12.0"),
        ("A", ""),
        ("A", "1,2,3,4"),
        ("A", "1,\t1,2,3"),
        ("A", "1,2\t1,2"),
        ("A", "1,2\t1\t2,3"),
        ("B", "9,10\t21.0,22.0"),
    ])
    parsed = {(r.period, r.segment_id, r.start_id, tuple(r.speeds), r.n_present)
              for r in spd.parse_speed_lines(df, TINY).collect()}
    assert ("A", "9-10", "9", (20.0, None, 26.0), 2) in parsed
    assert ("A", "10-9", "10", (30.0, None, 34.0), 2) in parsed
    assert ("A", "5000000001-7", "5000000001", (0.0, 6.0, 12.0), 3) in parsed
    assert ("A", "5000000001-7", "5000000001", (0.0, None, 12.0), 2) in parsed
    assert len(parsed) == 5
    rejects = sorted((r.reason, r.n_values) for r in spd.speed_line_rejects(df, TINY).collect())
    assert rejects == [("bad_ids", None), ("no_tab", None), ("no_tab", None), ("no_tab", None), ("value_count", 2)]


def test_every_line_parsed_or_rejected(spark, small_dir):
    ex = tables.speed_exports(spark, small_dir)
    assert spd.parse_speed_lines(ex).count() + spd.speed_line_rejects(ex).count() == ex.count()


def test_quality_counts_add_up(spark, small_dir):
    q = spd.speed_export_quality(tables.speed_exports(spark, small_dir))
    per = {"2019": 8760, "2020Q1": 2184}
    for r in q.collect():
        assert r.n_present + r.n_missing + r.n_junk == r.n_lines * per[r.period]


def test_packed_daily_means_equal_exploded_hours(spark, small_dir):
    parsed = spd.parse_speed_lines(tables.speed_exports(spark, small_dir))
    packed = spd.daily_mean_speed(parsed)
    hours = spd.unpivot_hours(parsed).groupBy("segment_id", F.col("local_date").alias("ds")).agg(
        F.avg("speed").alias("y2"), F.count("speed").alias("n2"))
    j = packed.join(hours, ["segment_id", "ds"], "full")
    assert j.count() == packed.count() == hours.count()
    bad = j.filter((F.abs(F.col("y") - F.col("y2")) > 1e-9) | (F.col("n_hours") != F.col("n2"))
                   | (F.col("y").isNull() != F.col("y2").isNull()))
    assert bad.count() == 0


def test_lines_read_by_one_task_are_summed_by_several(spark):
    day = (cal.ExportPeriod("A", "2019-01-01 00:00:00", "2019-01-02 00:00:00", 24),)
    rows = [("A", f"{i},7\t1.0,2.0" + "," * 22) for i in range(40)]
    parsed = spd.parse_speed_lines(lines(spark, rows).coalesce(1), day)
    sums = spd.daily_line_sums(parsed, day).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.segment_id, r.total, r.n) for r in sums) == sorted((f"{i}-7", 3.0, 2) for i in range(40))
    assert max(Counter(r.task for r in sums).values()) < 20


def test_hourly_row_counts_per_clock(spark):
    df = lines(spark, [("2019", "1,2\t" + ",".join(["1.0"] * 8760)), ("2020Q1", "1,2\t" + ",".join(["2.0"] * 2184))])
    parsed = spd.parse_speed_lines(df)
    elapsed = {r.period: r.n for r in spd.unpivot_hours(parsed).groupBy("period").agg(F.count("*").alias("n")).collect()}
    wall = {r.period: r.n for r in spd.unpivot_hours(parsed, clock="wall").groupBy("period").agg(F.count("*").alias("n")).collect()}
    assert elapsed == {"2019": 8760, "2020Q1": 2183}
    assert wall == {"2019": 8760, "2020Q1": 2184}
    days = {str(r.ds): r.n_hours for r in spd.daily_mean_speed(parsed).collect()}
    assert days["2019-03-10"] == 23 and days["2019-11-03"] == 25 and days["2020-03-08"] == 23
    assert len(days) == 365 + 91


def test_matched_and_first_n_use_text_order(spark):
    df = lines(spark, [("A", "9,10\t1,2,3"), ("A", "10,9\t1,2,3"), ("A", "10,9\t4,5,6"),
                       ("B", "9,10\t1,2"), ("B", "10,9\t1,2"), ("A", "8,7\t1,2,3")])
    parsed = spd.parse_speed_lines(df, TINY)
    m = {r.segment_id: (r.n_2019, r.n_2020, r.n_pairs) for r in spd.matched_segments(parsed, "A", "B").collect()}
    assert m == {"9-10": (1, 1, 1), "10-9": (2, 1, 2)}
    top = spd.first_n_segments(spd.matched_segments(parsed, "A", "B"), 1).collect()
    assert [(r.rank, r.segment_id) for r in top] == [(1, "10-9")]


def test_first_n_pairs_matches_brute_force(spark):
    # Made-up lines: segment 1-2 is exported three times in A and twice in B.
    rows = [("A", f"1,2\t{i},0,0") for i in range(3)] + [("B", f"1,2\t{i},1") for i in range(2)]
    rows += [("A", "1,3\t5,5,5"), ("B", "1,3\t5,5"), ("A", "2,1\t1,1,1"), ("B", "2,1\t2,2"), ("B", "2,1\t3,3")]
    parsed = spd.parse_speed_lines(lines(spark, rows), TINY)
    full = spd.match_periods(parsed, "A", "B")
    for n in range(1, 11):
        brute = sorted(r.segment_id for r in full.orderBy("segment_id").limit(n).collect())
        ours = spd.first_n_pairs(parsed, n, "A", "B")
        got = sorted(r.segment_id for r in ours.collect())
        assert got == brute, n
        assert ours.distinct().count() == ours.count()


def test_first_n_pairs_of_a_much_repeated_segment(spark):
    # Made-up lines: one segment exported 400 times in A, 300 of them alike and some with a missing value.
    rows = [("A", "1,2\t7,7,7")] * 300 + [("A", f"1,2\t{i},,{i}") for i in range(50)] + [("A", f"1,2\t,{i},{i}") for i in range(50)]
    rows += [("B", "1,2\t1,1"), ("B", "1,2\t1,1"), ("B", "1,2\t,1"), ("C", "1,2\t1,1")]
    parsed = spd.parse_speed_lines(lines(spark, rows), TINY)
    possible = Counter((str(r.speeds_2019), str(r.speeds_2020)) for r in spd.match_periods(parsed, "A", "B").collect())
    for n in (1, 2, 3, 7, 350, 1199, 1200, 5000):
        got = Counter((str(r.speeds_2019), str(r.speeds_2020)) for r in spd.first_n_pairs(parsed, n, "A", "B").collect())
        assert sum(got.values()) == min(n, 1200)
        assert not got - possible


def test_extract_round_trip_and_layout(spark, scratch):
    df = lines(spark, [("A", "9,10\t20.0,,26.0"), ("B", "9,10\t21.0,22.0"), ("A", "10,9\t30.0,err,34.0"),
                       ("B", "10,9\t31.0,")])
    parsed = spd.parse_speed_lines(df, TINY, keep_text=True)
    pairs = spd.match_periods(parsed, "A", "B", keep_text=True)
    path = scratch + "/extract"
    extract.write_series_extract(pairs, path)
    text = {r.value for r in spark.read.text(path).collect()}
    assert "9,20.0,,26.0,10,9,9-10,9,21.0,22.0,10,9,9-10" in text
    assert "10,30.0,,34.0,9,10,10-9,10,31.0,,9,10,10-9" in text
    back = extract.read_series_extract(spark, path, 3, 2)
    want = pairs.select("segment_id", "start_id", "end_id", "speeds_2019", "speeds_2020")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_calendar_slots():
    y2019, q2020 = cal.DEFAULT_PERIODS
    assert cal.n_slots(y2019) == 8760 and cal.n_slots(q2020) == 2183
    assert cal.n_slots(q2020, clock="wall") == 2184


def test_calendar_wall_times(spark):
    y2019, q2020 = cal.DEFAULT_PERIODS
    cases = [(y2019, 1633, "elapsed", "2019-03-10 01:00:00"), (y2019, 1634, "elapsed", "2019-03-10 03:00:00"),
             (y2019, 1634, "wall", "2019-03-10 02:00:00"), (y2019, 7344, "elapsed", "2019-11-03 01:00:00"),
             (y2019, 7345, "elapsed", "2019-11-03 01:00:00"), (y2019, 7344, "wall", "2019-11-03 00:00:00"),
             (y2019, 8759, "elapsed", "2019-12-31 23:00:00"), (q2020, 1610, "elapsed", "2020-03-08 03:00:00"),
             (q2020, 2182, "elapsed", "2020-03-31 23:00:00"), (q2020, 2183, "wall", "2020-03-31 23:00:00")]
    for period, slot, clock, want in cases:
        got = spark.range(1).select(F.date_format(cal.slot_time(F.lit(slot), period, clock=clock),
                                                  "yyyy-MM-dd HH:mm:ss").alias("t")).first().t
        assert got == want, (period.name, slot, clock)
    labels = {r.slot: r.label for r in cal.hourly_calendar(spark, y2019).filter("slot in (7344, 7345)").collect()}
    assert labels == {7344: "2019-11-03 01:30:00", 7345: "2019-11-03 01:00:00"}


def test_daily_panel_is_dense(spark, small_dir):
    parsed = spd.parse_speed_lines(tables.speed_exports(spark, small_dir))
    panel = spd.daily_speed_panel(parsed)
    n_seg = spd.matched_segments(parsed).count()
    assert panel.count() == 456 * n_seg
    assert panel.filter("split = 'train'").count() == 365 * n_seg


def test_results_ignore_partitioning_and_order(spark, odd_dir):
    from roadcast.operators import weekday_trend as wt
    ex = tables.read_table(spark, odd_dir, "speed_exports")
    shuffled = ex.repartition(7).sortWithinPartitions(F.xxhash64("line"))
    a = spd.daily_speed_panel(spd.parse_speed_lines(ex))
    b = spd.daily_speed_panel(spd.parse_speed_lines(shuffled))
    rows = lambda df: sorted((r.segment_id, r.ds, r.split, None if r.y is None else round(r.y, 9)) for r in df.collect())
    assert rows(a) == rows(b)
    fa = wt.weekday_trend_forecast(a).select("segment_id", "ds", F.round("yhat", 9).alias("yhat"))
    fb = wt.weekday_trend_forecast(b.repartition(3)).select("segment_id", "ds", F.round("yhat", 9).alias("yhat"))
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0


def test_panel_fills_days_between_periods(spark):
    # Two made-up periods with a two-day gap between them.
    gap = (cal.ExportPeriod("A", "2019-01-01 00:00:00", "2019-01-03 00:00:00", 48),
           cal.ExportPeriod("B", "2019-01-05 00:00:00", "2019-01-06 00:00:00", 24))
    df = lines(spark, [("A", "1,2\t" + ",".join(["10"] * 48)), ("B", "1,2\t" + ",".join(["20"] * 24))])
    panel = spd.daily_speed_panel(spd.parse_speed_lines(df, gap), gap, split_date="2019-01-05", first="A", second="B")
    got = sorted((str(r.ds), r.split, r.y) for r in panel.collect())
    assert got == [("2019-01-01", "train", 10.0), ("2019-01-02", "train", 10.0), ("2019-01-03", "train", None),
                   ("2019-01-04", "train", None), ("2019-01-05", "test", 20.0)]


def test_lines_are_split_in_one_parse(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/speed_exports.parquet")
    parsed, rejects = spd.split_lines(exports)
    for got, want in ((parsed, spd.parse_speed_lines(exports)), (rejects, spd.speed_line_rejects(exports))):
        got = got.select(*want.columns)
        assert got.dtypes == want.dtypes and got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
    # Both come from the written table, not from the raw lines.
    assert all("split(" not in t._jdf.queryExecution().executedPlan().toString() for t in (parsed, rejects))


def test_extract_holds_the_first_pairs_and_never_overwrites(spark, odd_dir, scratch):
    pairs = spd.match_periods(spd.parse_speed_lines(spark.read.parquet(f"{odd_dir}/speed_exports.parquet")))
    ids = sorted(r[0] for r in pairs.select("segment_id").collect())
    for n in (3, 1000):
        got = speed_jobs.speed_extract_first_n(spark, odd_dir, n, f"{scratch}/{n}")
        assert sorted(r[0] for r in got.select("segment_id").collect()) == ids[:n]
        assert got.exceptAll(pairs.select(*got.columns)).count() == 0
    with pytest.raises(FileExistsError):
        speed_jobs.speed_extract_first_n(spark, odd_dir, 3, f"{scratch}/3")


def test_staged_lines_hold_no_arrays(spark, small_dir):
    exports = tables.speed_exports(spark, small_dir)
    packed, _ = spd.split_lines(exports, packed=True)
    assert not [t for _, t in packed.dtypes if t.startswith("array")]
    pairs, want = spd.first_n_pairs(packed, 5, packed=True), spd.first_n_pairs(spd.parse_speed_lines(exports), 5)
    assert pairs.count() == 5 and pairs.select("segment_id").exceptAll(want.select("segment_id")).count() == 0
