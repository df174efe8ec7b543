import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadcast.operators import incidents as inc
from roadcast.operators import speeds as spd
from roadcast.operators import weather as wo
from roadcast.sources import tables
from roadcast.streaming import ingest


def land(df, folder, n_parts, order=None):
    """Write a table as ``n_parts`` files of a landing folder, in arrival order."""
    if order is not None:
        df = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order)))
    else:
        df = df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % n_parts).cast("int") + 1)
    for p in range(1, n_parts + 1):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch{p}")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_speed_stream_resumes_without_loss(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "speed_exports")
    staged = scratch + "/staged"
    land(src, staged, 3)
    landing = scratch + "/landing"
    os.makedirs(landing)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(staged) for f in fs if f.endswith(".parquet"))
    out, quarantine, ckpt = scratch + "/hourly", scratch + "/quarantine", scratch + "/ckpt"
    # First run sees two files, the restart sees the third as well.
    for i, f in enumerate(files[:2]):
        os.link(f, f"{landing}/part{i}.parquet")
    ingest.load_speed_exports(spark, landing, out, quarantine, ckpt, max_files=1)
    for i, f in enumerate(files[2:], start=2):
        os.link(f, f"{landing}/part{i}.parquet")
    ingest.load_speed_exports(spark, landing, out, quarantine, ckpt, max_files=1)
    ingest.load_speed_exports(spark, landing, out, quarantine, ckpt, max_files=1)
    want = spd.unpivot_hours(spd.parse_speed_lines(src))
    assert same(ingest.read_hourly_speeds(spark, out), want.select(*ingest.read_hourly_speeds(spark, out).columns))
    assert same(spark.read.parquet(quarantine).select("period", "reason", "n_values", "line"),
                spd.speed_line_rejects(src))


def _two_runs(spark, src, scratch, order, run):
    staged = scratch + "/staged"
    land(src, staged, 4, order)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(staged) for f in fs if f.endswith(".parquet"))
    landing = scratch + "/landing"
    os.makedirs(landing)
    for i, f in enumerate(files):
        if i == 2:
            run(landing)
        os.link(f, f"{landing}/part{i}.parquet")
    run(landing)


def test_weather_stream_takes_late_reports(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "weather_reports").filter("station = 'ZZW00010001'")
    state, ckpt = scratch + "/state", scratch + "/ckpt"
    _two_runs(spark, src, scratch, "received_at",
              lambda landing: ingest.maintain_hourly_weather(spark, landing, state, ckpt, max_files=1, merge_every=3))
    assert same(ingest.read_hourly_weather(spark, state), wo.hourly_weather(src))


def test_crash_stream_takes_late_reports(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "incidents")
    state, ckpt = scratch + "/state", scratch + "/ckpt"
    _two_runs(spark, src, scratch, "reported_at",
              lambda landing: ingest.maintain_crash_counts(spark, landing, state, ckpt, max_files=1))
    assert same(ingest.read_crash_counts(spark, state), inc.daily_crash_counts(src))


def test_replayed_batch_counts_once(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "incidents")
    state = scratch + "/state"
    write = ingest._partials_writer(spark, state, inc.daily_crash_counts, ingest._sum_counts)
    halves = src.randomSplit([0.5, 0.5], seed=3)
    write(halves[0], 0)
    write(halves[1], 1)
    write(halves[1], 1)  # the same batch again, as after a stop before its commit
    assert same(ingest.read_crash_counts(spark, state), inc.daily_crash_counts(src))


def test_merged_snapshots_bound_what_is_read(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "incidents").limit(300)
    state = scratch + "/state"
    write = ingest._partials_writer(spark, state, inc.daily_crash_counts, ingest._sum_counts, merge_every=3)
    parts = src.randomSplit([1.0] * 8, seed=5)
    for number, part in enumerate(parts):
        write(part, number)
        assert len(ingest._committed_partials(spark, state)) <= 3
    write(parts[5], 5)  # the batch that merged runs again, as after a stop before its commit
    assert same(ingest.read_crash_counts(spark, state), inc.daily_crash_counts(src))


def test_stop_while_merging_loses_nothing(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "incidents").limit(300)
    state = scratch + "/state"
    write = ingest._partials_writer(spark, state, inc.daily_crash_counts, ingest._sum_counts, merge_every=2)
    parts = src.randomSplit([1.0] * 4, seed=5)
    for number, part in enumerate(parts):
        write(part, number)
    for attempt in os.listdir(f"{state}/merged_to=3"):
        os.remove(f"{state}/merged_to=3/{attempt}/_SUCCESS")  # as if the last merge had not finished
    assert [p.rpartition("/attempt=")[0].rpartition("/")[2] for p in ingest._committed_partials(spark, state)] == [
        "merged_to=1", "batch_id=2", "batch_id=3"]
    assert same(ingest.read_crash_counts(spark, state), inc.daily_crash_counts(src))
