import os

import pytest
from pyspark.sql import functions as F

from roadcast.plans import feature_jobs, incident_jobs, input_checks, speed_jobs, stream_jobs, weather_jobs
from roadcast.sources import raw_files, tables


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_text_files(spark, scratch):
    # Made-up lines.
    a = write(scratch + "/a.txt", "1,2\t3.5,,NaN\n\n 1,2\tx \n")
    b = write(scratch + "/b.txt", "5,6\t1\n")
    rows = [tuple(r) for r in raw_files.read_speed_files(spark, {"2019": a, "2020Q1": b}).collect()]
    assert sorted(rows) == [("2019", ""), ("2019", " 1,2\tx "), ("2019", "1,2\t3.5,,NaN"), ("2020Q1", "5,6\t1")]
    c = write(scratch + "/c.txt", "1\t 10,20 \nx\t3;4\nno tab\n\t5,6\n7\t\n")
    got = [tuple(r) for r in raw_files.read_segment_list_files(spark, {"validation": c}).collect()]
    assert got == [("validation", 1, " 10,20 "), ("validation", None, "3;4"), ("validation", None, None), ("validation", None, "5,6"), ("validation", 7, None)]


def test_weather_csv_keeps_quoted_commas(spark, scratch):
    fields = [""] * 57
    fields[0], fields[1], fields[3], fields[43], fields[45] = "ST1", "2019-01-01T00:51:00", '"a, ""b"""', "31s", '"-RA:02 |RA\nBR"'
    path = write(scratch + "/w.csv", ",".join(f"h{i}" for i in range(57)) + "\n" + ",".join(fields) + "\n")
    row = raw_files.read_weather_csv(spark, path).first()
    assert (row.station, row.temp, row.present_weather, row.precip) == ("ST1", "31s", "-RA:02 |RA\nBR", None)


def test_incident_csv_finds_columns_by_name(spark, scratch, small_dir):
    log = tables.incidents(spark, small_dir).limit(50)
    shuffled = log.select(*[F.col(c).alias("CRASH DATE" if c == "crash_date" else c) for c in reversed(log.columns)])
    shuffled.withColumn("LOCATION", F.lit("(1.0, 2.0)")).withColumn("reported_at", F.date_format("reported_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).write.options(
        header=True, escape='"', ignoreTrailingWhiteSpace=False).csv(scratch + "/log")
    back = raw_files.read_incident_csv(spark, scratch + "/log")
    assert back.dtypes == log.dtypes and back.count() == 50
    assert back.select("crash_id", "crash_date", "reported_at").exceptAll(log.select("crash_id", "crash_date", "reported_at")).count() == 0
    with pytest.raises(ValueError, match="CRASH DATE"):
        raw_files.read_incident_csv(spark, write(scratch + "/x.csv", ",".join(log.columns) + "\n"))


def test_missing_column_is_named(spark, scratch, small_dir):
    tables.read_table(spark, small_dir, "speed_exports").withColumnRenamed("line", "text").write.parquet(scratch + "/speed_exports.parquet")
    with pytest.raises(ValueError, match="line"):
        speed_jobs.daily_speed_panel(spark, scratch)


def test_jobs_run_without_malformed_lines(spark, scratch, small_dir):
    clean = scratch + "/clean"
    os.makedirs(clean)
    for name in ("weather_reports.parquet", "incidents.parquet"):
        os.symlink(f"{small_dir}/{name}", f"{clean}/{name}")
    exports = tables.read_table(spark, small_dir, "speed_exports")
    bad = speed_jobs.speed_line_rejects(spark, small_dir, scratch + "/quarantine")
    assert bad.count() > 0 and os.path.exists(scratch + "/quarantine")
    exports.join(bad.select("line"), "line", "left_anti").select("period", "line").write.parquet(clean + "/speed_exports.parquet")
    assert speed_jobs.speed_line_rejects(spark, clean).count() == 0
    assert feature_jobs.daily_feature_panel(spark, clean).count() > 0
    assert speed_jobs.speed_extract_first_n(spark, clean).count() > 0


def test_streams_read_tables_stored_as_folders(spark, scratch, small_dir):
    tables.incidents(spark, small_dir).repartition(3).write.parquet(scratch + "/incidents.parquet")
    tables.read_table(spark, small_dir, "speed_exports").filter("period = '2019'").repartition(2).write.parquet(scratch + "/speed_exports.parquet")
    for folder in (scratch, small_dir):
        got, want = stream_jobs.crash_counts_stream(spark, folder), incident_jobs.daily_crash_counts(spark, folder)
        assert got.count() == want.count() > 0 and got.exceptAll(want.select(*got.columns)).count() == 0
    hourly = stream_jobs.speed_export_stream_load(spark, scratch)
    assert dict(hourly.dtypes)["period"] == "string" and hourly.select("period").distinct().first()[0] == "2019"
    assert hourly.count() == speed_jobs.hourly_speeds_long(spark, scratch).count()


def test_input_check(spark, small_dir):
    rows = {(r.source, r.field): (r.n_checked, r.n_unreadable) for r in input_checks.input_check(spark, small_dir).collect()}
    assert len(rows) == 9
    assert rows["speed_exports", "line"] == (tables.speed_exports(spark, small_dir).count(), speed_jobs.speed_line_rejects(spark, small_dir).count())
    quality = speed_jobs.speed_export_quality(spark, small_dir).agg(F.sum(F.col("n_present") + F.col("n_missing") + F.col("n_junk")), F.sum("n_junk")).first()
    assert rows["speed_exports", "speed"] == tuple(quality) and quality[1] > 0
    rejects = weather_jobs.weather_report_rejects(spark, small_dir).groupBy("field").count().collect()
    assert {f: bad for (source, f), (_, bad) in rows.items() if source == "weather_reports" and bad} == {r.field: r["count"] for r in rejects}
    lists = tables.segment_lists(spark, small_dir).count()
    assert rows["segment_lists", "entry"] == (lists, lists - speed_jobs.segment_list_entries(spark, small_dir).count())
    plan = input_checks.input_check(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 4
    with pytest.raises(ValueError, match="speed_exports.line"):
        input_checks.input_check(spark, small_dir, strict=True)
    coverage = input_checks.weather_station_coverage(spark, small_dir)
    assert coverage.filter("visibility_hours > hours OR hours > 8784").count() == 0 < coverage.count()
