"""Incremental, restartable versions of the ingest jobs.

Each job reads a landing folder of Parquet files as a stream with an explicit schema
and keeps its progress in a checkpoint folder, so it can be stopped and restarted at
any time:

* speed exports are stateless: each line becomes hourly rows, appended through the
  exactly-once file sink (partitioned by period); malformed lines go to a quarantine
  sink of their own.
* hourly weather and daily collision counts depend on reports that may arrive days or
  weeks late.  Each micro-batch writes the mergeable partial aggregates of its rows to
  a folder named after its batch id, and the current table merges the partials on read.
  A late report therefore updates its own hour or day.  A batch replayed after a stop
  writes a second attempt folder; readers take one committed attempt per batch id, so
  nothing is counted twice.
* every ``MERGE_EVERY`` batches the partials so far are merged into one snapshot, which
  stands for all batches up to its own.  Readers take the newest committed snapshot and
  the batches after it, so they open a bounded number of folders however long the stream
  runs.  Older folders are no longer read and are left to the storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions import calendar as cal
from roadcast.operators import incidents as inc
from roadcast.operators import speeds as spd
from roadcast.operators import weather as wo
from roadcast.sources import schemas

#: Batches between two merged snapshots of a stream's partial aggregates.
MERGE_EVERY = 20
#: Spark's setting for how many partition files a task may write at once without sorting its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: ``period`` is a partition folder's name; read without a schema, "2019" alone would become a number.
HOURLY_SPEEDS = "segment_id string, slot int, ts_local timestamp_ntz, local_date date, speed double, period string"


def _source(spark: SparkSession, landing: str, schema, glob: str | None, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(query, wait: bool = True):
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def load_speed_exports(spark: SparkSession, landing: str, output: str, quarantine: str, checkpoint: str,
                       glob: str | None = None, max_files: int | None = None, wait: bool = True):
    """Stream export lines into the hourly table (partitioned by period) and the
    quarantine.  Runs until the landing folder is drained (``availableNow``).

    A task keeps one file open per period, so its hourly rows needn't be sorted by period,
    which would spill them to disk; with ``wait=False`` they are sorted."""
    lines = _source(spark, landing, schemas.SPEED_EXPORTS, glob, max_files)
    hourly = spd.unpivot_hours(spd.parse_speed_lines(lines))
    before = spark.conf.get(OPEN_FILES)
    if wait:
        spark.conf.set(OPEN_FILES, len(cal.DEFAULT_PERIODS))
    try:
        return _load(hourly, spd.speed_line_rejects(lines), output, quarantine, checkpoint, wait)
    finally:
        spark.conf.set(OPEN_FILES, before)


def _load(hourly: DataFrame, rejects: DataFrame, output: str, quarantine: str, checkpoint: str, wait: bool):
    q1 = (hourly.writeStream.format("parquet").partitionBy("period")
          .option("checkpointLocation", f"{checkpoint}/hourly").trigger(availableNow=True).start(output))
    q2 = (rejects.writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start(quarantine))
    return _run(q1, wait), _run(q2, wait)


def read_hourly_speeds(spark: SparkSession, output: str) -> DataFrame:
    """The hourly table written by ``load_speed_exports`` (committed files only)."""
    return spark.read.schema(HOURLY_SPEEDS).parquet(output).select("segment_id", "period", "slot", "ts_local", "local_date", "speed")


def _partials_writer(spark: SparkSession, state: str, build, merge, merge_every: int = MERGE_EVERY):
    """Write a micro-batch's partials to a new attempt folder of its batch id.

    A batch replayed after a stop holds the same rows, so any committed attempt of a
    batch id is as good as another; readers take exactly one.  Nothing is overwritten.
    After every ``merge_every`` batches ``merge`` combines all partials into a snapshot.
    A batch only starts once those before it are committed, so none is missing from it; a
    stop while it is written leaves an unfinished attempt that no reader takes.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        partials = build(batch)
        _write_attempt(partials, f"{state}/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            _write_attempt(merge(_read_partials(spark, state, partials.schema)), f"{state}/merged_to={batch_id}")
    return write


def _write_attempt(partials: DataFrame, folder: str) -> None:
    partials.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def _committed_partials(spark: SparkSession, state: str) -> list[str]:
    """The newest committed snapshot and one committed attempt of every batch after it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(state).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(state)):
        return []

    def folders(parent: str) -> list[str]:
        return sorted(st.getPath().getName() for st in fs.listStatus(path(parent)) if st.isDirectory())

    def committed(folder: str) -> list[str]:
        attempts = (f"{state}/{folder}/{a}" for a in folders(f"{state}/{folder}"))
        return [a for a in attempts if fs.exists(path(a + "/_SUCCESS"))][:1]

    numbered = [(kind, int(number)) for kind, _, number in (f.partition("=") for f in folders(state)) if number.isdigit()]
    chosen, merged_to = [], -1
    for number in sorted((n for kind, n in numbered if kind == "merged_to"), reverse=True):
        chosen = committed(f"merged_to={number}")
        if chosen:
            merged_to = number
            break
    for number in sorted(n for kind, n in numbered if kind == "batch_id" and n > merged_to):
        chosen += committed(f"batch_id={number}")
    return chosen


def _read_partials(spark: SparkSession, state: str, schema) -> DataFrame:
    paths = _committed_partials(spark, state)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ds").agg(F.sum("crashes").alias("crashes"))


def maintain_hourly_weather(spark: SparkSession, landing: str, state: str, checkpoint: str, year: str = "2019",
                            glob: str | None = None, max_files: int | None = None, wait: bool = True,
                            merge_every: int = MERGE_EVERY):
    """Stream weather reports into per-batch partial aggregates of station hours."""
    reports = _source(spark, landing, schemas.WEATHER_REPORTS, glob, max_files)
    def build(batch: DataFrame) -> DataFrame:
        return wo.hourly_partials(wo.clean_weather_reports(batch, year, keep_code=True))

    q = (reports.writeStream.foreachBatch(_partials_writer(spark, state, build, wo.merge_hourly_partials, merge_every))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q, wait)


def read_hourly_weather(spark: SparkSession, state: str) -> DataFrame:
    """The current hourly weather table: one attempt of every batch, partials merged."""
    return wo.finish_hourly(wo.merge_hourly_partials(_read_partials(spark, state, wo.HOURLY_PARTIALS_SCHEMA)))


def maintain_crash_counts(spark: SparkSession, landing: str, state: str, checkpoint: str, min_year: int = 2019,
                          before: str | None = "2020-04-01", glob: str | None = None,
                          max_files: int | None = None, wait: bool = True, merge_every: int = MERGE_EVERY):
    """Stream collision reports into per-batch counts per crash date."""
    rows = _source(spark, landing, schemas.INCIDENTS, glob, max_files)
    def build(batch: DataFrame) -> DataFrame:
        return inc.daily_crash_counts(batch, min_year, before)

    q = (rows.writeStream.foreachBatch(_partials_writer(spark, state, build, _sum_counts, merge_every))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q, wait)


def read_crash_counts(spark: SparkSession, state: str) -> DataFrame:
    """The current daily counts: one attempt of every batch, counts summed per date."""
    return _sum_counts(_read_partials(spark, state, "ds date, crashes bigint"))
