"""Streaming jobs over a folder of raw tables: each table file is read as a landing
stream, drained, and the maintained table returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.session import fresh_dir
from roadcast.streaming import ingest


def _landing(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and a file filter where the table is one file in it."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(table).isDirectory():
        return table.toString(), None
    return tables_dir, table.getName()


def speed_export_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the speed exports into the hourly table; return the table."""
    base = fresh_dir(spark, "speed-stream")
    landing, glob = _landing(spark, tables_dir, "speed_exports")
    ingest.load_speed_exports(spark, landing, f"{base}/hourly", f"{base}/quarantine", f"{base}/checkpoint", glob=glob)
    return ingest.read_hourly_speeds(spark, f"{base}/hourly")


def weather_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream weather reports into the hourly station table; return the table."""
    base = fresh_dir(spark, "weather-stream")
    landing, glob = _landing(spark, tables_dir, "weather_reports")
    ingest.maintain_hourly_weather(spark, landing, f"{base}/state", f"{base}/checkpoint", glob=glob)
    return ingest.read_hourly_weather(spark, f"{base}/state")


def crash_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream collision reports into daily counts; return the counts."""
    base = fresh_dir(spark, "crash-stream")
    landing, glob = _landing(spark, tables_dir, "incidents")
    ingest.maintain_crash_counts(spark, landing, f"{base}/state", f"{base}/checkpoint", glob=glob)
    return ingest.read_crash_counts(spark, f"{base}/state")
