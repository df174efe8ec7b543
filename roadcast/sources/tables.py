"""Readers for the raw tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.sources import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of a tables folder with its declared schema."""
    path, schema = f"{tables_dir.rstrip('/')}/{name}.parquet", schemas.RAW_TABLES[name]
    missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def speed_exports(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw export lines, as the scan splits them.

    Lines are tens of kilobytes of text and costly to parse: for a table that arrives as one small
    file, ``partitions`` deals them to that many tasks first, at the cost of a shuffle.
    """
    lines = read_table(spark, tables_dir, "speed_exports")
    return lines.repartition(partitions) if partitions else lines


def segment_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_lists")


def weather_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_reports")


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def model_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_grid")


def register_views(spark: SparkSession, tables_dir: str, names=None) -> list:
    """Expose raw tables to SQL as temporary views under their own names.

    ``spark.sql("SELECT ... FROM speed_exports ...")`` then reads the Parquet files with
    the declared schemas; filters and projections still reach the scan.
    """
    names = list(names or schemas.RAW_TABLES)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names
