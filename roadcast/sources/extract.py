"""The joined speed extract: one headerless comma-separated text line per line pair.

Layout of a line (10,952 fields for the default periods): start_id, the first period's
values, end_id, start_id, segment_id, start_id, the second period's values, end_id,
start_id, segment_id.  A value is written as its export text when it reads as a number,
and empty otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions import speed as sp


def _cells(texts: str, speeds: str) -> Column:
    return F.array_join(
        F.zip_with(texts, speeds, lambda t, v: F.when(v.isNull(), F.lit("")).otherwise(t)), ","
    )


def extract_lines(pairs: DataFrame) -> DataFrame:
    """Format matched pairs (with ``texts_2019``/``texts_2020``) as extract lines."""
    s, e, i = F.col("start_id"), F.col("end_id"), F.col("segment_id")
    line = F.concat_ws(
        ",", s, _cells("texts_2019", "speeds_2019"), e, s, i, s, _cells("texts_2020", "speeds_2020"), e, s, i
    )
    return pairs.select(line.alias("value"))


def write_series_extract(pairs: DataFrame, path: str) -> None:
    """Write the extract folder; fails if ``path`` exists."""
    extract_lines(pairs).write.mode("errorifexists").text(path)


def read_series_extract(spark: SparkSession, path: str, n_first: int = 8760, n_second: int = 2184) -> DataFrame:
    """Read an extract folder back into ids and the two speed vectors.

    Field 0 is start_id, fields 1..n_first the first period, the second period's values
    start at field n_first + 4, and the last three fields are end_id, start_id,
    segment_id.  Empty fields are NULL.
    """
    f = F.split(F.col("value"), ",", -1)
    lines = spark.read.schema("value string").text(path).select(f.alias("_f"))
    return lines.select(
        F.element_at("_f", -1).alias("segment_id"),
        F.get("_f", 0).alias("start_id"),
        F.element_at("_f", -3).alias("end_id"),
        sp.speed_values(F.slice("_f", 2, n_first)).alias("speeds_2019"),
        sp.speed_values(F.slice("_f", n_first + 6, n_second)).alias("speeds_2020"),
    )


def extract_as_lines(extract: DataFrame) -> DataFrame:
    """Turn extract rows back into parsed export lines (``period, segment_id, speeds``)."""
    a = extract.select(F.lit("2019").alias("period"), "segment_id", "start_id", "end_id",
                       F.col("speeds_2019").alias("speeds"))
    b = extract.select(F.lit("2020Q1").alias("period"), "segment_id", "start_id", "end_id",
                       F.col("speeds_2020").alias("speeds"))
    return a.unionByName(b)
