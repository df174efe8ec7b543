"""The daily collision counts file: a header 'ds,ds,crashes', then one line per date.

The date is written twice, as the downstream readers of this file expect.  The table
has one row per date of a bounded window, so it is written as one ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_daily_counts(counts: DataFrame, path: str) -> None:
    """Write the headed counts file in date order; fails if ``path`` exists."""
    spark = counts.sparkSession
    header = spark.createDataFrame([(0, "ds,ds,crashes")], "_k int, value string").withColumn(
        "ds", F.lit(None).cast("date")
    )
    day = F.date_format("ds", "yyyy-MM-dd")
    body = counts.select(
        F.lit(1).alias("_k"), F.concat_ws(",", day, day, F.col("crashes").cast("string")).alias("value"), "ds"
    )
    lines = header.unionByName(body).repartition(1).sortWithinPartitions("_k", "ds")
    lines.select("value").write.mode("errorifexists").text(path)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts file: the first date column is ``ds``, the repeat is dropped."""
    raw = spark.read.schema("ds date, ds_copy date, crashes bigint").option("header", True).csv(path)
    return raw.select("ds", "crashes")
