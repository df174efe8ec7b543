"""A closed-form forecast: one level per weekday plus a common linear trend.

Per series, ``y = a_w + b t`` is fitted by least squares on the training days, where
``w`` is the weekday and ``t`` the day number.  The solution is explicit:
``b = sum (t - tbar_w)(y - ybar_w) / sum (t - tbar_w)^2`` and
``yhat = ybar_w + b (t - tbar_w)``.  It needs only two window passes over a panel
partitioned by series, so it runs entirely in the JVM with one shuffle.  It is the
yardstick for the full seasonal model and a cheap baseline for huge panels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekday_trend_forecast(panel: DataFrame, origin: str = "2019-01-01", key: str = "segment_id") -> DataFrame:
    """``key, ds, split, y, yhat`` for every panel row; fitted on 'train' rows with y."""
    t = F.datediff(F.col("ds"), F.lit(origin).cast("date")).cast("double")
    train = (F.col("split") == "train") & F.col("y").isNotNull()
    by_day = Window.partitionBy(key, "_w")
    by_series = Window.partitionBy(key)
    df = panel.select(
        key, "ds", "split", "y", t.alias("_t"), F.dayofweek("ds").alias("_w"), train.alias("_train")
    )
    df = df.select(
        "*",
        F.avg(F.when(F.col("_train"), F.col("_t"))).over(by_day).alias("_tbar"),
        F.avg(F.when(F.col("_train"), F.col("y"))).over(by_day).alias("_ybar"),
    )
    dt = F.col("_t") - F.col("_tbar")
    num = F.sum(F.when(F.col("_train"), dt * (F.col("y") - F.col("_ybar")))).over(by_series)
    den = F.sum(F.when(F.col("_train"), dt * dt)).over(by_series)
    b = F.coalesce(F.try_divide(num, F.when(den != 0, den)), F.lit(0.0))
    return df.select(key, "ds", "split", "y", (F.col("_ybar") + b * dt).alias("yhat"))
