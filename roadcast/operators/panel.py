"""Operators on the daily panel: flatness screen and the forecast frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_cv(panel: DataFrame, key: str = "segment_id") -> DataFrame:
    """``key, n_train, cv`` over 'train' rows with y; population standard deviation over
    the mean, NULL with no rows or a zero mean."""
    train = panel.filter(F.col("split") == "train")
    return train.groupBy(key).agg(
        F.count("y").alias("n_train"),
        _variation(F.stddev_pop("y"), F.avg("y")).alias("cv"),
    )


def _variation(deviation, mean):
    return F.try_divide(deviation, F.when(mean != 0, mean))


def _passes(cv, min_cv: float):
    return ~F.coalesce(cv < min_cv, F.lit(False))


def flat_series_screen(cv: DataFrame, min_cv: float = 0.01, key: str = "segment_id") -> DataFrame:
    """``kept`` is false only for a cv below ``min_cv``; an undefined cv is kept."""
    return cv.select(key, "cv", _passes(F.col("cv"), min_cv).alias("kept"))


def kept_series(panel: DataFrame, min_cv: float = 0.01, key: str = "segment_id") -> DataFrame:
    """Panel rows of the series that pass the flatness screen, as ``flat_series_screen`` tells them.

    A series is screened where its rows are, so a panel that is already dealt by series isn't
    moved or sorted again.  Screen before storing a panel: readers then need no join.
    """
    series, train = Window.partitionBy(key), F.col("split") == "train"
    y = F.when(train, F.col("y"))
    screened = panel.select(
        "*", F.count_if(train).over(series).alias("_n"),
        _variation(F.stddev_pop(y).over(series), F.avg(y).over(series)).alias("_cv"),
    )
    return screened.filter(F.col(key).isNotNull() & (F.col("_n") > 0) & _passes(F.col("_cv"), min_cv)).drop("_n", "_cv")


def forecast_frame(panel: DataFrame, split_date: str = "2020-01-01", horizon_days: int = 91,
                   key: str = "segment_id") -> DataFrame:
    """Training days with y plus ``horizon_days`` days from ``split_date`` per series.

    Series without any training value get no rows.  Holdout days are generated from the
    split date, not from the last observed day.
    """
    split = F.lit(split_date).cast("date")
    train = panel.filter((F.col("ds") < split) & F.col("y").isNotNull()).select(key, "ds")
    keys = train.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    days = F.sequence(split, F.date_add(split, horizon_days - 1))
    test = keys.select(key, F.explode(days).alias("ds"), F.lit("test").alias("split"))
    return train.withColumn("split", F.lit("train")).unionByName(test)


def densify_days(daily: DataFrame, start: str, end_inclusive: str, key: str = "segment_id") -> DataFrame:
    """One row per key and day from ``start`` to ``end_inclusive``; days without data get
    NULL values.  The day list is generated per key (bounded by the range), then joined."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end_inclusive).cast("date"))
    keys = daily.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).select(key)
    spine = keys.select(key, F.explode(days).alias("ds"))
    return spine.join(daily, [key, "ds"], "left")
