import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from roadcast.operators import panel as pnl
from roadcast.operators import scoring
from roadcast.operators import weekday_trend as wt


def test_cv_and_screen(spark):
    panel = spark.createDataFrame(
        [("a", "train", 10.0), ("a", "train", 30.0), ("b", "train", 99.2), ("b", "train", 100.8),
         ("c", "train", 0.0), ("c", "train", 0.0), ("d", "train", None), ("d", "test", 5.0)],
        "segment_id string, split string, y double")
    cv = {r.segment_id: (r.n_train, r.cv) for r in pnl.series_cv(panel).collect()}
    assert cv["a"] == (2, 0.5) and abs(cv["b"][1] - 0.008) < 1e-12
    assert cv["c"] == (2, None) and cv["d"] == (0, None)
    kept = {r.segment_id: r.kept for r in pnl.flat_series_screen(pnl.series_cv(panel)).collect()}
    assert kept == {"a": True, "b": False, "c": True, "d": True}


def errors_df(spark, residuals):
    start = dt.date(2020, 3, 29)
    return spark.createDataFrame(
        [("s", start + dt.timedelta(days=i), 10.0, None if r is None else 10.0 + r) for i, r in enumerate(residuals)],
        "segment_id string, ds date, y double, yhat double")


def test_errors_trim_last_day(spark):
    r = scoring.forecast_errors(errors_df(spark, [3.0, -4.0, 100.0]), "segment_id", "2020-01-01", "2020-03-31").first()
    assert r.root_sse == 5.0 and abs(r.rmse - 3.5355339) < 1e-6 and r.n == 2


def test_errors_missing_rules(spark):
    df = errors_df(spark, [3.0, None, -4.0]).withColumn("ds", F.date_sub("ds", 2))
    skip = scoring.forecast_errors(df, "segment_id", "2020-01-01", "2020-03-31").first()
    prop = scoring.forecast_errors(df, "segment_id", "2020-01-01", "2020-03-31", "propagate").first()
    assert (skip.root_sse, skip.n) == (5.0, 2)
    assert (prop.root_sse, prop.rmse, prop.n) == (None, None, 2)


def test_histogram(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "root_sse double")
    h = {r.bin: r.n for r in scoring.error_histogram(df).collect()}
    assert len(h) == 20 and sum(h.values()) == 3
    assert h[1] == h[11] == h[20] == 1
    same = scoring.error_histogram(spark.createDataFrame([(2.0,), (2.0,)], "root_sse double")).collect()
    assert min(r.bin_lo for r in same) == 1.5 and max(r.bin_hi for r in same) == 2.5
    assert scoring.error_histogram(spark.createDataFrame([(None,)], "root_sse double")).count() == 0


def test_quantiles_rank_bound(spark):
    vals = [float(v) for v in np.random.default_rng(3).gamma(2.0, 10.0, 2000)]
    df = spark.createDataFrame([(v,) for v in vals], "root_sse double")
    srt = sorted(vals)
    n = len(vals)
    for r in scoring.error_quantiles(df).collect():
        ranks = [i + 1 for i, v in enumerate(srt) if v == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_pair_errors(spark):
    df = spark.createDataFrame([("a", "baseline", 1.0), ("a", "regressors", 2.0), ("b", "baseline", None)],
                               "segment_id string, variant string, root_sse double")
    got = {r.segment_id: (r.baseline_error, r.regressor_error) for r in scoring.pair_errors(df).collect()}
    assert got == {"a": (1.0, 2.0), "b": (None, None)}


def test_weekday_trend_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    origin = dt.date(2019, 1, 1)
    rows = []
    for s in ("a", "b"):
        for i in range(456):
            y = 30 + 0.01 * i + (i % 7) + rng.normal(0, 1) if rng.random() > 0.2 else None
            rows.append((s, origin + dt.timedelta(days=i), "train" if i < 365 else "test", y))
    panel = spark.createDataFrame(rows, "segment_id string, ds date, split string, y double")
    got = {(r.segment_id, r.ds): r.yhat for r in wt.weekday_trend_forecast(panel).collect()}
    for s in ("a", "b"):
        train = [(i, y) for (k, d, sp, y) in rows for i in [(d - origin).days] if k == s and sp == "train" and y is not None]
        t = np.array([i for i, _ in train], float)
        yv = np.array([y for _, y in train])
        wd = np.array([(origin + dt.timedelta(days=int(i))).weekday() for i in t])
        x = np.column_stack([t] + [(wd == w).astype(float) for w in range(7)])
        beta = np.linalg.lstsq(x, yv, rcond=None)[0]
        for i in (0, 100, 400, 455):
            d = origin + dt.timedelta(days=i)
            want = beta[0] * i + beta[1 + d.weekday()]
            assert abs(got[(s, d)] - want) < 1e-6


def test_densify_days(spark):
    daily = spark.createDataFrame([("a", dt.date(2019, 1, 2), 5.0), ("b", dt.date(2019, 1, 1), None)],
                                  "segment_id string, ds date, y double")
    out = sorted((r.segment_id, str(r.ds), r.y) for r in pnl.densify_days(daily, "2019-01-01", "2019-01-03").collect())
    assert out == [("a", "2019-01-01", None), ("a", "2019-01-02", 5.0), ("a", "2019-01-03", None),
                   ("b", "2019-01-01", None), ("b", "2019-01-02", None), ("b", "2019-01-03", None)]


def test_register_views(spark, small_dir):
    from roadcast.sources import tables
    tables.register_views(spark, small_dir, ["model_grid"])
    assert spark.sql("SELECT count(*) AS n FROM model_grid").first().n == 4
