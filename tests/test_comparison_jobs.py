import math

import pytest
from pyspark.sql import functions as F

from roadcast.plans import comparison_jobs as cj
from roadcast.plans import feature_jobs, model_jobs, speed_jobs

SCORES = "segment_id string, config string, variant string, root_sse double, rmse double, n long"
TERMS = [(7, i) for i in range(1, 4)] + [(365.25, i) for i in range(1, 11)]


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return model_jobs.model_comparison(spark, small_dir).cache()


def test_forecasts_follow_from_the_stored_columns(spark, small_dir, scratch):
    path = scratch + "/models"
    stored = model_jobs.stored_models(spark, small_dir, path=path)
    kept = speed_jobs.flat_series_screen(spark, small_dir).filter("kept")
    assert stored.count() == 2 * kept.count() == stored.select("segment_id", "variant").distinct().count()
    with pytest.raises(Exception, match="already exists"):
        model_jobs.stored_models(spark, small_dir, path=path)
    models = {(r.segment_id, r.variant): r for r in stored.collect()}
    features = {(r.segment_id, r.ds): r for r in feature_jobs.daily_feature_panel(spark, small_dir).collect()}
    forecasts = model_jobs.predict_from_models(spark, small_dir, path).filter("ds >= '2019-12-20'").collect()
    assert {r.variant for r in forecasts if r.yhat is not None} == {"baseline", "regressors"}
    for r in forecasts:
        m = models[r.segment_id, r.variant]
        if m.n_train < 2:
            assert r.yhat is None and m.t0 is None and m.beta is None
            continue
        u, t = r.ds.toordinal() - 719163, (r.ds - m.t0).days / m.t_span
        trend = m.m + m.k * t + sum(d * max(t - c, 0) for d, c in zip(m.delta, m.changepoints, strict=True))
        terms = [f(2 * math.pi * i * u / period) for period, i in TERMS for f in (math.sin, math.cos)]
        if r.variant == "regressors":
            values = [features[r.segment_id, r.ds][c] for c in ("rain", "snow", "freezing", "visibility", "crashes")]
            terms += [(x - a) / b for x, a, b in zip(values, m.reg_mean, m.reg_scale, strict=True)]
        else:
            assert m.reg_mean is None and m.reg_scale is None
        assert math.isclose(r.yhat, m.y_scale * trend * (1 + sum(b * x for b, x in zip(m.beta, terms, strict=True))), rel_tol=1e-9)


def test_best_candidate_with_ties_and_without_errors(spark):
    rows = [("a", "x", "regressors", 9.0, 1.0, 5), ("a", "x", "baseline", 1.0, 2.0, 9), ("a", "b", "regressors", 9.0, 1.0, 5),
            ("b", "x", "regressors", 1.0, 3.0, 7), ("b", "x", "baseline", 1.0, 3.0, 8), ("b", "B", "regressors", 1.0, None, 0),
            ("c", "x", "baseline", None, None, 0), ("c", "x", "regressors", None, None, 0)]
    best = cj.choose_best(spark.createDataFrame(rows, SCORES))
    assert sorted(map(tuple, best.collect())) == [("a", "b", "regressors", 1.0, 5), ("b", "x", "baseline", 3.0, 8), ("c", None, None, None, 0)]


def test_best_model_is_never_worse_than_the_default(spark, small_dir, scores):
    best = {r.segment_id: r for r in cj.best_model_by_segment(spark, small_dir).collect()}
    assert best.keys() == {r.segment_id for r in scores.select("segment_id").collect()}
    assert all(best[r.segment_id].rmse <= r.rmse + 1e-9 for r in scores.collect() if r.rmse is not None)


def test_networks_may_overlap_or_have_no_series(spark):
    listed = spark.createDataFrame([("one", "a"), ("one", "b"), ("two", "a"), ("none ", "z")], "list_name string, segment_id string")
    scores = spark.createDataFrame([("a", "x", "baseline", 2.0, 1.0, 5), ("a", "x", "regressors", None, None, 0), ("b", "x", "baseline", 4.0, 1.0, 5)], SCORES)
    rows = {(r.list_name, r.variant): (r.n_listed, r.n_series, r.mean_error) for r in cj.errors_by_network(listed, scores).collect()}
    assert rows == {("one", "baseline"): (2, 2, 3.0), ("one", "regressors"): (2, 0, None), ("two", "baseline"): (1, 1, 2.0),
                    ("two", "regressors"): (1, 0, None), ("none ", "baseline"): (1, 0, None), ("none ", "regressors"): (1, 0, None)}


def test_network_errors_are_those_of_the_whole_comparison(spark, small_dir, scores):
    listed = speed_jobs.segment_list_entries(spark, small_dir).select("list_name", "segment_id").distinct()
    want = {(r.list_name, r.variant): r for r in cj.errors_by_network(listed, scores).collect()}
    got = {(r.list_name, r.variant): r for r in cj.network_model_errors(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all((got[k].n_listed, got[k].n_series) == (w.n_listed, w.n_series) and math.isclose(got[k].mean_error or 0, w.mean_error or 0, rel_tol=1e-6) for k, w in want.items())


def test_weeks_add_up_to_the_comparison(spark, small_dir, scores):
    weeks = cj.forecast_error_by_week(spark, small_dir).collect()
    assert len(weeks) == 26
    for variant in ("baseline", "regressors"):
        rows, whole = [w for w in weeks if w.variant == variant], [s for s in scores.collect() if s.variant == variant]
        assert sum(w.n for w in rows) == sum(s.n for s in whole) > 0
        assert math.isclose(sum(w.n * w.rmse**2 for w in rows if w.n), sum((s.root_sse or 0) ** 2 for s in whole), rel_tol=1e-6)
        assert all((w.interval_share is None) == (variant == "baseline") for w in rows if w.n)


def test_leaving_nothing_out_is_the_comparison(spark, small_dir, scores):
    rows = {r.left_out: r for r in cj.regressor_value(spark, small_dir).collect()}
    errors = [s.root_sse for s in scores.collect() if s.variant == "regressors" and s.root_sse is not None]
    assert len(rows) == 7 and {r.n_series for r in rows.values()} == {len(errors)}
    assert math.isclose(rows["none"].mean_error, sum(errors) / len(errors), rel_tol=1e-6) and rows["none"].error_change == 0


def test_observed_weather_scores_the_same_days(spark, small_dir):
    rows = cj.observed_weather_backtest(spark, small_dir).collect()
    assert len(rows) == speed_jobs.flat_series_screen(spark, small_dir).filter("kept").count()
    assert any(r.n for r in rows) and all((r.n == 0) == (r.rmse_replayed is None) == (r.rmse_observed is None) for r in rows)


def test_weekly_refits_begin_like_the_backtest_and_never_look_ahead(spark, small_dir):
    weekly = cj.weekly_refit_forecasts(spark, small_dir)
    got = {(r.segment_id, r.ds): r for r in weekly.collect()}
    assert len(got) == 91 * speed_jobs.flat_series_screen(spark, small_dir).filter("kept").count()
    assert all((d - r.fitted_to).days in range(1, 8) and (r.yhat is None) == (r.n_fitted < 2) for (_, d), r in got.items())
    first = model_jobs.segment_forecasts(spark, small_dir).filter("variant = 'baseline' AND ds BETWEEN '2020-01-01' AND '2020-01-07'").collect()
    assert first and all(math.isclose(got[r.segment_id, r.ds].yhat, r.yhat, rel_tol=1e-6) for r in first if r.yhat is not None)
    seen = {(r.segment_id, r.ds) for r in speed_jobs.daily_speed_panel(spark, small_dir).filter(F.col("y").isNotNull()).collect()}
    assert all(r.n_fitted == sum(s == segment and d <= r.fitted_to for s, d in seen) for (segment, day), r in got.items() if day.weekday() == 0)


def test_actual_days_are_all_there(spark, small_dir):
    rows = model_jobs.actual_vs_forecast(spark, small_dir)
    days = rows.groupBy("segment_id").agg(F.count("*").alias("n"), F.count("split").alias("split"), F.min("ds").cast("string").alias("a"), F.max("ds").cast("string").alias("b")).collect()
    assert days and {tuple(r)[1:] for r in days} == {(456, 456, "2019-01-01", "2020-03-31")}
    assert rows.filter("y IS NULL AND split = 'train' AND yhat IS NOT NULL").count() == 0 < rows.filter("yhat IS NOT NULL").count()
