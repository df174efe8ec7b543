import os
import shutil

import pytest
from pyspark.sql import functions as F

from roadcast.plans import model_jobs, speed_jobs


def test_scoring_resumes_without_scoring_twice(spark, small_dir, scratch):
    full = scratch + "/full"
    done = model_jobs.segment_forecast_scores(spark, small_dir, as_of="2020-04-01", path=full, n_chunks=3)
    want = sorted(tuple(r) for r in done.collect())
    assert len(want) == done.select("segment_id").distinct().count()
    # A run that stopped while writing its second chunk: one committed folder, one without its marker.
    partial = scratch + "/partial"
    os.makedirs(partial + "/scores")
    first, second = sorted(os.listdir(full + "/scores"))[:2]
    shutil.copytree(f"{full}/scores/{first}", f"{partial}/scores/{first}")
    shutil.copytree(f"{full}/scores/{second}", f"{partial}/scores/{second}", ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    # Rerun on a later day and in another number of chunks.
    resumed = model_jobs.segment_forecast_scores(spark, small_dir, as_of="2020-04-09", path=partial, n_chunks=2)
    got = sorted(tuple(r) for r in resumed.collect())
    assert [(r[0], r[3], r[4]) for r in got] == [(r[0], r[3], r[4]) for r in want]
    assert all(a[1] == b[1] or abs(a[1] - b[1]) < 1e-6 for a, b in zip(got, want))
    folders = set(os.listdir(partial + "/scores"))
    again = model_jobs.segment_forecast_scores(spark, small_dir, path=partial, n_chunks=5)
    assert again.count() == len(want) and set(os.listdir(partial + "/scores")) == folders


def test_baseline_needs_only_speeds_and_forecasts_without_fitting(spark, small_dir, scratch, monkeypatch):
    only = scratch + "/only"
    os.makedirs(only)
    os.symlink(small_dir + "/speed_exports.parquet", only + "/speed_exports.parquet")
    path = scratch + "/models"
    model_jobs.baseline_fit(spark, only).write.parquet(path)
    want = model_jobs.segment_forecasts(spark, small_dir).filter("variant = 'baseline' AND ds >= '2020-01-01'")
    monkeypatch.setattr(model_jobs.fc, "fit_models", None)  # any fit would fail now
    outlook = model_jobs.stored_model_outlook(spark, only, path, "2020-01-01", "2020-06-30")
    assert outlook.count() == 182 * spark.read.parquet(path).count()
    both = want.join(outlook.withColumnRenamed("yhat", "stored"), ["segment_id", "ds"])
    assert both.count() == want.count() > 0
    assert both.filter(F.abs(F.col("yhat") - F.col("stored")) > 1e-6).count() == 0


def test_unknown_setting_is_named(spark):
    grid = spark.createDataFrame([("linear", "additive", "additive"), ("cubic", "additive", "additive")],
                                 "growth string, seasonality_mode string, regressor_mode string")
    with pytest.raises(ValueError, match="growth 'cubic'"):
        model_jobs.ev.read_configs(grid)


def test_grid_losses_share_the_baseline(spark, small_dir):
    losses = model_jobs.config_grid_losses(spark, small_dir)
    rows = {(r.config, r.variant): (r.mean_error, r.n_series) for r in losses.collect()}
    assert len(rows) == 8
    a = rows[("linear_additive_additive", "baseline")]
    b = rows[("linear_additive_multiplicative", "baseline")]
    assert a == b
    assert losses.filter(F.col("mean_error").isNull()).count() == 0


def test_comparison_has_every_kept_series(spark, odd_dir):
    mc = model_jobs.model_comparison(spark, odd_dir)
    kept = speed_jobs.flat_series_screen(spark, odd_dir).filter("kept")
    assert mc.count() == 2 * kept.count()
    assert mc.select("segment_id", "variant").distinct().count() == mc.count()
    assert mc.filter((F.col("n") == 0) & F.col("root_sse").isNotNull()).count() == 0
    assert model_jobs.paired_errors(spark, odd_dir).count() == kept.count()
