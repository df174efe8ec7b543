import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.operators import evaluation as ev
from roadcast.operators import forecast as fc
from roadcast.operators import panel as pnl
from roadcast.operators.seasonal_fit import fourier

REGS = ["rain", "snow", "freezing", "visibility", "crashes"]
ORIGIN = dt.date(2017, 1, 1)
EPOCH = dt.date(1970, 1, 1)


def planted(seasonality_mode, regressor_mode, seed=0, years=3):
    """A made-up series from the model form: a slope change, weekly and yearly waves,
    a negative snow effect and small noise."""
    rng = np.random.default_rng(seed)
    n = 365 * years
    days = np.array([(ORIGIN - EPOCH).days + i for i in range(n)], float)
    t = np.arange(n) / (n - 1)
    g = 50 + 6 * t - 10 * np.maximum(t - 0.6, 0)
    season = fourier(days, 7.0, 3) @ np.array([0.04, -0.03, 0.02, 0, 0, 0.01]) + \
        fourier(days, 365.25, 10) @ np.r_[[0.05, 0.02], np.zeros(18)]
    snow = (rng.random(n) < 0.15) * rng.integers(1, 4, n)
    effect = -0.04 * snow
    y = g.copy()
    y = y * (1 + (season if seasonality_mode == "multiplicative" else 0) + (effect if regressor_mode == "multiplicative" else 0))
    y = y + (50 * season if seasonality_mode == "additive" else 0) + (50 * effect if regressor_mode == "additive" else 0)
    y = y + rng.normal(0, 0.2, n)
    return days, y, snow


def panel_rows(series_id, days, y, snow, split_at):
    rows = []
    for d, v, s in zip(days, y, snow):
        ds = EPOCH + dt.timedelta(days=int(d))
        rows.append((series_id, ds, "train" if ds < split_at else "test", float(v), 0, int(s), 0, 10.0, 5))
    return rows


SCHEMA = "segment_id string, ds date, split string, y double, rain int, snow int, freezing int, visibility double, crashes bigint"


@pytest.fixture(scope="module")
def planted_panel(spark):
    split_at = ORIGIN + dt.timedelta(days=365 * 3 - 91)
    rows = []
    for i, (sm, rm) in enumerate([(a, b) for a in ("additive", "multiplicative") for b in ("additive", "multiplicative")]):
        days, y, snow = planted(sm, rm, seed=i)
        rows += panel_rows(f"{sm}_{rm}", days, y, snow, split_at)
    # Degenerate series: constant, all missing, a single point.
    for d in range(60):
        ds = ORIGIN + dt.timedelta(days=d)
        rows.append(("constant", ds, "train", 42.0, 0, 0, 0, 10.0, 5))
        rows.append(("empty", ds, "train", None, 0, 0, 0, 10.0, 5))
    rows.append(("single", ORIGIN, "train", 3.0, 0, 0, 0, 10.0, 5))
    return spark.createDataFrame(rows, SCHEMA), split_at


def test_planted_series_recovered(spark, planted_panel):
    panel, split_at = planted_panel
    out = {}
    for sm in ("additive", "multiplicative"):
        for rm in ("additive", "multiplicative"):
            sid = f"{sm}_{rm}"
            feats = panel.filter(F.col("segment_id") == sid)
            models, frame = ev.backtest(feats, [("linear", sm, rm)], str(split_at), 91)
            pred = fc.predict(models, frame, ["segment_id", "fit_key"], REGS).filter("split = 'train'")
            err = pred.groupBy("variant").agg(F.sqrt(F.avg(F.pow(F.col("yhat") - F.col("y"), 2))).alias("e"))
            out[sid] = {r.variant: r.e for r in err.collect()}
    for sid, e in out.items():
        assert e["regressors"] < 0.35, (sid, e)
        assert e["regressors"] < e["baseline"], (sid, e)


def test_degenerate_series_do_not_fail(spark, planted_panel):
    panel, split_at = planted_panel
    feats = panel.filter(F.col("segment_id").isin("constant", "empty", "single"))
    models, frame = ev.backtest(feats, [("linear", "multiplicative", "multiplicative")], str(split_at), 91)
    fitted = {(r.segment_id, r.variant): (r.n_train, r.y_scale, r.beta) for r in models.collect()}
    assert fitted[("constant", "baseline")][:2] == (60, 42.0)
    assert fitted[("single", "baseline")] == (1, None, None)
    assert ("empty", "baseline") not in fitted
    pred = fc.predict(models, frame, ["segment_id", "fit_key"], REGS)
    const = [r.yhat for r in pred.filter("segment_id = 'constant'").collect()]
    assert all(v is not None and abs(v - 42.0) < 1e-6 for v in const)
    assert pred.filter("segment_id = 'single'").filter(F.col("yhat").isNotNull()).count() == 0
    assert pred.filter("segment_id = 'empty'").count() == 0


def test_components_and_intervals(spark, planted_panel):
    panel, split_at = planted_panel
    feats = panel.filter(F.col("segment_id") == "multiplicative_multiplicative")
    models, frame = ev.backtest(feats, [("linear", "multiplicative", "multiplicative")], str(split_at), 91,
                                variants=("regressors",))
    comp = fc.forecast_components(models, frame, ["segment_id", "fit_key"], REGS).collect()
    for r in comp:
        total = r.trend * (1 + r.weekly + r.yearly + sum(r[c] for c in REGS))
        assert math.isclose(total, r.yhat, rel_tol=1e-9)
        assert r.rain == 0.0 and r.freezing == 0.0 and r.crashes == 0.0 and r.visibility == 0.0
    by_day = {r.ds: r for r in comp}
    for r in comp:
        later = by_day.get(r.ds + dt.timedelta(days=7))
        if later is not None:
            assert math.isclose(r.weekly, later.weekly, abs_tol=1e-12)
    iv = fc.forecast_intervals(models, frame, ["segment_id", "fit_key"], REGS).collect()
    train_half = {round((r.yhat_upper - r.yhat_lower) / 2, 9) for r in iv if r.split == "train"}
    assert len(train_half) == 1
    test_half = [(r.yhat_upper - r.yhat_lower) / 2 for r in iv if r.split == "test"]
    assert min(test_half) >= min(train_half) - 1e-9
    inside = [r.yhat_lower <= r.y <= r.yhat_upper for r in iv if r.split == "train"]
    assert 0.9 <= sum(inside) / len(inside) <= 0.99


def test_stored_models_predict_the_same(spark, planted_panel, scratch):
    panel, split_at = planted_panel
    feats = panel.filter(F.col("segment_id") == "additive_additive")
    models, frame = ev.backtest(feats, [("linear", "additive", "additive")], str(split_at), 91)
    direct = fc.predict(models, frame, ["segment_id", "fit_key"], REGS)
    models.write.parquet(scratch + "/m")
    stored = fc.predict(spark.read.parquet(scratch + "/m"), frame, ["segment_id", "fit_key"], REGS)
    a = {(r.variant, r.ds): r.yhat for r in direct.collect()}
    b = {(r.variant, r.ds): r.yhat for r in stored.collect()}
    assert a == b


def test_grid_shares_baseline(spark, planted_panel):
    panel, split_at = planted_panel
    feats = panel.filter(F.col("segment_id") == "additive_multiplicative")
    configs = [("linear", "additive", "additive"), ("linear", "additive", "multiplicative")]
    models, frame = ev.backtest(feats, configs, str(split_at), 91)
    assert models.filter("variant = 'baseline'").count() == 1
    assert models.filter("variant = 'regressors'").count() == 2
    pred = fc.predict(models, frame, ["segment_id", "fit_key"], REGS)
    base = pred.filter("variant = 'baseline'").groupBy("ds").agg(F.countDistinct("yhat").alias("k"))
    assert base.filter("k > 1").count() == 0


def test_forecasts_are_spread_over_tasks(spark, planted_panel):
    panel, split_at = planted_panel
    models, frame = ev.backtest(panel, [("linear", "additive", "additive")], str(split_at), 91)
    pred = fc.predict(models, frame, ["segment_id", "fit_key"], REGS)
    assert pred.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_day_is_moved_once_however_many_models_forecast_it(spark, planted_panel):
    panel, split_at = planted_panel
    configs = [("linear", s, r) for s in fc.MODES for r in fc.MODES]
    models, frame = ev.backtest(panel.filter("segment_id = 'additive_additive'"), configs, str(split_at), 91)
    assert frame.count() == frame.select("segment_id", "ds").distinct().count() == 3 * 365
    pred = fc.predict(models, frame, ["segment_id", "fit_key"], REGS)
    assert pred.filter("yhat IS NOT NULL").count() == 6 * 3 * 365


def test_a_left_out_regressor_gets_no_coefficient(spark, planted_panel):
    panel, split_at = planted_panel
    left_out = {"none": (), "snow": ("snow",)}
    models, _ = ev.backtest(panel.filter("segment_id = 'additive_additive'"), [("linear", "additive", "additive")], str(split_at), 91,
                            variants=("regressors",), left_out=left_out)
    snow = {r.fit_key: r.beta[-4] for r in models.collect()}
    assert snow["snow"] == 0 and snow["none"] < 0


def test_more_rows_are_fitted_in_more_tasks(spark, planted_panel, monkeypatch):
    monkeypatch.setattr(fc, "ROWS_PER_TASK", 50)
    panel, split_at = planted_panel
    models, frame = ev.backtest(panel, [("linear", "additive", "additive")], str(split_at), 91, variants=("baseline",))
    assert fc.predict(models, frame, ["segment_id", "fit_key"], REGS).rdd.getNumPartitions() == -(-frame.count() // 50)


def test_series_are_screened_where_their_rows_are(spark, planted_panel):
    panel, split_at = planted_panel
    late = panel.filter("segment_id = 'constant'").selectExpr("'late' AS segment_id", "ds", "'test' AS split", *panel.columns[3:])
    dealt = panel.unionByName(late).repartition(7, "segment_id")
    kept = pnl.kept_series(dealt)
    assert {r[0] for r in kept.select("segment_id").distinct().collect()} == {
        r[0] for r in panel.select("segment_id").distinct().collect()} - {"constant", "single"}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_rows_to_forecast_need_no_join(spark, planted_panel):
    panel, split_at = planted_panel
    models, frame = ev.backtest(panel, [("linear", "additive", "additive")], str(split_at), 91)
    assert "Join" not in frame._jdf.queryExecution().executedPlan().toString()
    assert fc.predict(models, frame, ["segment_id", "fit_key"], REGS).filter("segment_id = 'empty'").count() == 0
