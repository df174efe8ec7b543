"""Model jobs: fit, forecast, score and compare the seasonal model over the panel.

The feature panel (daily speeds with split and regressors) is built once per job and
written as a table below the session's checkpoint folder, so the screen, the fit, the
forecast frame and the scoring all read the same files instead of recomputing them from
raw lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import evaluation as ev
from roadcast.operators import forecast as fc
from roadcast.operators import panel as pnl
from roadcast.operators import scoring
from roadcast.operators.covariates import REGRESSORS
from roadcast.plans import feature_jobs, speed_jobs
from roadcast.session import fresh_dir, materialize
from roadcast.sources import tables

SPLIT_DATE = "2020-01-01"
SCORE_UNTIL = "2020-03-31"  # the holdout quarter without its last day
HORIZON_DAYS = 91
MIN_CV = 0.01
DEFAULT_CONFIG = ("linear", "multiplicative", "multiplicative")
KEYS = ["segment_id", "fit_key"]


def features(spark: SparkSession, tables_dir: str, screened: bool = True, only: DataFrame | None = None) -> DataFrame:
    """The feature panel, optionally restricted to series that pass the flatness screen and
    to the segment ids of ``only``, materialised in the checkpoint folder."""
    feats = feature_jobs.feature_panel_table(spark, tables_dir, only=only)
    return materialize(pnl.kept_series(feats, MIN_CV) if screened else feats, "features")


def _backtest(spark, tables_dir, configs, variants=fc.VARIANTS):
    feats = features(spark, tables_dir)
    models, frame = ev.backtest(feats, configs, SPLIT_DATE, HORIZON_DAYS, REGRESSORS, variants)
    return feats, models, frame


def _config(growth, seasonality_mode, regressor_mode):
    return [(growth, seasonality_mode, regressor_mode)]


def _model_rows(series: DataFrame, models: DataFrame, config, variants) -> DataFrame:
    """A row in the stored format for every series and variant, also where there was nothing to fit on."""
    settings = [F.lit(value).alias(name) for name, value in zip(fc.SETTING_FIELDS, config)]
    every = series.select("segment_id").distinct().select("segment_id", F.explode(F.array(*map(F.lit, variants))).alias("variant"), *settings)
    fields = [name for name, _ in fc.MODEL_FIELDS]
    rows = every.join(models.select("segment_id", "variant", *fields), ["segment_id", "variant"], "left")
    return rows.withColumn("n_train", F.coalesce("n_train", F.lit(0).cast("long")))


def baseline_fit(spark: SparkSession, tables_dir: str, growth: str = "linear", seasonality_mode: str = "multiplicative",
                 regressor_mode: str = "multiplicative") -> DataFrame:
    """One baseline model row (trend, weekly and yearly seasonality) per kept series; reads speed exports only."""
    panel = materialize(pnl.kept_series(speed_jobs.daily_speed_panel(spark, tables_dir), MIN_CV), "speed-panel")
    config = (growth, seasonality_mode, regressor_mode)
    models, _ = ev.backtest(panel, [config], SPLIT_DATE, HORIZON_DAYS, [], ("baseline",))
    return _model_rows(panel, models, config, ("baseline",))


def regressor_fit(spark: SparkSession, tables_dir: str, growth: str = "linear",
                  seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """One regressor-model row per kept series (five daily regressors)."""
    config = (growth, seasonality_mode, regressor_mode)
    feats, models, _ = _backtest(spark, tables_dir, [config], ("regressors",))
    return _model_rows(feats, models, config, ("regressors",))


def stored_models(spark: SparkSession, tables_dir: str, growth: str = "linear", seasonality_mode: str = "multiplicative",
                  regressor_mode: str = "multiplicative", path: str | None = None) -> DataFrame:
    """Fit both models of every kept series and store them as a table that other runs can forecast from.

    The columns are fixed; ``seasonal_fit.MODEL_FIELDS`` states what each means and how a
    forecast follows from them.  Fails if ``path`` exists.
    """
    path, config = path or fresh_dir(spark, "models"), (growth, seasonality_mode, regressor_mode)
    feats, models, _ = _backtest(spark, tables_dir, [config])
    rows = _model_rows(feats, models, config, fc.VARIANTS)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def predict_from_models(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Forecasts of stored models over the training days and the holdout, without fitting.

    ``path`` is a table of model rows stored by an earlier run; where it is new or not given,
    the models are fitted and stored there first.
    """
    path = path or fresh_dir(spark, "models")
    if not _committed(spark, path):
        stored_models(spark, tables_dir, path=path)
    frame = ev.trained_series(features(spark, tables_dir), SPLIT_DATE, HORIZON_DAYS, REGRESSORS)
    frame = frame.withColumn("variant", F.explode(F.array(*map(F.lit, fc.VARIANTS))))
    return fc.predict(spark.read.parquet(path), frame, ["segment_id"], REGRESSORS).select("segment_id", "variant", "ds", "yhat")


def stored_model_outlook(spark: SparkSession, tables_dir: str, models_path: str | None = None,
                         first_day: str = "2020-01-01", last_day: str = "2020-06-30") -> DataFrame:
    """Forecast every stored baseline model for each day of a range, without fitting.

    ``models_path`` is a table of stored model rows; without it, baseline models are stored first.
    """
    if models_path is None:
        models_path = fresh_dir(spark, "models")
        baseline_fit(spark, tables_dir).write.parquet(models_path)
    models = spark.read.parquet(models_path).filter(F.col("variant") == "baseline")
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    frame = models.select("segment_id", "variant", F.explode(days).alias("ds"))
    return fc.predict(models, frame, ["segment_id"]).select("segment_id", "ds", "yhat")


def segment_forecasts(spark: SparkSession, tables_dir: str, growth: str = "linear",
                      seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """Forecasts of every kept series over its training days and the holdout, both variants."""
    _, models, frame = _backtest(spark, tables_dir, _config(growth, seasonality_mode, regressor_mode))
    return fc.predict(models, frame, KEYS, REGRESSORS).select("segment_id", "variant", "ds", "yhat")


def forecast_intervals(spark: SparkSession, tables_dir: str, width: float = 0.95, growth: str = "linear",
                       seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """Regressor-model forecasts with their uncertainty interval."""
    _, models, frame = _backtest(spark, tables_dir, _config(growth, seasonality_mode, regressor_mode), variants=("regressors",))
    out = fc.forecast_intervals(models, frame, KEYS, REGRESSORS, width)
    return out.select("segment_id", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regressor-model forecasts decomposed into trend, seasonality and effects."""
    _, models, frame = _backtest(spark, tables_dir, [DEFAULT_CONFIG], variants=("regressors",))
    out = fc.forecast_components(models, frame, KEYS, REGRESSORS).filter(F.col("yhat").isNotNull())
    return out.select("segment_id", "ds", "trend", "weekly", "yearly", *REGRESSORS, "yhat")


def actual_vs_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual daily speeds of kept series beside the regressor model's forecasts."""
    feats, models, frame = _backtest(spark, tables_dir, [DEFAULT_CONFIG], variants=("regressors",))
    pred = fc.predict(models, frame, KEYS, REGRESSORS).select("segment_id", "ds", "yhat")
    actual = feats.select("segment_id", "ds", "split", "y")
    return actual.join(pred, ["segment_id", "ds"], "full").select("segment_id", "ds", "split", "y", "yhat")


def compare(feats: DataFrame, configs) -> DataFrame:
    """Holdout errors of every series of a feature panel, for each configuration and variant.

    A series without any forecast (no training value) gets n = 0 and NULL errors.  A fit
    that several configurations share is scored once, so their errors are equal to the last bit.
    """
    models, frame = ev.backtest(feats, configs, SPLIT_DATE, HORIZON_DAYS, REGRESSORS)
    scored = frame.filter((F.col("ds") >= SPLIT_DATE) & (F.col("ds") < SCORE_UNTIL))
    errors = scoring.forecast_errors(fc.predict(models, scored, KEYS, REGRESSORS), [*KEYS, "variant"], SPLIT_DATE, SCORE_UNTIL)
    fits = sorted({(fit[0], v, fit[1]) for v in fc.VARIANTS for fit in ev.fits_of(configs, v)})
    combos = F.array(*[F.struct(F.lit(c).alias("config"), F.lit(v).alias("variant"), F.lit(k).alias("fit_key")) for c, v, k in fits])
    every = feats.select("segment_id").distinct().select("segment_id", F.inline(combos))
    out = every.join(errors, [*KEYS, "variant"], "left")
    return out.select("segment_id", "config", "variant", "root_sse", "rmse",
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def model_comparison(spark: SparkSession, tables_dir: str, growth: str = "linear",
                     seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """Holdout error of the baseline and the regressor model per kept series."""
    scores = compare(features(spark, tables_dir), _config(growth, seasonality_mode, regressor_mode))
    return scores.select("segment_id", "variant", "root_sse", "rmse", "n")


def paired_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept series' baseline and regressor-model errors side by side."""
    return scoring.pair_errors(model_comparison(spark, tables_dir))


def model_error_histograms(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Error histograms: both variants on shared bins, the regressor model on its own."""
    scores = materialize(model_comparison(spark, tables_dir), "model-comparison")
    shared = scoring.error_histogram(scores.withColumn("scope", F.lit("shared")), "root_sse", bins,
                                     by=["scope"], per=["variant"])
    own = scoring.error_histogram(
        scores.filter(F.col("variant") == "regressors").withColumn("scope", F.lit("own")), "root_sse", bins,
        by=["scope", "variant"],
    )
    cols = ["scope", "variant", "bin", "bin_lo", "bin_hi", "n"]
    return shared.select(*cols).unionByName(own.select(*cols))


def config_grid_losses(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Tuning job: mean holdout error of each variant for every grid configuration.

    All configurations run in one grouped fit.  Losses are written into one folder per
    configuration; no winner is chosen.
    """
    configs = ev.read_configs(tables.model_grid(spark, tables_dir))
    scores = compare(features(spark, tables_dir), configs)
    losses = scores.filter(F.col("root_sse").isNotNull()).groupBy("config", "variant").agg(
        F.avg("root_sse").alias("mean_error"), F.count(F.lit(1)).alias("n_series")
    )
    path = path or fresh_dir(spark, "grid-losses")
    losses.write.mode("errorifexists").partitionBy("config").parquet(path)
    return spark.read.schema(losses.schema).parquet(path).select("config", "variant", "mean_error", "n_series")


SCORES = "segment_id string, root_sse double, rmse double, n long, training_date date"


def segment_forecast_scores(spark: SparkSession, tables_dir: str, as_of: str | None = None, path: str | None = None,
                            n_chunks: int = 4, growth: str = "linear", seasonality_mode: str = "multiplicative",
                            regressor_mode: str = "multiplicative") -> DataFrame:
    """Scoring job: regressor-model holdout scores of every segment, stamped and written.

    No flatness screen.  Segments are scored in ``n_chunks`` hash chunks, each written to a
    folder of its own that counts once its write committed.  A rerun on the same ``path``
    scores the segments that no committed folder holds, in any number of chunks, and
    keeps the first run's date.
    """
    path = path or fresh_dir(spark, "segment-scores")
    config = _config(growth, seasonality_mode, regressor_mode)
    done = _committed_scores(spark, path)
    first = done.agg(F.min("training_date")).first()[0]
    stamp = F.lit(first or as_of).cast("date") if first or as_of else F.current_date()
    feats = feature_jobs.feature_panel_table(spark, tables_dir).join(done.select("segment_id"), "segment_id", "left_anti")
    feats = materialize(feats.withColumn("_chunk", F.pmod(F.xxhash64("segment_id"), F.lit(n_chunks)).cast("int")), "scoring-features")
    for chunk in sorted(r[0] for r in feats.select("_chunk").distinct().collect()):
        part = feats.filter(F.col("_chunk") == chunk).drop("_chunk")
        models, frame = ev.backtest(part, config, SPLIT_DATE, HORIZON_DAYS, REGRESSORS, ("regressors",))
        pred = fc.predict(models, frame, KEYS, REGRESSORS)
        errors = scoring.forecast_errors(pred, ["segment_id"], SPLIT_DATE, SCORE_UNTIL)
        everyone = part.select("segment_id").distinct()
        scored = everyone.join(errors, "segment_id", "left").select(
            "segment_id", "root_sse", "rmse", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            stamp.alias("training_date"),
        )
        scored.write.parquet(f"{path}/scores/{uuid.uuid4().hex}")
    return _committed_scores(spark, path)


def _committed_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of all chunks whose write committed (the folder holds the success marker)."""
    chunks = _committed(spark, f"{path}/scores/*")
    return spark.read.schema(SCORES).parquet(*chunks) if chunks else spark.createDataFrame([], SCORES)


def _committed(spark: SparkSession, folders: str) -> list[str]:
    """The folders of a pattern whose write committed."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [m.getPath().getParent().toString() for m in files.globStatus(pattern) or []]
