"""Jobs that judge the models: which to use where, how far ahead, and what each data source adds.

All start from the feature panel and the backtest of ``model_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import evaluation as ev
from roadcast.operators import forecast as fc
from roadcast.operators import panel as pnl
from roadcast.operators import segments as seg
from roadcast.operators import weather as wo
from roadcast.operators.covariates import REGRESSORS
from roadcast.plans import feature_jobs, speed_jobs
from roadcast.plans import model_jobs as mj
from roadcast.session import materialize
from roadcast.sources import tables

WEATHER = ("rain", "snow", "freezing", "visibility")


def best_model_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each kept segment, the grid configuration and model with the lowest holdout error.

    ``rmse`` decides, as the two models may score different numbers of days.  Ties go to the
    first configuration in text order, then to the baseline.  A segment without any error
    keeps its row, with n = 0.
    """
    configs = ev.read_configs(tables.model_grid(spark, tables_dir))
    return choose_best(mj.compare(mj.features(spark, tables_dir), configs))


def choose_best(scores: DataFrame) -> DataFrame:
    """The best candidate per segment: the smallest of one struct, so partial results merge."""
    candidate = F.when(F.col("rmse").isNotNull(), F.struct("rmse", "config", "variant", "n"))
    best = scores.groupBy("segment_id").agg(F.min(candidate).alias("best"))
    return best.select("segment_id", "best.config", "best.variant", "best.rmse", F.coalesce("best.n", F.lit(0).cast("long")).alias("n"))


def network_model_errors(spark: SparkSession, tables_dir: str, growth: str = "linear",
                         seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """Mean holdout error of both models on each listed road network.

    Only listed segments are read and fitted.  A segment on several lists counts in each; one
    without a series counts as listed only.
    """
    entries = seg.segment_list_entries(tables.segment_lists(spark, tables_dir))
    listed = materialize(entries.select("list_name", "segment_id").distinct(), "listed-segments")
    feats = mj.features(spark, tables_dir, only=listed.select("segment_id").distinct())
    return errors_by_network(listed, mj.compare(feats, [(growth, seasonality_mode, regressor_mode)]))


def errors_by_network(listed: DataFrame, scores: DataFrame) -> DataFrame:
    """Per list and model: segments listed, errors among them and their mean (NULL without any)."""
    both = listed.withColumn("variant", F.explode(F.array(*map(F.lit, fc.VARIANTS))))
    rows = both.join(scores.select("segment_id", "variant", "root_sse"), ["segment_id", "variant"], "left")
    return rows.groupBy("list_name", "variant").agg(
        F.count(F.lit(1)).alias("n_listed"), F.count("root_sse").alias("n_series"), F.avg("root_sse").alias("mean_error")
    )


def forecast_error_by_week(spark: SparkSession, tables_dir: str, growth: str = "linear",
                           seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """Holdout bias and error of both models by week ahead, and how often the regressor model's 95% interval held."""
    feats = mj.features(spark, tables_dir)
    models, frame = ev.backtest(feats, [(growth, seasonality_mode, regressor_mode)], mj.SPLIT_DATE, mj.HORIZON_DAYS, REGRESSORS)
    start, end = (F.lit(day).cast("date") for day in (mj.SPLIT_DATE, mj.SCORE_UNTIL))
    ahead = frame.filter((F.col("ds") >= start) & (F.col("ds") < end) & F.col("y").isNotNull())
    pred = fc.forecast_intervals(models, ahead, mj.KEYS, REGRESSORS).filter(F.col("yhat").isNotNull())
    error = F.col("yhat") - F.col("y")
    held = F.when(F.col("variant") == "regressors", F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double"))
    week = (F.floor(F.datediff("ds", start) / 7) + 1).cast("int")
    weeks = pred.groupBy("variant", week.alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(held).alias("interval_share")
    )
    every = spark.range(1, mj.HORIZON_DAYS // 7 + 1).select(F.explode(F.array(*map(F.lit, fc.VARIANTS))).alias("variant"), F.col("id").cast("int").alias("week"))
    return every.join(weeks, ["variant", "week"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def observed_weather_backtest(spark: SparkSession, tables_dir: str, growth: str = "linear", seasonality_mode: str = "multiplicative",
                              regressor_mode: str = "multiplicative", station: str = feature_jobs.STATION) -> DataFrame:
    """The regressor model's holdout error under last year's replayed weather and under the weather observed.

    Models are fitted once.  Both errors are over the days that have every value of both kinds.
    """
    feats = mj.features(spark, tables_dir)
    models, frame = ev.backtest(feats, [(growth, seasonality_mode, regressor_mode)], mj.SPLIT_DATE, mj.HORIZON_DAYS, REGRESSORS, ("regressors",))
    models = materialize(models, "models")
    reports = tables.weather_reports(spark, tables_dir).filter(F.col("station") == station)
    seen = wo.daily_weather_covariates(wo.forward_fill(wo.hourly_weather(reports, mj.SPLIT_DATE[:4])))
    # One row per day of a year: a bounded broadcast.
    seen = F.broadcast(seen.select("ds", *[F.col(c).alias(f"seen_{c}") for c in WEATHER]))
    start, end = (F.lit(day).cast("date") for day in (mj.SPLIT_DATE, mj.SCORE_UNTIL))
    days = frame.filter((F.col("ds") >= start) & (F.col("ds") < end)).join(seen, "ds").dropna(subset=["y", *REGRESSORS, *[f"seen_{c}" for c in WEATHER]])
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), *[F.col(f"{prefix}{c}").cast("double").alias(c) for c in WEATHER]) for kind, prefix in (("replayed", ""), ("observed", "seen_"))])
    both = days.select("segment_id", "ds", "y", "crashes", F.inline(kinds))
    pred = fc.predict(models, both, mj.KEYS, REGRESSORS).filter(F.col("yhat").isNotNull())
    squares = {kind: F.when(F.col("kind") == kind, F.pow(F.col("yhat") - F.col("y"), 2)) for kind in ("replayed", "observed")}
    errors = pred.groupBy("segment_id").agg(F.count(squares["observed"]).alias("n"), *[F.sqrt(F.avg(v)).alias(f"rmse_{k}") for k, v in squares.items()])
    out = feats.select("segment_id").distinct().join(errors, "segment_id", "left")
    return out.withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def regressor_value(spark: SparkSession, tables_dir: str, growth: str = "linear",
                    seasonality_mode: str = "multiplicative", regressor_mode: str = "multiplicative") -> DataFrame:
    """How much the mean holdout error rises when the regressor model does without a data source.

    Every model is fitted and scored on the days that have all regressors.  What is left out
    is held constant, which gives it no coefficient.  All refits of a series run in one group.
    """
    left_out = {"none": (), **{r: (r,) for r in REGRESSORS}, "weather": WEATHER}
    feats = mj.features(spark, tables_dir)
    complete = feats.dropna(subset=list(REGRESSORS))
    config = [(growth, seasonality_mode, regressor_mode)]
    models, frame = ev.backtest(complete, config, mj.SPLIT_DATE, mj.HORIZON_DAYS, REGRESSORS, ("regressors",), left_out)
    scored = frame.filter((F.col("ds") >= mj.SPLIT_DATE) & (F.col("ds") < mj.SCORE_UNTIL))
    errors = mj.scoring.forecast_errors(fc.predict(models, scored, mj.KEYS, REGRESSORS), mj.KEYS, mj.SPLIT_DATE, mj.SCORE_UNTIL)
    means = errors.groupBy(F.col("fit_key").alias("left_out")).agg(F.avg("root_sse").alias("mean_error"), F.count("root_sse").alias("n_series"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, left_out))).alias("left_out"))
    means = materialize(every.join(means, "left_out", "left"), "regressor-value")
    whole = F.broadcast(means.filter("left_out = 'none'").select(F.col("mean_error").alias("_whole"), F.lit(1).alias("_one")))
    out = means.withColumn("_one", F.lit(1)).join(whole, "_one")
    return out.select("left_out", "mean_error", (F.col("mean_error") - F.col("_whole")).alias("error_change"), F.coalesce("n_series", F.lit(0).cast("long")).alias("n_series"))


def weekly_refit_forecasts(spark: SparkSession, tables_dir: str, growth: str = "linear",
                           seasonality_mode: str = "multiplicative") -> DataFrame:
    """Forecast each holdout week from a baseline model refitted on all days before it, as a live service would."""
    panel = materialize(pnl.kept_series(speed_jobs.daily_speed_panel(spark, tables_dir), mj.MIN_CV), "speed-panel")
    start = F.lit(mj.SPLIT_DATE).cast("date")
    last = mj.HORIZON_DAYS // 7 - 1
    week = F.floor(F.datediff("ds", start) / 7).cast("int")
    settings = [F.lit(v).alias(n) for n, v in zip(fc.SETTING_FIELDS, (growth, seasonality_mode, "additive"))]
    # A day is fitted on in every later week: all of them for the first year.
    later = F.sequence(F.greatest(week + 1, F.lit(0)), F.lit(last))
    known = panel.filter(F.col("y").isNotNull() & (week < last)).select("segment_id", F.explode(later).alias("week"), "ds", "y")
    train = known.select("segment_id", F.col("week").cast("string").alias("fit_key"), F.lit("baseline").alias("variant"), *settings, "ds", "y")
    models = materialize(fc.fit_models(train, mj.KEYS, {"baseline": []}), "weekly-models")
    days = panel.filter(F.col("ds") >= start).select("segment_id", week.cast("string").alias("fit_key"), F.lit("baseline").alias("variant"), "ds")
    fitted = models.select("segment_id", "fit_key", F.col("n_train").alias("n_fitted"))
    pred = fc.predict(models, days, mj.KEYS).join(fitted, mj.KEYS, "left")
    fitted_to = F.date_add(start, F.col("fit_key").cast("int") * 7 - 1)
    return pred.select("segment_id", "ds", fitted_to.alias("fitted_to"), F.coalesce("n_fitted", F.lit(0).cast("long")).alias("n_fitted"), "yhat")
