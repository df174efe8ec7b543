"""Panel forecasting on Spark: one grouped fit per series, forecasts from stored model rows.

``fit_models`` groups training rows by series (and configuration and variant) and runs
``seasonal_fit.fit_series`` on each group with ``applyInArrow``; a group is one
series' training days, so its size is bounded by the training window whatever the
panel size.  The result is a table of model rows.  ``predict``, ``forecast_intervals``
and ``forecast_components`` cogroup dated frames with stored model rows and evaluate
each series with vectorised NumPy, so forecasting any dates never refits.  (The same
evaluation as column expressions unrolls into generated code too large for the JIT
compiler and ran an order of magnitude slower.)
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.operators import seasonal_fit
from roadcast.operators.seasonal_fit import MODEL_FIELDS, SETTING_FIELDS

# The fit runs in Python workers that may not have this package on their path.
cloudpickle.register_pickle_by_value(seasonal_fit)

VARIANTS = ("baseline", "regressors")
MODES = ("additive", "multiplicative")
GROWTHS = ("linear", "flat")


def model_schema(keys) -> str:
    """DDL of a model row: keys, variant, settings and coefficients."""
    names = [f"{k} string" for k in keys] + ["variant string"] + [f"{s} string" for s in SETTING_FIELDS]
    return ", ".join(names + [f"{name} {dtype}" for name, dtype in MODEL_FIELDS])


#: Daily rows that one task sorts at most, on average, to fit or forecast its series.
ROWS_PER_TASK = 500_000


def tasks_for(days: DataFrame) -> int:
    """In how many tasks to fit or forecast the series of ``days``.

    Fits and forecasts are CPU-heavy but their input is small: a stated number keeps adaptive
    execution from coalescing all series into a few tasks.  It grows with the rows, so a
    task's memory doesn't.
    """
    spark = days.sparkSession
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return max(least, -(-days.count() // ROWS_PER_TASK))


def fit_models(train: DataFrame, keys, regressors_by_variant: dict, **options) -> DataFrame:
    """One model row per group of ``keys + variant``.

    ``train`` holds the keys, ``variant``, the three settings, ``ds``, ``y`` and the
    regressor columns; rows must already be the ones to fit on (no NULL ``y`` or
    regressor).  Only the needed columns reach Python, hash-partitioned by series into
    ``spark.sql.shuffle.partitions`` tasks or more.  A group with fewer than two
    rows yields a row with ``n_train`` and NULL coefficients.
    """
    keys = list(keys)
    regs = sorted({r for names in regressors_by_variant.values() for r in names})
    cols = keys + ["variant"] + SETTING_FIELDS + ["ds", "y"] + regs
    data = train.select(*cols).repartition(tasks_for(train), *keys, "variant")
    fn = seasonal_fit.fit_group(keys, {k: list(v) for k, v in regressors_by_variant.items()}, options)
    return data.groupBy(*keys, "variant").applyInArrow(fn, model_schema(keys))


def fit_all(train: DataFrame, fits, regressors=(), **options) -> DataFrame:
    """The model rows of every fit (see ``seasonal_fit.fit_all``) of each ``segment_id``.

    A series' training rows reach Python once, whatever the number of fits.
    """
    regressors = list(regressors)
    data = train.select("segment_id", "ds", "y", *regressors).repartition(tasks_for(train), "segment_id")
    fn = seasonal_fit.fit_all(list(fits), regressors, options)
    return data.groupBy("segment_id").applyInArrow(fn, model_schema(["segment_id", "fit_key"]))


def _evaluate(models: DataFrame, frame: DataFrame, keys, regressors, output: str, width: float = 0.95) -> DataFrame:
    """Frame rows with forecast columns, from the model rows of their series and variant.

    Frame and models are cogrouped by ``keys + variant`` and each group is evaluated
    with NumPy using the same feature code as the fit, so stored models forecast
    exactly as fitted.  A group is one series' dates, bounded by the calendar.  Keys that the
    frame lacks are the models': each of its rows is then forecast by every model of the series.
    """
    told = [k for k in [*keys, "variant"] if k not in frame.columns]
    keys = [k for k in [*keys, "variant"] if k in frame.columns]
    regressors = list(regressors)
    frame_cols = frame.columns
    fields = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    if output == "components":
        extra = [("trend", "double"), ("weekly", "double"), ("yearly", "double")]
        extra += [(r, "double") for r in regressors] + [("yhat", "double")]
        base = [(c, fields[c]) for c in frame_cols if c not in regressors]
    else:
        extra = [("yhat", "double")] + ([("yhat_lower", "double"), ("yhat_upper", "double")] if output == "intervals" else [])
        base = [(c, fields[c]) for c in frame_cols]
    schema = ", ".join(f"`{c}` {t}" for c, t in base + [(k, "string") for k in told] + extra)
    fn = seasonal_fit.evaluate_group(regressors, frame_cols, output, width, told)
    model_cols = [c for c in models.columns if c not in ("growth",)]
    tasks = tasks_for(frame)
    series = models.select(*model_cols).repartition(tasks, *keys).groupBy(*keys)
    return frame.repartition(tasks, *keys).groupBy(*keys).cogroup(series).applyInArrow(fn, schema)


def predict(models: DataFrame, frame: DataFrame, keys, regressors=()) -> DataFrame:
    """Every frame row (keys, variant, ds, the regressor columns and any others) with
    ``yhat``, once per model of its series where the frame has no ``variant`` or ``fit_key``.  ``yhat`` is NULL without a fitted model or with a NULL regressor the
    model uses."""
    return _evaluate(models, frame, keys, regressors, "predict")


def forecast_intervals(models: DataFrame, frame: DataFrame, keys, regressors=(), width: float = 0.95) -> DataFrame:
    """``yhat`` with a ``width`` uncertainty interval, in closed form (no sampling).

    Half-width ``z * y_scale * sqrt(sigma^2 + (1 + mul)^2 * v)``, where ``v`` is the
    variance of future trend changes: changepoints at the training rate ``S`` per unit
    of time with Laplace sizes of the mean fitted magnitude ``lam``, so
    ``v = 2 S lam^2 h^3 / 3`` at ``h`` time units past the training end.  Within the
    training period ``v = 0`` and the half-width is constant.
    """
    return _evaluate(models, frame, keys, regressors, "intervals", width)


def forecast_components(models: DataFrame, frame: DataFrame, keys, regressors=()) -> DataFrame:
    """Each forecast split into its terms (effect columns replace the regressor values).

    ``trend`` is in speed units.  A term in multiplicative mode is relative to the
    trend, one in additive mode is in speed units, so
    ``yhat = trend * (1 + sum of multiplicative terms) + sum of additive terms``.
    """
    return _evaluate(models, frame, keys, regressors, "components")
