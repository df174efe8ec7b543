"""Backtests of the seasonal model: screened series, configurations and both variants.

A backtest fits every series on its training days and forecasts its training days and
the holdout quarter, for each configuration of a grid and for two variants: the
baseline (trend and seasonality) and the regressor model (plus the daily covariates).
All configurations and variants of a series are fitted in one group, so the grid is a
single Spark job that moves each series once.  The baseline does not depend on the
regressor mode, so it is fitted once per growth and seasonality mode and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.operators import forecast as fc
from roadcast.operators.covariates import REGRESSORS


def config_label(growth, seasonality_mode, regressor_mode) -> str:
    return "_".join([growth, seasonality_mode, regressor_mode])


def read_configs(grid: DataFrame):
    """The distinct configurations of a grid table, as (growth, seasonality, regressor).

    Settings are checked before anything is collected, so at most all combinations of the
    known ones come back; an unknown setting raises an error that names it.
    """
    known = {"growth": fc.GROWTHS, "seasonality_mode": fc.MODES, "regressor_mode": fc.MODES}
    for name, values in known.items():
        unknown = grid.filter(~F.coalesce(F.col(name).isin(*values), F.lit(False))).select(name).first()
        if unknown:
            raise ValueError(f"unknown {name} {unknown[0]!r} in the model grid; known are {', '.join(values)}")
    rows = grid.select(*known).distinct().collect()
    return sorted((r[0], r[1], r[2]) for r in rows)


def check_configs(configs) -> None:
    """Refuse configurations the model does not know."""
    for g, sm, rm in configs:
        if g not in fc.GROWTHS or sm not in fc.MODES or rm not in fc.MODES:
            raise ValueError(f"unknown configuration {(g, sm, rm)!r}")


def fits_of(configs, variant: str):
    """(config, fit_key, growth, seasonality_mode, regressor_mode) per fit of a variant."""
    out = []
    for g, s, r in configs:
        if variant == "baseline":
            out.append((config_label(g, s, r), f"{g}_{s}", g, s, "additive"))
        else:
            out.append((config_label(g, s, r), config_label(g, s, r), g, s, r))
    return out


def forecast_rows(features: DataFrame, split_date: str, horizon_days: int, regressors) -> DataFrame:
    """The days to forecast of every series: those with a training value and the horizon.

    A series without any training value has no model, so ``backtest``'s models forecast none of its days.
    """
    split = F.lit(split_date).cast("date")
    horizon = (F.col("ds") >= split) & (F.col("ds") < F.date_add(split, horizon_days))
    rows = features.filter((F.col("split") == "train") & F.col("y").isNotNull() & (F.col("ds") < split) | horizon)
    return rows.filter(F.col("segment_id").isNotNull()).select("segment_id", "ds", "split", "y", *regressors)


def trained_series(features: DataFrame, split_date: str, horizon_days: int, regressors) -> DataFrame:
    """``forecast_rows`` of the series that have a training value, for models fitted elsewhere."""
    rows = forecast_rows(features, split_date, horizon_days, regressors)
    series = features.filter((F.col("ds") < F.lit(split_date).cast("date")) & F.col("y").isNotNull()).select("segment_id").distinct()
    # Dealt by number of rows: keys alone pack so small that Spark would join all rows in a few tasks.
    return rows.repartition(fc.tasks_for(rows), "segment_id").join(series, "segment_id", "left_semi")


def backtest(features: DataFrame, configs, split_date: str = "2020-01-01", horizon_days: int = 91,
             regressors=REGRESSORS, variants=("baseline", "regressors"), left_out=None, **options):
    """Fit and forecast every series of ``features`` for each configuration and variant.

    ``features``: ``segment_id, ds, split, y`` and the regressor columns.  Returns
    ``(models, frame)``: the model rows keyed by ``segment_id, fit_key, variant`` and the
    forecast frame (each series' training days with y plus the ``horizon_days`` days from
    ``split_date``, with ``split``, ``y`` and the regressors), ready for ``forecast.predict`` and
    friends, which forecast it by every model of the series.  ``left_out`` names sets of regressors:
    the regressor model is then fitted without each set, under the set's name as ``fit_key``.
    """
    check_configs(configs)
    fits = []
    for v in variants:
        for fit_key, *settings in sorted({f[1:] for f in fits_of(configs, v)}):
            cases = left_out if left_out and v != "baseline" else {fit_key: ()}
            fits += [(name, v, *settings, tuple(gone)) for name, gone in cases.items()]
    train = features.filter((F.col("ds") < F.lit(split_date).cast("date")) & F.col("y").isNotNull())
    return fc.fit_all(train, fits, regressors, **options), forecast_rows(features, split_date, horizon_days, regressors)
