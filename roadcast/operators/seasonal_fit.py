"""Per-series fit of the trend-and-seasonality model, run inside a grouped Spark task.

Model (after Taylor and Letham, "Forecasting at Scale", 2018), on a scaled series:

    y(t) = g(t) * (1 + X_mul(t) . beta_mul) + X_add(t) . beta_add + noise

* ``g(t) = m + k t + sum_j delta_j max(t - s_j, 0)``, a piecewise-linear trend with
  changepoints ``s_j`` spread over the first 80% of the training rows.
* Seasonal columns are sine/cosine pairs of days since 1970-01-01 (weekly order 3,
  yearly order 10).  Regressors are standardised with training statistics (binary ones
  are left as they are, constant ones get coefficient 0).  Each block goes to
  ``X_mul`` or ``X_add`` by its mode.
* Priors: ``m, k ~ N(0, 5^2)``, ``delta ~ Laplace(0, 0.05)``, ``beta ~ N(0, 10^2)``,
  ``sigma ~ half-N(0, 0.5^2)``.

The fit is the posterior mode: damped Gauss-Newton steps on all coefficients at once,
with the Laplace prior handled by iteratively reweighted ridge penalties and ``sigma``
updated in closed form after each step.  It is deterministic.  Everything a forecast
needs is returned as one flat model row; ``evaluate_model`` forecasts from such a row
with the same feature code, so a stored model predicts exactly as fitted.

This module only needs NumPy, pandas and Arrow, so it can be shipped to workers by value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa

EPOCH = pd.Timestamp("1970-01-01")
WEEK, YEAR = 7.0, 365.25
#: Sine and cosine pairs of the weekly and the yearly seasonality.
WEEKLY_ORDER, YEARLY_ORDER = 3, 10


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin(2 pi j d / P), cos(2 pi j d / P) for j = 1..order, interleaved."""
    cols = []
    for j in range(1, order + 1):
        angle = 2.0 * math.pi * j * days / period
        cols.append(np.sin(angle))
        cols.append(np.cos(angle))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def season_columns(days: np.ndarray) -> np.ndarray:
    """The weekly and yearly columns of the given days, which all fits of a series share."""
    return np.hstack([fourier(days, WEEK, WEEKLY_ORDER), fourier(days, YEAR, YEARLY_ORDER)])


def changepoint_positions(t: np.ndarray, n_changepoints: int, changepoint_range: float) -> np.ndarray:
    """Changepoints at evenly spaced training rows within the first part of the history."""
    hist = int(math.floor(len(t) * changepoint_range))
    s = min(n_changepoints, max(hist - 1, 0))
    if s <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, s + 1).round().astype(int)
    return t[idx[1:]]


def _standardise(x: np.ndarray):
    lo, hi = np.min(x), np.max(x)
    if hi == lo:
        return float(lo), 1.0, False
    if set(np.unique(x)).issubset({0.0, 1.0}):
        return 0.0, 1.0, True
    sd = float(np.std(x, ddof=1))
    return float(np.mean(x)), sd if sd > 0 else 1.0, True


def fit_series(days: np.ndarray, y: np.ndarray, regs: np.ndarray, seasonality_mode: str,
               regressor_mode: str, growth: str = "linear", n_changepoints: int = 25,
               changepoint_range: float = 0.8, changepoint_prior: float = 0.05,
               seasonality_prior: float = 10.0, regressor_prior: float = 10.0, trend_prior: float = 5.0, sigma_prior: float = 0.5,
               max_iter: int = 200, tol: float = 1e-7, season: np.ndarray | None = None) -> dict:
    """Fit one series; ``days`` are days since 1970-01-01, ``regs`` is n x R, ``season`` the days' ``season_columns``."""
    n, r = len(y), regs.shape[1]
    if n < 2:
        return {"n_train": n}
    order = np.argsort(days, kind="stable")
    days, y, regs = days[order].astype(float), y[order].astype(float), regs[order].astype(float)
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    d0 = float(days[0])
    span = float(days[-1] - days[0]) or 1.0
    t = (days - d0) / span
    cps = changepoint_positions(t, n_changepoints, changepoint_range) if growth == "linear" else np.zeros(0)
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
    season = season_columns(days) if season is None else season[order]
    stats = [_standardise(regs[:, i]) for i in range(r)]
    reg_mean = np.array([s[0] for s in stats])
    reg_scale = np.array([s[1] for s in stats])
    active = np.array([s[2] for s in stats], dtype=bool)
    xr = (regs - reg_mean) / reg_scale if r else np.zeros((n, 0))
    xr[:, ~active] = 0.0

    n_trend = 2 + len(cps)
    mul_blocks, add_blocks = [], []
    (mul_blocks if seasonality_mode == "multiplicative" else add_blocks).append(("season", season))
    (mul_blocks if regressor_mode == "multiplicative" else add_blocks).append(("reg", xr))
    xm = np.hstack([b for _, b in mul_blocks]) if mul_blocks else np.zeros((n, 0))
    xa = np.hstack([b for _, b in add_blocks]) if add_blocks else np.zeros((n, 0))
    nm, na = xm.shape[1], xa.shape[1]

    prior_prec = np.concatenate([
        np.full(2, 1.0 / trend_prior ** 2),
        np.zeros(len(cps)),
        *[np.full(b.shape[1], 1.0 / (seasonality_prior if name == "season" else regressor_prior) ** 2)
          for name, b in mul_blocks + add_blocks],
    ])
    fixed_zero = np.concatenate([
        np.zeros(n_trend, dtype=bool),
        *[(~active if name == "reg" else np.zeros(b.shape[1], dtype=bool)) for name, b in mul_blocks + add_blocks],
    ])
    is_delta = np.zeros(len(prior_prec), dtype=bool)
    is_delta[2:n_trend] = True

    if growth == "flat":
        prior_prec[1] = 1e12  # no slope

    def unpack(p):
        return p[0], p[1], p[2:n_trend], p[n_trend:n_trend + nm], p[n_trend + nm:]

    def predict(p):
        m, k, delta, bm, ba = unpack(p)
        g = m + k * t + hinge @ delta
        return g, g * (1.0 + xm @ bm) + xa @ ba

    def penalty(p):
        return 0.5 * float(np.sum(prior_prec[~is_delta] * p[~is_delta] ** 2)) + float(np.sum(np.abs(p[2:n_trend]))) / changepoint_prior

    def objective(sse, pen, sigma):
        return sse / (2 * sigma ** 2) + n * math.log(sigma) + pen + sigma ** 2 / (2 * sigma_prior ** 2)

    def sigma_mode(sse):
        # Stationary point of n log s + sse / (2 s^2) + s^2 / (2 q^2) in s^2.
        q2 = sigma_prior ** 2
        s2 = (-n + math.sqrt(n * n + 4.0 * sse / q2)) * q2 / 2.0
        return max(math.sqrt(max(s2, 0.0)), 1e-4)

    # Start from a straight line through the data.
    a = np.column_stack([np.ones(n), t])
    line = np.linalg.lstsq(a, ys, rcond=None)[0]
    p = np.zeros(len(prior_prec))
    p[0], p[1] = line[0], (line[1] if growth == "linear" else 0.0)
    g, f = predict(p)
    sse = float(np.sum((ys - f) ** 2))
    sigma = sigma_mode(sse)
    obj = objective(sse, penalty(p), sigma)
    jac = np.empty((n, len(p)))
    jac[:, n_trend + nm:] = xa
    diagonal = np.diag_indices(len(p))
    damping = 1e-6
    eps = 1e-5
    for _ in range(max_iter):
        _, _, delta, bm, _ = unpack(p)
        s = 1.0 + xm @ bm
        jac[:, 0], jac[:, 1] = s, s * t
        np.multiply(hinge, s[:, None], out=jac[:, 2:n_trend])
        np.multiply(xm, g[:, None], out=jac[:, n_trend:n_trend + nm])
        weights = prior_prec.copy()
        weights[is_delta] = 1.0 / (changepoint_prior * np.maximum(np.abs(delta), eps))
        resid = ys - f
        lhs = jac.T @ jac
        lhs[diagonal] += sigma ** 2 * weights
        ridge = lhs[diagonal]
        rhs = jac.T @ resid - sigma ** 2 * weights * p
        improved = False
        for _try in range(12):
            lhs[diagonal] = ridge + damping * (ridge + 1e-12)
            step = np.linalg.solve(lhs, rhs)
            step[fixed_zero] = 0.0
            cand = p + step
            c_g, c_f = predict(cand)
            c_sse, c_pen = float(np.sum((ys - c_f) ** 2)), penalty(cand)
            if objective(c_sse, c_pen, sigma) <= obj:
                improved = True
                break
            damping *= 10.0
        if not improved:
            break
        damping = max(damping / 10.0, 1e-9)
        p, g, f = cand, c_g, c_f
        sigma = sigma_mode(c_sse)
        new_obj = objective(c_sse, c_pen, sigma)
        done = np.max(np.abs(step)) < tol or abs(obj - new_obj) < tol * (1.0 + abs(new_obj))
        obj = new_obj
        if done:
            break

    m, k, delta, bm, ba = unpack(p)
    beta = {}
    offset_m = offset_a = 0
    for name, b in mul_blocks:
        beta[name] = bm[offset_m:offset_m + b.shape[1]]
        offset_m += b.shape[1]
    for name, b in add_blocks:
        beta[name] = ba[offset_a:offset_a + b.shape[1]]
        offset_a += b.shape[1]
    return {
        "n_train": n,
        "t0": (EPOCH + pd.Timedelta(days=d0)).date(),
        "t_span": span,
        "y_scale": y_scale,
        "k": float(k),
        "m": float(m),
        "sigma": float(sigma),
        "changepoints": [float(v) for v in cps],
        "delta": [float(v) for v in delta],
        "beta": [float(v) for v in np.concatenate([beta["season"], beta["reg"]])],
        "reg_mean": [float(v) for v in reg_mean] if r else None,
        "reg_scale": [float(v) for v in reg_scale] if r else None,
    }


#: A model row after its keys, variant and settings.  With u days since 1970-01-01 and
#: t = (day - t0) / t_span, trend = m + k t + sum of delta[j] max(t - changepoints[j], 0).
#: ``beta`` holds one coefficient per term: sine and cosine of 2 pi i u / 7 for i = 1..3, of
#: 2 pi i u / 365.25 for i = 1..10, then (x - reg_mean) / reg_scale of each regressor.  With M and A
#: the sums over multiplicative and additive terms, yhat = y_scale (trend (1 + M) + A), and
#: the noise's standard deviation is sigma y_scale.  Below two rows only n_train is set.
MODEL_FIELDS = [
    ("n_train", "bigint"), ("t0", "date"), ("t_span", "double"),
    ("y_scale", "double"), ("k", "double"), ("m", "double"), ("sigma", "double"),
    ("changepoints", "array<double>"), ("delta", "array<double>"),
    ("beta", "array<double>"), ("reg_mean", "array<double>"), ("reg_scale", "array<double>"),
]

SETTING_FIELDS = ["growth", "seasonality_mode", "regressor_mode"]


_ARROW_TYPES = {"bigint": pa.int64(), "date": pa.date32(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}


def _days(table: pa.Table) -> np.ndarray:
    """``ds`` as days since 1970-01-01."""
    return table["ds"].cast(pa.int32()).to_numpy()


def _regressors(table: pa.Table, names: list) -> np.ndarray:
    """The named columns as doubles, NaN where missing."""
    return np.column_stack([table[r].to_numpy().astype(float) for r in names]) if names else np.zeros((len(table), 0))


def fit_group(keys: list, regressors_by_variant: dict, options: dict):
    """A function for ``applyInArrow``: one model row per group of training rows.

    Each group holds the key columns, ``variant``, the three settings, ``ds``, ``y``
    and the regressor columns.
    """

    def run(rows: pa.Table) -> pa.Table:
        head = rows.slice(0, 1).select(keys + ["variant"] + SETTING_FIELDS)
        first = head.to_pylist()[0]
        regs = _regressors(rows, list(regressors_by_variant.get(first["variant"], ())))
        res = fit_series(_days(rows), rows["y"].to_numpy().astype(float), regs, first["seasonality_mode"],
                         first["regressor_mode"], first["growth"], **options)
        fields = [pa.array([res.get(name)], _ARROW_TYPES[dtype]) for name, dtype in MODEL_FIELDS]
        return pa.table(head.columns + fields, names=head.column_names + [name for name, _ in MODEL_FIELDS])

    return run


def fit_all(fits: list, regressors: list, options: dict):
    """A function for ``applyInArrow``: the model rows of all ``fits`` of one series.

    A fit is ``fit_key, variant, growth, seasonality_mode, regressor_mode, left_out``.  The baseline
    is fitted on every row, others on those with all regressors; ``left_out`` regressors are
    held constant, which gives them no coefficient.
    """

    def run(rows: pa.Table) -> pa.Table:
        days, y, regs = _days(rows), rows["y"].to_numpy().astype(float), _regressors(rows, regressors)
        season, complete = season_columns(days.astype(float)), ~np.isnan(regs).any(axis=1)
        models = []
        for fit_key, variant, growth, seasonality_mode, regressor_mode, left_out in fits:
            names = [] if variant == "baseline" else regressors
            used = complete if names else np.ones(len(y), bool)
            x = regs[used][:, : len(names)]
            x[:, [r in left_out for r in names]] = 0.0
            res = fit_series(days[used], y[used], x, seasonality_mode, regressor_mode, growth, season=season[used], **options)
            models.append([fit_key, variant, growth, seasonality_mode, regressor_mode, *(res.get(name) for name, _ in MODEL_FIELDS)])
        kinds = [pa.string()] * 5 + [_ARROW_TYPES[dtype] for _, dtype in MODEL_FIELDS]
        columns = [pa.array(c, k) for c, k in zip(zip(*models), kinds)]
        key = pa.array(rows["segment_id"][:1].to_pylist() * len(models), pa.string())
        return pa.table([key, *columns], names=["segment_id", "fit_key", "variant", *SETTING_FIELDS, *[name for name, _ in MODEL_FIELDS]])

    return run


def is_fitted(model) -> bool:
    return model is not None and model["n_train"] >= 2


def evaluate_model(model, days: np.ndarray, regs: np.ndarray, width: float = 0.95, season: np.ndarray | None = None) -> dict:
    """Terms of a stored model at the given days (days since 1970-01-01).

    ``model`` is a model row (mapping); ``regs`` is n x R in the model's regressor order
    (NaN where missing, which makes ``yhat`` missing).  Returns arrays ``trend`` (speed
    units), ``weekly``, ``yearly``, ``effects`` (n x R), ``mul``, ``add`` (scaled),
    ``yhat`` and the interval half-width ``half``.
    """
    n = len(days)
    if not is_fitted(model):
        nan = np.full(n, np.nan)
        return {"trend": nan, "weekly": nan, "yearly": nan, "effects": np.full((n, regs.shape[1]), np.nan),
                "mul": nan, "add": nan, "yhat": nan, "half": nan}
    days = days.astype(float)
    d0 = float((pd.Timestamp(model["t0"]) - EPOCH).days)
    t = (days - d0) / model["t_span"]
    cps = np.asarray(model["changepoints"], float)
    delta = np.asarray(model["delta"], float)
    trend = model["m"] + model["k"] * t + np.maximum(t[:, None] - cps[None, :], 0.0) @ delta
    bw, by, br = np.split(np.asarray(model["beta"], float), [2 * WEEKLY_ORDER, 2 * (WEEKLY_ORDER + YEARLY_ORDER)])
    season = season_columns(days) if season is None else season
    weekly, yearly = season[:, : len(bw)] @ bw, season[:, len(bw) :] @ by
    if len(br):
        mean = np.asarray(model["reg_mean"], float)
        scale = np.asarray(model["reg_scale"], float)
        effects = br[None, :] * (regs[:, : len(br)] - mean[None, :]) / scale[None, :]
        total = effects.sum(axis=1)
    else:
        effects = np.zeros((n, regs.shape[1]))
        total = np.zeros(n)
    season = weekly + yearly
    s_mul = model["seasonality_mode"] == "multiplicative"
    r_mul = model["regressor_mode"] == "multiplicative"
    mul = (season if s_mul else 0.0) + (total if r_mul else 0.0)
    add = (0.0 if s_mul else season) + (0.0 if r_mul else total)
    scale_y = model["y_scale"]
    yhat = scale_y * (trend * (1.0 + mul) + add)
    lam = float(np.mean(np.abs(delta))) if len(delta) else 0.0
    h = np.maximum(t - 1.0, 0.0)
    v = 2.0 * len(cps) * lam * lam * h ** 3 / 3.0
    z = _normal_quantile(0.5 + width / 2.0)
    half = z * scale_y * np.sqrt(model["sigma"] ** 2 + (1.0 + mul) ** 2 * v)
    return {"trend": scale_y * trend, "weekly": weekly, "yearly": yearly, "effects": effects,
            "mul": mul, "add": add, "yhat": yhat, "half": half}


def _normal_quantile(p: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(p)


def evaluate_group(regressors: list, frame_columns: list, output: str, width: float, told: list = ()):
    """A function for cogrouped ``applyInArrow``: frame rows of one series and variant
    with its model row, returned with forecast columns.

    With ``told``, key columns that only the models have, the rows are returned once per
    model of the series, under its keys.

    ``output``: 'predict' adds ``yhat``; 'intervals' adds ``yhat``, ``yhat_lower``,
    ``yhat_upper``; 'components' replaces the regressor values by their effects and adds
    ``trend``, ``weekly``, ``yearly`` and ``yhat``.  Multiplicative terms are relative
    to the trend, additive ones in speed units.
    """

    def run(frame: pa.Table, models: pa.Table) -> pa.Table:
        found = models.to_pylist() if told else models.slice(0, 1).to_pylist() or [None]
        days, regs = _days(frame), _regressors(frame, regressors)
        season = season_columns(days.astype(float))
        if not found:
            return forecast(frame.slice(0, 0), dict.fromkeys(told) | {"n_train": 0}, days[:0], regs[:0], season[:0])
        return pa.concat_tables([forecast(frame, model, days, regs, season) for model in found])

    def forecast(frame: pa.Table, model, days, regs, season) -> pa.Table:
        res = evaluate_model(model, days, regs, width, season)
        yhat = res["yhat"]
        if output == "predict":
            added = {"yhat": yhat}
        elif output == "intervals":
            added = {"yhat": yhat, "yhat_lower": yhat - res["half"], "yhat_upper": yhat + res["half"]}
        else:
            rel_s = is_fitted(model) and model["seasonality_mode"] == "multiplicative"
            rel_r = is_fitted(model) and model["regressor_mode"] == "multiplicative"
            y_scale = model["y_scale"] if is_fitted(model) else np.nan
            added = {"trend": res["trend"], **{k: res[k] if rel_s else y_scale * res[k] for k in ("weekly", "yearly")}}
            for i, r in enumerate(regressors):
                e = res["effects"][:, i]
                added[r] = e if rel_r else y_scale * e
            added["yhat"] = yhat
        kept = [c for c in frame_columns if c not in added]
        values = [pa.array(v, pa.float64(), from_pandas=True) for v in added.values()]
        keys = [pa.array([model[c]] * len(frame), pa.string()) for c in told]
        return pa.table([frame[c] for c in kept] + keys + values, names=kept + list(told) + list(added))

    return run
