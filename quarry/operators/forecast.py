"""Time series: a regular daily grid per series and per-series ARIMA forecasts.

The grid is pure Spark: per (series, step) the latest reading wins, each
series' steps are spanned by ``sequence``, and gaps are interpolated from the
nearest known neighbours with windows partitioned by series (a series is at
most one value per step, so no window partition grows with the table).

Forecasts fit one model per series with ``applyInPandas``: Spark shuffles the
series apart and each task fits its series with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_SCHEMA = "series_code string, step long, forecast double, status string"


def regular_grid(readings: DataFrame, series: str = "series_code", step: str = "step", value: str = "value", at: str = "read_at") -> DataFrame:
    """One value per series and step from its first to last known step; gaps linearly interpolated."""
    known = (
        readings.where(F.col(value).isNotNull())
        .groupBy(series, step)
        .agg(F.max_by(F.col(value), F.struct(F.col(at), F.col(value))).alias("value"))
    )
    span = known.groupBy(series).agg(F.min(step).alias("lo"), F.max(step).alias("hi"))
    grid = span.select(series, F.explode(F.sequence("lo", "hi")).alias(step))
    filled = grid.join(known, [series, step], "left")
    w_before = Window.partitionBy(series).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    w_after = Window.partitionBy(series).orderBy(step).rowsBetween(0, Window.unboundedFollowing)
    known_step = F.when(F.col("value").isNotNull(), F.col(step))
    with_nb = filled.select(
        series,
        step,
        "value",
        F.last(known_step, ignorenulls=True).over(w_before).alias("s0"),
        F.last("value", ignorenulls=True).over(w_before).alias("v0"),
        F.first(known_step, ignorenulls=True).over(w_after).alias("s1"),
        F.first("value", ignorenulls=True).over(w_after).alias("v1"),
    )
    interp = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col(step) - F.col("s0")) / (F.col("s1") - F.col("s0"))
    return with_nb.select(
        series,
        F.col(step).cast("long").alias(step),
        F.coalesce(F.col("value"), interp).alias("value"),
        F.col("value").isNull().alias("filled"),
    )


def _design(z: np.ndarray, e: np.ndarray | None, p: int, q: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    rows = range(start, len(z))
    cols = [np.ones(len(z) - start)]
    cols += [np.array([z[t - i] for t in rows]) for i in range(1, p + 1)]
    if e is not None:
        cols += [np.array([e[t - j] for t in rows]) for j in range(1, q + 1)]
    return np.column_stack(cols), z[start:]


def _css_residuals(z: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional residuals: zero before the first fitted step, then the ARMA recursion."""
    p, q = len(phi), len(theta)
    e = np.zeros(len(z))
    for t in range(p, len(z)):
        ar = sum(phi[i] * z[t - 1 - i] for i in range(p))
        ma = sum(theta[j] * e[t - 1 - j] for j in range(q) if t - 1 - j >= p)
        e[t] = z[t] - c - ar - ma
    return e


def _fit_arima(values: np.ndarray, p: int, d: int, q: int):
    """Fit ``z_t = c + sum phi_i z_{t-i} + sum theta_j e_{t-j} + e_t`` on the ``d``-times differenced series.

    ``q = 0``: ordinary least squares on the lagged differences (the
    conditional-sum-of-squares solution in closed form). ``q > 0``:
    Hannan-Rissanen estimates (a long autoregression supplies residuals, then
    one regression on lagged values and residuals) refined by damped
    Gauss-Newton on the conditional sum of squares.

    Returns ``(c, phi, theta, residuals)`` or a status string.
    """
    z = np.diff(values, n=d) if d else values.astype(float).copy()
    if len(z) <= p + q + 1:
        return "too_short"
    if np.ptp(z) <= 1e-12 * np.abs(values).max():  # constant but for rounding
        return "singular"
    if q == 0:
        x, y = _design(z, None, p, 0, p)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            return "singular"
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        c, phi, theta = float(beta[0]), beta[1:], np.zeros(0)
        return c, phi, theta, _css_residuals(z, c, phi, theta)
    m = min(max(p, q) + 3, (len(z) - 1) // 2)
    if m < 1 or len(z) - m <= m + 1:
        return "too_short"
    xl, yl = _design(z, None, m, 0, m)
    if np.linalg.matrix_rank(xl) < xl.shape[1]:
        return "singular"
    long_fit, *_ = np.linalg.lstsq(xl, yl, rcond=None)
    e0 = np.zeros(len(z))
    e0[m:] = yl - xl @ long_fit
    start = m + q
    if len(z) - start <= 1 + p + q:
        return "too_short"
    x, y = _design(z, e0, p, q, max(start, p))
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return "singular"
    params, *_ = np.linalg.lstsq(x, y, rcond=None)

    def resid(v: np.ndarray) -> np.ndarray:
        return _css_residuals(z, v[0], v[1 : 1 + p], v[1 + p :])[p:]

    r = resid(params)
    sse = float(r @ r)
    for _ in range(50):
        jac = np.empty((len(r), len(params)))
        for k in range(len(params)):
            h = 1e-6 * max(1.0, abs(params[k]))
            bumped = params.copy()
            bumped[k] += h
            jac[:, k] = (resid(bumped) - r) / h
        step, *_ = np.linalg.lstsq(jac, -r, rcond=None)
        lam, improved = 1.0, False
        for _ in range(20):
            trial = params + lam * step
            rt = resid(trial)
            st = float(rt @ rt)
            if np.isfinite(st) and st < sse:
                params, r, improved = trial, rt, (sse - st) > 1e-12 * max(sse, 1.0)
                sse = st
                break
            lam /= 2.0
        if not improved:
            break
    c, phi, theta = float(params[0]), params[1 : 1 + p], params[1 + p :]
    return c, phi, theta, _css_residuals(z, c, phi, theta)


def _forecast(values: np.ndarray, d: int, fitted, horizon: int) -> np.ndarray:
    c, phi, theta, resid = fitted
    levels = [values.astype(float).copy()]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    z = list(levels[-1])
    e = list(resid)
    p, q = len(phi), len(theta)
    future = []
    for _ in range(horizon):
        nxt = c + sum(phi[i] * z[-1 - i] for i in range(p)) + sum(theta[j] * e[-1 - j] for j in range(q))
        z.append(nxt)
        e.append(0.0)
        future.append(nxt)
    out = np.array(future)
    for k in range(d, 0, -1):
        out = levels[k - 1][-1] + np.cumsum(out)
    return out


def arima_forecast(grid: DataFrame, p: int = 1, d: int = 1, q: int = 0, horizon: int = 7, min_points: int = 4,
                   series: str = "series_code", step: str = "step", value: str = "value") -> DataFrame:
    """Forecast ``horizon`` steps after each series' last step; failing series get a status, not an error."""
    if min(p, d, q) < 0 or horizon < 1:
        raise ValueError("p, d and q must be non-negative and horizon positive")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(step)
        code = pdf[series].iloc[0]
        last = int(pdf[step].iloc[-1])
        steps = [last + h for h in range(1, horizon + 1)]
        vals = pdf[value].to_numpy(dtype="float64")
        status, fc = "ok", [None] * horizon
        if len(vals) < min_points:
            status = "too_short"
        else:
            fitted = _fit_arima(vals, p, d, q)
            if isinstance(fitted, str):
                status = fitted
            else:
                fc = list(_forecast(vals, d, fitted, horizon))
        return pd.DataFrame({"series_code": code, "step": steps, "forecast": fc, "status": status})

    return grid.select(series, step, value).groupBy(series).applyInPandas(fit, FORECAST_SCHEMA)


def _fit_differences(values: np.ndarray):
    """``(status, fit)`` of ``z_t = c + phi z_{t-1} + e_t`` over the differences ``z``; no fit if too short or singular.

    Numbers closer than a billionth of the largest value count as equal.
    """
    if len(values) < 4:
        return "too_short", None
    z, near = np.diff(values), 1e-9 * np.abs(values).max()
    x, y = z[:-1], z[1:]
    if np.ptp(x) <= near:
        return "singular", None
    dx, dy = x - x.mean(), y - y.mean()
    phi = float(dx @ dy / (dx @ dx))
    e = dy - phi * dx
    fit = float(y.mean() - phi * x.mean()), np.array([phi]), np.zeros(0), e
    return ("perfect" if np.abs(e).max() <= near else "ok"), fit


def fit_quality(grid: DataFrame) -> DataFrame:
    """Parameters, residual variance and conditional log-likelihood of each series' ARIMA(1, 1, 0) fit."""

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        status, fit = _fit_differences(pdf.sort_values("step")["value"].to_numpy(dtype="float64"))
        row = {"series_code": pdf["series_code"].iloc[0], "residuals": 0, "c": None, "phi": None, "sigma2": None, "log_likelihood": None}
        if fit is not None:
            c, phi, _, e = fit
            row |= {"residuals": len(e), "c": c, "phi": phi[0]}
            if status == "ok":
                sigma2 = float(e @ e) / len(e)
                row |= {"sigma2": sigma2, "log_likelihood": -len(e) / 2 * (np.log(2 * np.pi * sigma2) + 1)}
        return pd.DataFrame([row | {"status": status}])

    schema = "series_code string, residuals long, c double, phi double, sigma2 double, log_likelihood double, status string"
    return grid.select("series_code", "step", "value").groupBy("series_code").applyInPandas(judge, schema)


def backtest(grid: DataFrame, days: int = 7) -> DataFrame:
    """Errors of the ARIMA(1, 1, 0) forecast over each series' last ``days`` steps, beside those of its last value repeated.

    Takes the rows of :func:`regular_grid`. The model sees the grid up to the
    last known value before those steps; filled values are never compared.
    """

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step")
        steps, values, known = pdf["step"].to_numpy(), pdf["value"].to_numpy(dtype="float64"), ~pdf["filled"].to_numpy(dtype=bool)
        before = np.flatnonzero(known & (steps <= steps[-1] - days))
        seen = int(before[-1]) + 1 if len(before) else 0
        asked = np.flatnonzero(known & (steps > steps[-1] - days))
        status, fit = _fit_differences(values[:seen])
        mae = naive = None
        if fit is not None:
            status = "ok"
            told = _forecast(values[:seen], 1, fit, len(values) - seen)
            mae = float(np.abs(told[asked - seen] - values[asked]).mean())
            naive = float(np.abs(values[seen - 1] - values[asked]).mean())
        row = {"series_code": pdf["series_code"].iloc[0], "compared": len(asked), "mae": mae, "naive_mae": naive, "status": status}
        return pd.DataFrame([row])

    schema = "series_code string, compared long, mae double, naive_mae double, status string"
    return grid.select("series_code", "step", "value", "filled").groupBy("series_code").applyInPandas(judge, schema)
