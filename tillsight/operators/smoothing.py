"""Local quadratic (LOESS) smoothing of each store's hourly series, pooling weekdays.

A series is keyed by (store, metric) and holds at most 7 weekdays x 24 hours points,
whatever the data volume, because the points are hourly aggregates. Each series is
fitted in one ``applyInPandas`` call with NumPy; Spark spreads the series over tasks.

At each of 80 evenly spaced grid points x0: u = x - x0, h is the floor(0.75 n)-th
smallest |u|, points with |u| < h get tricube weights (1 - (|u|/h)^3)^3, and the fit is
the weighted least-squares quadratic in u evaluated at u = 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.distributions import t_quantile

SPAN = 0.75
GRID_POINTS = 80
LEVEL = 0.95

FIT_SCHEMA = "store_number int, metric string, grid_index int, x double, fit double"
BAND_SCHEMA = (
    "store_number int, metric string, grid_index int, x double, fit double, se double, lower double, upper double"
)


def _grid(x: np.ndarray, points: int) -> np.ndarray:
    lo, hi = float(np.min(x)), float(np.max(x))
    if lo == hi:
        return np.array([lo])
    return np.linspace(lo, hi, points)


def _local_weights(x: np.ndarray, x0: float, span: float) -> tuple[np.ndarray, np.ndarray] | None:
    u = x - x0
    au = np.abs(u)
    q = int(np.floor(span * len(x)))
    if q < 1:
        return None
    h = np.sort(au)[q - 1]
    if h <= 0:
        return None
    w = np.where(au < h, (1.0 - (au / h) ** 3) ** 3, 0.0)
    if len(np.unique(x[w > 0])) < 3:
        return None
    return u, w


def _operator_row(u: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Row l of the smoother: fit(x0) = l . y for the weighted quadratic."""
    design = np.column_stack([np.ones_like(u), u, u * u])
    wd = design * w[:, None]
    gram = design.T @ wd
    # First row of gram^-1 times (W X)^T gives the intercept's weights on y.
    e0 = np.linalg.solve(gram, np.array([1.0, 0.0, 0.0]))
    return wd @ e0


def smooth_series(x: np.ndarray, y: np.ndarray, span: float = SPAN, points: int = GRID_POINTS):
    """Grid, fitted values and smoother rows (None where the fit is undefined)."""
    grid = _grid(x, points)
    fits, rows = [], []
    for x0 in grid:
        lw = _local_weights(x, float(x0), span)
        if lw is None:
            fits.append(np.nan)
            rows.append(None)
            continue
        row = _operator_row(*lw)
        fits.append(float(row @ y))
        rows.append(row)
    return grid, np.array(fits, dtype="float64"), rows


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["hour_of_day"].to_numpy(dtype="float64")
    y = pdf["value"].to_numpy(dtype="float64")
    grid, fit, _ = smooth_series(x, y)
    return pd.DataFrame(
        {
            "store_number": np.int32(pdf["store_number"].iloc[0]),
            "metric": pdf["metric"].iloc[0],
            "grid_index": np.arange(len(grid), dtype="int32"),
            "x": grid,
            "fit": fit,
        }
    )


def _band_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit with a pointwise confidence band: se = sigma * ||l(x0)||, sigma from the
    residuals at the data points and the smoother's equivalent degrees of freedom
    (Cleveland's delta1 and delta2 approximation), and a t quantile on delta1^2/delta2."""
    x = pdf["hour_of_day"].to_numpy(dtype="float64")
    y = pdf["value"].to_numpy(dtype="float64")
    grid, fit, rows = smooth_series(x, y)
    n = len(x)
    hat = np.zeros((n, n))
    ok = True
    for i in range(n):
        lw = _local_weights(x, float(x[i]), SPAN)
        if lw is None:
            ok = False
            break
        hat[i] = _operator_row(*lw)
    se = np.full(len(grid), np.nan)
    lower = np.full(len(grid), np.nan)
    upper = np.full(len(grid), np.nan)
    if ok and n > 3:
        resid_op = np.eye(n) - hat
        rr = resid_op.T @ resid_op
        delta1 = float(np.trace(rr))
        delta2 = float(np.trace(rr @ rr))
        resid = y - hat @ y
        if delta1 > 0 and delta2 > 0:
            sigma = float(np.sqrt(np.sum(resid**2) / delta1))
            dof = delta1 * delta1 / delta2
            tq = t_quantile(0.5 + LEVEL / 2.0, dof)
            for j, row in enumerate(rows):
                if row is None:
                    continue
                se[j] = sigma * float(np.sqrt(np.sum(row**2)))
                lower[j] = fit[j] - tq * se[j]
                upper[j] = fit[j] + tq * se[j]
    return pd.DataFrame(
        {
            "store_number": np.int32(pdf["store_number"].iloc[0]),
            "metric": pdf["metric"].iloc[0],
            "grid_index": np.arange(len(grid), dtype="int32"),
            "x": grid,
            "fit": fit,
            "se": se,
            "lower": lower,
            "upper": upper,
        }
    )


def _series_points(series: DataFrame) -> DataFrame:
    return series.select("store_number", "metric", "hour_of_day", "value").filter(
        F.col("store_number").isNotNull() & F.col("hour_of_day").isNotNull() & F.col("value").isNotNull()
    )


def smoothed_trend(series: DataFrame) -> DataFrame:
    """80-point LOESS curve per (store, metric) over hour of day, weekdays pooled."""
    return _series_points(series).groupBy("store_number", "metric").applyInPandas(_fit_group, FIT_SCHEMA)


def smoothed_trend_band(series: DataFrame) -> DataFrame:
    """The LOESS curve with a pointwise 95% confidence band."""
    return _series_points(series).groupBy("store_number", "metric").applyInPandas(_band_group, BAND_SCHEMA)
