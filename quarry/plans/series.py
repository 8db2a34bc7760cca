"""Meter series jobs: a clean daily grid and per-series forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import forecast
from quarry.sources.tables import read_table


def readings_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per series and day, latest reading winning, gaps interpolated."""
    return forecast.regular_grid(read_table(spark, data_dir, "readings"))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,0) with intercept per series, seven days ahead."""
    grid = readings_regular_grid(spark, data_dir)
    return forecast.arima_forecast(grid, p=1, d=1, q=0, horizon=7)


def forecast_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each series' forecasting model fits, to find the poor ones."""
    return forecast.fit_quality(readings_regular_grid(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the forecasts would have told each series' last seven days."""
    return forecast.backtest(readings_regular_grid(spark, data_dir))


# Reference SQL (DuckDB) stating what the grid job returns; tests compare the job with it.
DAILY_GRID_SQL = """WITH k AS (SELECT series_code, step, value FROM (SELECT *, row_number() OVER (
    PARTITION BY series_code, step ORDER BY read_at DESC, value DESC) AS rn FROM readings WHERE value IS NOT NULL) WHERE rn = 1),
s AS (SELECT series_code, min(step) AS lo, max(step) AS hi FROM k GROUP BY series_code),
g AS (SELECT series_code, unnest(generate_series(lo, hi)) AS step FROM s),
j AS (SELECT g.series_code, g.step, k.value FROM g LEFT JOIN k ON k.series_code = g.series_code AND k.step = g.step),
w AS (SELECT *,
  last_value(CASE WHEN value IS NOT NULL THEN step END IGNORE NULLS) OVER (PARTITION BY series_code ORDER BY step
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s0,
  last_value(value IGNORE NULLS) OVER (PARTITION BY series_code ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
  first_value(CASE WHEN value IS NOT NULL THEN step END IGNORE NULLS) OVER (PARTITION BY series_code ORDER BY step
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS s1,
  first_value(value IGNORE NULLS) OVER (PARTITION BY series_code ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM j)
SELECT series_code, CAST(step AS BIGINT) AS step, coalesce(value, v0 + (v1 - v0) * (step - s0) / (s1 - s0)) AS value,
  value IS NULL AS filled FROM w"""
