"""Forecast daily demand per product category: recent level x weekday factor x seasonal factor.

Weekday and seasonal factors are pooled across categories, because the categories share these
patterns and a single category is too noisy to estimate them from.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder

DAYS_PER_WEEK = 7
HORIZON_DAYS = 4 * DAYS_PER_WEEK
LEVEL_DAYS = 13 * DAYS_PER_WEEK
# Use a 52-week year so that weekdays align across years.
SEASONAL_PERIOD_DAYS = 52 * DAYS_PER_WEEK
# Exponential decay: the weight of each year relative to the following year.
YEAR_WEIGHT = 0.8
# Pseudocount of items that shrinks every factor towards 1.
PRIOR_ITEMS = 50.0


def demand_forecast(star: TableProvider) -> DataFrame:
    """Forecast the four weeks after the latest sale."""
    return _forecast(star, held_out_days=0).drop("actual_items")


def demand_backtest(star: TableProvider) -> DataFrame:
    """Hold out the latest four weeks and return their forecasts alongside actual sales."""
    return _forecast(star, held_out_days=HORIZON_DAYS)


def compute_daily_factors(history: np.ndarray) -> np.ndarray:
    """Return the multiplier on the recent level for each day of the forecast horizon.

    ``history`` holds at least a year of daily item counts preceding the horizon. The seasonal
    factor compares the same weeks in all prior years with their own trailing level, which removes
    the trend. A year is included only if it has sales in the first week of its level window.
    """
    weekday_totals = (
        history[-SEASONAL_PERIOD_DAYS:].reshape(-1, DAYS_PER_WEEK).sum(axis=0)
    )
    weekday_factors = (weekday_totals + PRIOR_ITEMS) / (
        weekday_totals.mean() + PRIOR_ITEMS
    )

    actual = np.zeros(HORIZON_DAYS // DAYS_PER_WEEK)
    expected = 0.0
    for age, start in enumerate(
        range(
            len(history) - SEASONAL_PERIOD_DAYS, LEVEL_DAYS - 1, -SEASONAL_PERIOD_DAYS
        )
    ):
        level_window = history[start - LEVEL_DAYS : start]
        if level_window[:DAYS_PER_WEEK].any():
            weight = YEAR_WEIGHT**age
            actual += weight * history[start : start + HORIZON_DAYS].reshape(
                -1, DAYS_PER_WEEK
            ).sum(axis=1)
            expected += weight * level_window.mean() * DAYS_PER_WEEK
    seasonal_factors = (actual + PRIOR_ITEMS) / (expected + PRIOR_ITEMS)
    return np.outer(seasonal_factors, weekday_factors).ravel()


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`demand_backtest` on the star schema in ``data_dir``."""
    return demand_backtest(StarFolder(spark, data_dir))


def _forecast(star: TableProvider, held_out_days: int) -> DataFrame:
    """Forecast demand per category. The horizon starts at day 0; only earlier days are fitted."""
    daily_items = materialize(_aggregate_daily_items(star), "daily_items")
    last_sale_day = daily_items.selectExpr("unix_date(max(sale_date))").first()[0] or 0
    horizon_start = last_sale_day - held_out_days + 1
    time_series = daily_items.withColumn(
        "day", F.expr(f"unix_date(sale_date) - {horizon_start}")
    )
    history = _build_total_history(time_series)
    level_window_days = min(LEVEL_DAYS, max(1, len(np.trim_zeros(history, "f"))))
    factors = ", ".join(f"{factor}D" for factor in compute_daily_factors(history))
    forecast = (
        time_series.filter("day < 0")
        .groupBy("category")
        .agg(
            F.expr(
                f"sum(if(day >= -{LEVEL_DAYS}, items, 0)) / {level_window_days} AS level"
            )
        )
        .selectExpr("*", f"posexplode(array({factors})) AS (day, factor)")
    )
    return forecast.join(time_series, ["category", "day"], "left").selectExpr(
        "category",
        f"date_from_unix_date({horizon_start} + day) AS sale_date",
        "coalesce(items, 0) AS actual_items",
        "greatest(level, 0) * factor AS forecast_items",
    )


def _aggregate_daily_items(star: TableProvider) -> DataFrame:
    categories = star["dim_product"].selectExpr(
        "product_key", "lower(product_category_name) AS category"
    )
    sales = star["fact_sales"].dropna(subset=["sale_date", "product_key"])
    return (
        join_lookups(
            sales, [Lookup(categories, ["product_key"])], spread_by=["sale_key"]
        )
        .filter("category IS NOT NULL")
        .groupBy("category", "sale_date")
        .agg(F.expr("coalesce(sum(sale_quantity), 0) AS items"))
    )


def _build_total_history(time_series: DataFrame) -> np.ndarray:
    """Return daily item totals across categories, oldest first, zero-padded to at least a year."""
    totals = dict(time_series.filter("day < 0").groupBy("day").sum("items").collect())
    history = np.zeros(max(SEASONAL_PERIOD_DAYS, -min(totals, default=0)))
    for day, items in totals.items():
        history[day] = max(items, 0)
    return history
