"""Forecast monthly accesses per municipality.

Monthly totals are noisy: providers skip months or report tenfold counts. Level and growth are
therefore estimated as medians on the log scale. Each municipality's growth rate is shrunk towards
the median rate across municipalities.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import aggregate_monthly_totals
from lagoa.functions.arrays import median
from lagoa.functions.months import month_key_from_index, month_index
from lagoa.functions.numbers import clamp
from lagoa.plans.silver import read_silver_rows
from lagoa.sources.workspace import materialize

LAST_KNOWN_MONTH = 202506
HORIZON = 6

GROWTH_MONTHS = 7
LEVEL_MONTHS = 3

# Growth rates are per month, on the log scale.
_OWN_GROWTH_WEIGHT = 0.5
_MAX_GROWTH_ABOVE_MARKET = 0.02
_STEEP_DECLINE_THRESHOLD = -0.06
_GROWTH_BOUNDS = (-0.5, 0.1)

# Weight of the trend when blended with the naive (last observed value) forecast.
_TREND_WEIGHT = 0.8


def forecast_accesses(
    silver: DataFrame, last_known_month: int = LAST_KNOWN_MONTH, horizon: int = HORIZON
) -> DataFrame:
    """Return forecast and actual totals for the municipalities reported in `last_known_month`.

    Later months only populate `actual` and are not used for fitting.
    """
    origin = month_index(F.lit(last_known_month))
    series = materialize(_fit_series(silver, origin, horizon), "series")
    # Rounding and clamping keep cardinality low, so the exact median needs little memory.
    market_rate = series.select(
        F.median(F.round(clamp(F.col("own"), *_GROWTH_BOUNDS), 4))
    ).scalar()

    local_rate = F.coalesce("own", "market")
    months_ahead = F.col("ahead")
    adjustment = (local_rate - F.col("market")) * _OWN_GROWTH_WEIGHT
    growth = F.when(local_rate < _STEEP_DECLINE_THRESHOLD, local_rate).otherwise(
        F.col("market")
        + clamp(adjustment, -_MAX_GROWTH_ABOVE_MARKET, _MAX_GROWTH_ABOVE_MARKET)
    )
    trend = F.exp(F.col("level") + growth * months_ahead)
    forecast = trend * _TREND_WEIGHT + F.col("totals")[0] * (1 - _TREND_WEIGHT)
    return (
        series.withColumn("market", F.coalesce(market_rate, F.lit(0.0)))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "codigo_ibge",
            month_key_from_index(origin + months_ahead).alias("sk_tempo"),
            forecast.alias("forecast"),
            F.try_element_at("totals", months_ahead).alias("actual"),
        )
    )


def _fit_series(silver: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Fit each municipality's growth rate (`own`) and log `level`.

    `totals` maps each month offset from the forecast origin to its reported total.
    """
    x = F.col("month") - origin
    training_point = F.when(x <= 0, F.struct(x.alias("x"), F.log("total").alias("y")))
    rate = clamp(F.coalesce("own", F.lit(0.0)), *_GROWTH_BOUNDS)
    recent_points = F.filter("points", lambda point: point.x > -LEVEL_MONTHS)
    level = median(F.transform(recent_points, lambda point: point.y - rate * point.x))
    return (
        aggregate_monthly_totals(silver, ("codigo_ibge",))
        .filter(x.between(1 - GROWTH_MONTHS, horizon))
        .groupBy("codigo_ibge")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(x, "total"))).alias("totals"),
            F.collect_list(training_point).alias("points"),
        )
        .filter(F.map_contains_key("totals", 0))
        .withColumn("own", _theil_sen_slope(F.col("points")))
        .select("codigo_ibge", "totals", "own", level.alias("level"))
    )


def _theil_sen_slope(points: Column) -> Column:
    """Return the Theil-Sen slope of a small array of (x, y) points, or null for a single point."""

    def slopes_from(start: Column) -> Column:
        later_points = F.filter(points, lambda end: end.x > start.x)
        return F.transform(
            later_points, lambda end: (end.y - start.y) / (end.x - start.x)
        )

    return median(F.flatten(F.transform(points, slopes_from)))


def access_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the second half of 2025 from earlier months, with actuals for comparison."""
    return forecast_accesses(read_silver_rows(spark, data_dir))
