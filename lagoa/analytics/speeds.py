"""Distributions of offered and subscribed speeds, and imputation of missing speeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.numbers import sum_or_zero
from lagoa.operators.computed import where_computed
from lagoa.operators.joins import join_null_safe
from lagoa.operators.quantiles import weighted_percentiles
from lagoa.plans.silver import filter_dated_rows, filter_active_rows, read_silver_rows
from lagoa.sources.workspace import materialize

SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

LAST_TRAINING_YEAR = 2024

_OFFER_KEY = [
    "cnpj",
    "tecnologia",
    "meio_de_acesso",
    "faixa_velocidade",
    "tipo_produto",
]

# Grouping keys from coarsest to finest. Each level refines the previous level's estimate.
_FALLBACK_GROUP_KEYS = (
    ["faixa_velocidade"],
    ["faixa_velocidade", "meio_de_acesso"],
    _OFFER_KEY[1:],
)

# Weight of the prior (the parent group's estimate), as a pseudo-count of rows.
_PRIOR_ROWS = 2

# Logarithms are summed as fixed-point integers, so sums do not depend on row order.
_LOG_SCALE = 10_000


def subscribed_speeds(silver: DataFrame) -> DataFrame:
    """Compute the access-weighted mean and exact percentiles of speed per month and state."""
    valid_rows = where_computed(
        filter_active_rows(filter_dated_rows(silver)), F.col("velocidade") > 0
    )
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    return weighted_percentiles(
        valid_rows, ["sk_tempo", "uf"], "velocidade", "acessos", percentiles
    ).withColumnsRenamed(
        {"total_weight": "total_acessos", "weighted_mean": "mean_speed"}
    )


def offered_speeds(silver: DataFrame) -> DataFrame:
    """Compute approximate quantiles of all non-null speeds per year and medium."""
    quantiles = F.percentile_approx(
        "velocidade", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        silver.groupBy("ano", "meio_de_acesso")
        .agg(
            F.count("velocidade").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
        .filter(F.col("row_count") > 0)
    )


def typical_speeds(
    silver: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict a speed for each offer and count its rows with a missing or invalid speed.

    The prediction is the geometric mean of the offer's training speeds, shrunk towards that of its
    parent groups. Offers with little or no training data therefore fall back to the group estimate.
    """
    has_valid_speed = F.col("velocidade") > 0
    log_speed = F.when(
        has_valid_speed & (F.col("ano") <= last_training_year),
        F.rint(F.log("velocidade") * _LOG_SCALE).cast("bigint"),
    )
    offers = materialize(
        silver.groupBy(*_OFFER_KEY).agg(
            (F.count("*") - F.count_if(has_valid_speed)).alias("missing_rows"),
            F.count(log_speed).alias("examples"),
            sum_or_zero(log_speed).alias("log_sum"),
        ),
        "offers",
    )

    def smoothed_mean(sum_col: str, count_col: str) -> Column:
        return (F.col(sum_col) + F.col("estimate") * _PRIOR_ROWS) / (
            F.col(count_col) + _PRIOR_ROWS
        )

    global_mean = offers.select(F.try_divide(F.sum("log_sum"), F.sum("examples")))
    estimates = offers.withColumn("estimate", global_mean.scalar())
    for keys in _FALLBACK_GROUP_KEYS:
        group_stats = offers.groupBy(*keys).agg(
            F.sum("log_sum").alias("class_sum"),
            F.sum("examples").alias("class_examples"),
        )
        estimates = join_null_safe(estimates, group_stats, keys).select(
            *offers.columns,
            smoothed_mean("class_sum", "class_examples").alias("estimate"),
        )
    predicted = F.exp(smoothed_mean("log_sum", "examples") / _LOG_SCALE)
    return estimates.select(
        *_OFFER_KEY, "missing_rows", predicted.alias("predicted_speed")
    )


def weighted_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute access-weighted speed percentiles per state and month."""
    return subscribed_speeds(read_silver_rows(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the offered speeds per year and access medium."""
    return offered_speeds(read_silver_rows(spark, data_dir))


def speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical speeds for imputing missing or unparseable values."""
    return typical_speeds(read_silver_rows(spark, data_dir))
