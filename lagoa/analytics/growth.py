"""Growth decomposition, cohort retention, fibre adoption and linear trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import (
    OPERATION_KEY,
    aggregate_operation_totals,
    aggregate_monthly_totals,
    monthly_window,
)
from lagoa.functions.months import month_key_from_index
from lagoa.functions.numbers import sum_or_zero
from lagoa.model import FIBRE
from lagoa.plans.silver import read_silver_rows
from lagoa.sources.workspace import materialize

MIN_TREND_MONTHS = 3


def decompose_growth(silver: DataFrame) -> DataFrame:
    """Decompose monthly provider growth: closing = opening + entered - exited + grown - shrunk.

    A month is included only if the overall market has reports for both it and the previous month.
    """
    prev, curr = F.col("before"), F.col("now")
    window = monthly_window(*OPERATION_KEY)
    month = F.col("month")
    total = F.col("total")
    opening_total = F.when(
        F.lag(month).over(window) == month - 1, F.lag(total).over(window)
    )
    has_next_month = F.lead(month).over(window).eqNullSafe(month + 1)

    def build_transition(target_month: Column, start: Column, end: Column) -> Column:
        return F.struct(
            target_month.alias("month"), start.alias("before"), end.alias("now")
        )

    # Each row emits a transition for its own month, plus one to zero if the next month is missing.
    transitions = F.array(
        build_transition(month, F.coalesce("carried_over", F.lit(0)), total),
        F.when(~F.col("goes_on"), build_transition(month + 1, total, F.lit(0))),
    )
    is_retained = (prev > 0) & (curr > 0)
    changes = materialize(
        aggregate_operation_totals(silver)
        .withColumns({"carried_over": opening_total, "goes_on": has_next_month})
        .select("cnpj", F.inline(transitions))
        .filter(month.isNotNull())
        .groupBy("cnpj", "month")
        .agg(
            F.sum(prev).alias("opening"),
            sum_or_zero(F.when(prev == 0, curr)).alias("entered"),
            sum_or_zero(F.when(curr == 0, prev)).alias("exited"),
            sum_or_zero(F.when(is_retained & (curr > prev), curr - prev)).alias(
                "grown"
            ),
            sum_or_zero(F.when(is_retained & (curr < prev), prev - curr)).alias(
                "shrunk"
            ),
            F.sum(curr).alias("closing"),
        ),
        "changes",
    )
    comparable_months = (
        changes.groupBy("month")
        .agg((F.least(F.max("opening"), F.max("closing")) > 0).alias("comparable"))
        .filter("comparable")
    )
    # Safe to broadcast: there is at most one row per calendar month.
    return changes.join(F.broadcast(comparable_months), "month", "left_semi").select(
        "cnpj",
        month_key_from_index(F.col("month")).alias("sk_tempo"),
        *changes.columns[2:]
    )


def entry_cohorts(silver: DataFrame) -> DataFrame:
    """Group operations by entry month and compute retention at every age up to the latest month."""
    entry_month = F.min("month").over(monthly_window(*OPERATION_KEY))
    cohort_activity = materialize(
        aggregate_operation_totals(silver)
        .withColumn("cohort", entry_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_pairs"), F.sum("total").alias("total_acessos")),
        "cohorts",
    )
    month_spine = (
        cohort_activity.filter(F.col("month") == F.col("cohort"))
        .select(
            "cohort",
            F.col("active_pairs").alias("cohort_size"),
            cohort_activity.select(F.max("month")).scalar().alias("latest"),
        )
        .withColumn("month", F.explode(F.sequence("cohort", "latest")))
    )
    return (
        month_spine.join(cohort_activity, ["cohort", "month"], "left")
        .fillna(0, ["active_pairs", "total_acessos"])
        .select(
            month_key_from_index(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("age"),
            "cohort_size",
            "active_pairs",
            (F.col("active_pairs") / F.col("cohort_size")).alias("retention"),
            "total_acessos",
        )
    )


def fibre_progress(silver: DataFrame) -> DataFrame:
    """Return each municipality's first and last fibre share.

    `majority_since` is the month from which fibre has continuously held a majority of accesses.
    """
    fibre_accesses = F.when(F.col("meio_de_acesso") == FIBRE, F.col("acessos"))
    share = F.col("fibre") / F.col("total")
    desc_window = monthly_window("codigo_ibge").orderBy(F.desc("month"))
    return (
        aggregate_monthly_totals(
            silver, ("codigo_ibge",), sum_or_zero(fibre_accesses).alias("fibre")
        )
        .withColumn(
            "holds", F.bool_and(F.col("fibre") * 2 > F.col("total")).over(desc_window)
        )
        .groupBy("codigo_ibge")
        .agg(
            F.min("sk_tempo").alias("first_month"),
            F.max("sk_tempo").alias("last_month"),
            F.min_by(share, "sk_tempo").alias("first_share"),
            F.max_by(share, "sk_tempo").alias("last_share"),
            F.min(F.when(F.col("holds"), F.col("sk_tempo"))).alias("majority_since"),
        )
    )


def trend_lines(silver: DataFrame) -> DataFrame:
    """Fit a least-squares line per municipality and medium, with x = 0 in its first month.

    The sums use exact integer arithmetic, which avoids floating-point cancellation and gives a
    constant series a slope of exactly 0.
    """
    series_key = ("codigo_ibge", "meio_de_acesso")
    x = F.col("month").cast("bigint")
    y = F.col("total").cast("decimal(19,0)")
    n = F.count("*")

    def comoment(left: Column, right: Column) -> Column:
        return n * F.sum(left * right) - F.sum(left) * F.sum(right)

    xx = comoment(x, x)
    xy = comoment(x, y)
    yy = comoment(y, y)
    slope = xy.cast("double") / xx
    intercept_numerator = F.sum(y) * xx - xy * (F.sum(x) - n * F.min(x))
    can_fit = n >= MIN_TREND_MONTHS
    return (
        aggregate_monthly_totals(silver, series_key)
        .groupBy(*series_key)
        .agg(
            n.cast("int").alias("months"),
            F.when(can_fit, slope).alias("slope"),
            F.when(can_fit, intercept_numerator.cast("double") / (n * xx)).alias(
                "intercept"
            ),
            F.when(yy > 0, xy.cast("double") ** 2 / (yy.cast("double") * xx)).alias(
                "r2"
            ),
        )
        .filter(F.col("months") >= MIN_TREND_MONTHS)
    )


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each provider's monthly change into market entry, exit, expansion and contraction."""
    return decompose_growth(read_silver_rows(spark, data_dir))


def market_entry_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and total accesses over time for each monthly market entry cohort."""
    return entry_cohorts(read_silver_rows(spark, data_dir))


def fibre_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fibre adoption in each municipality."""
    return fibre_progress(read_silver_rows(spark, data_dir))


def access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the monthly accesses of each municipality and medium."""
    return trend_lines(read_silver_rows(spark, data_dir))
