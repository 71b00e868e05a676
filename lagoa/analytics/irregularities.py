"""Detect missing reports and anomalies in each operation's time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import (
    OPERATION_KEY,
    aggregate_operation_totals,
    monthly_window,
)
from lagoa.functions.arrays import median
from lagoa.functions.months import month_key_from_index
from lagoa.functions.numbers import sum_or_zero
from lagoa.plans.deliveries import read_feed_rows
from lagoa.plans.silver import filter_dated_rows, filter_active_rows, read_silver_rows

BASELINE_MONTHS = 6
MIN_BASELINE_REPORTS = 3
ANOMALY_FACTOR = 5


def skipped_months(silver: DataFrame) -> DataFrame:
    """Return the missing months between an operation's reports, with linearly interpolated totals."""
    window = monthly_window(*OPERATION_KEY)
    span, step = F.col("span"), F.col("step")
    return (
        aggregate_operation_totals(silver)
        .withColumns(
            {
                "span": F.lead("month").over(window) - F.col("month"),
                "rise": F.lead("total").over(window) - F.col("total"),
            }
        )
        .filter(span > 1)
        .withColumn("step", F.explode(F.sequence(F.lit(1), span - 1)))
        .select(
            *OPERATION_KEY,
            month_key_from_index(F.col("month") + step).alias("sk_tempo"),
            F.col("sk_tempo").alias("month_before"),
            month_key_from_index(F.col("month") + span).alias("month_after"),
            (span - 1).alias("gap_months"),
            (F.col("total") + F.col("rise") * step / span).alias("estimate"),
        )
    )


def anomalies(silver: DataFrame) -> DataFrame:
    """Return totals at least `ANOMALY_FACTOR` times above or below the median of prior months."""
    baseline_window = monthly_window(*OPERATION_KEY).rangeBetween(-BASELINE_MONTHS, -1)
    total = F.col("total")
    baseline = F.col("baseline")
    is_jump = total >= baseline * ANOMALY_FACTOR
    is_drop = total * ANOMALY_FACTOR <= baseline
    return (
        aggregate_operation_totals(silver)
        .withColumn("recent", F.collect_list(total).over(baseline_window))
        .filter(F.array_size("recent") >= MIN_BASELINE_REPORTS)
        .withColumn("baseline", median(F.col("recent")))
        .filter(is_jump | is_drop)
        .select(
            *OPERATION_KEY,
            "sk_tempo",
            total.alias("total_acessos"),
            baseline,
            F.when(is_jump, "jump").otherwise("drop").alias("direction"),
        )
    )


def find_pending_reports(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each provider's missing reports for the month after the latest one in `silver`.

    A report is expected for every municipality where the provider had accesses in that latest
    month. `missing_acessos` sums those accesses over the municipalities with no feed row yet,
    which estimates the shortfall in the new month's totals.
    """
    latest_month = (
        filter_active_rows(filter_dated_rows(silver, *OPERATION_KEY))
        .agg(F.max("sk_tempo"))
        .first()[0]
    )
    latest_totals = aggregate_operation_totals(silver).filter(
        F.col("sk_tempo") == F.lit(latest_month)
    )
    expected = latest_totals.select(
        *OPERATION_KEY,
        month_key_from_index(F.col("month") + 1).alias("sk_tempo"),
        "total",
    )
    delivered = (
        filter_dated_rows(feed, *OPERATION_KEY)
        .groupBy(*OPERATION_KEY, "sk_tempo")
        .count()
    )
    is_missing = F.isnull("count")
    return (
        expected.join(delivered, [*OPERATION_KEY, "sk_tempo"], "left")
        .groupBy("cnpj", "sk_tempo")
        .agg(
            F.count("*").alias("expected_reports"),
            F.count_if(is_missing).alias("missing_reports"),
            sum_or_zero(F.when(is_missing, F.col("total"))).alias("missing_acessos"),
        )
        .filter(F.col("missing_reports") > 0)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that a provider skipped in a municipality, and estimate their accesses."""
    return skipped_months(read_silver_rows(spark, data_dir))


def access_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly totals that spike or drop sharply relative to their rolling baseline."""
    return anomalies(read_silver_rows(spark, data_dir))


def outstanding_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers whose reports for the first month after the load are still incomplete."""
    return find_pending_reports(
        read_silver_rows(spark, data_dir), read_feed_rows(spark, data_dir)
    )
