"""Predict the probability that a provider is about to stop serving a municipality.

Every earlier month of every operation is a training example, as long as its label was already
known in the month being scored. Features use no future data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import (
    OPERATION_KEY,
    aggregate_operation_totals,
    monthly_window,
)
from lagoa.functions.arrays import median
from lagoa.functions.months import month_index
from lagoa.functions.text import is_n_digits
from lagoa.model import CNPJ_DIGITS, SMALL_PROVIDER
from lagoa.operators.logistic import fit_logistic
from lagoa.plans.silver import read_silver_rows
from lagoa.sources.workspace import materialize

SCORED_MONTH = 202506

# An operation is labelled as exited if it reports no accesses four to six months ahead.
EXIT_WINDOW = (4, 6)

# Maps each feature to its maximum level.
_FEATURES = {
    "recent_drop": 10,
    "lasting_drop": 10,
    "steady_drop": 10,
    "tenure": 4,
    "size": 5,
    "small_provider": 1,
    "skipped_last_month": 1,
    "malformed_id": 1,
}


def exit_risks(silver: DataFrame, scored_month: int = SCORED_MONTH) -> DataFrame:
    """Return the `risk` score and `exited` label of each operation reported in `scored_month`."""
    months_ago = month_index(F.lit(scored_month)) - F.col("month")
    outcome_known = months_ago >= EXIT_WINDOW[1]
    examples = materialize(
        _build_examples(silver).filter(outcome_known | (months_ago == 0)), "examples"
    )
    risk = fit_logistic(examples.filter(outcome_known), _FEATURES, "exited")
    return examples.filter(months_ago == 0).select(
        *OPERATION_KEY, risk.alias("risk"), "exited"
    )


def _build_examples(silver: DataFrame) -> DataFrame:
    window = monthly_window(*OPERATION_KEY)

    def collect_totals(start: int, end: int) -> Column:
        return F.collect_list("total").over(window.rangeBetween(start, end))

    def score_decline(before: Column, after: Column) -> Column:
        """Return the decline from `before` to `after` in log-scale steps of about ten percent."""
        return F.coalesce(F.log(before / after) * 10 + 0.5, F.lit(0.0))

    is_small = F.bool_or(F.col("porte_prestadora") == SMALL_PROVIDER).alias(
        "small_provider"
    )
    windowed = aggregate_operation_totals(silver, is_small).withColumns(
        {
            "previous": collect_totals(-3, -1),
            "latest": collect_totals(-2, 0),
            "earlier": collect_totals(-8, -3),
            "reports": F.row_number().over(window),
            "silence": F.col("month") - F.lag("month").over(window),
            "exited": F.count("*").over(window.rangeBetween(*EXIT_WINDOW)) == 0,
        }
    )
    return windowed.select(
        *OPERATION_KEY,
        "month",
        "exited",
        "small_provider",
        score_decline(median(F.col("previous")), F.col("total")).alias("recent_drop"),
        score_decline(median(F.col("earlier")), median(F.col("latest"))).alias(
            "lasting_drop"
        ),
        F.log2("reports").alias("tenure"),
        F.log(4.0, "total").alias("size"),
        (F.col("silence") > 1).alias("skipped_last_month"),
        (~is_n_digits(F.col("cnpj"), CNPJ_DIGITS)).alias("malformed_id"),
    ).withColumn("steady_drop", F.least("recent_drop", "lasting_drop"))


def market_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score operations reported in June 2025 for the risk of exiting by the end of the year."""
    return exit_risks(read_silver_rows(spark, data_dir))
