"""Access totals per provider, municipality and month, shared by the market analyses."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lagoa.functions.months import month_index
from lagoa.plans.silver import filter_dated_rows, filter_active_rows

# Identifies an operation: one provider in one municipality.
OPERATION_KEY = ("cnpj", "codigo_ibge")


def aggregate_monthly_totals(
    silver: DataFrame, keys: tuple[str, ...], *measures: Column
) -> DataFrame:
    """Sum positive accesses into `total` per key and month, along with any extra `measures`.

    Rows with a null key column or an invalid month are excluded. The month is returned both as
    `sk_tempo` and as the sequential index `month`.
    """
    return (
        filter_active_rows(filter_dated_rows(silver, *keys))
        .groupBy(*keys, "sk_tempo")
        .agg(F.sum("acessos").alias("total"), *measures)
        .withColumn("month", month_index(F.col("sk_tempo")))
    )


def aggregate_operation_totals(silver: DataFrame, *measures: Column) -> DataFrame:
    return aggregate_monthly_totals(silver, OPERATION_KEY, *measures)


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window over monthly totals, partitioned by `keys` and ordered by month.

    Each partition has at most one row per calendar month, so its size is bounded even for hot keys.
    """
    return Window.partitionBy(*keys).orderBy("month")
