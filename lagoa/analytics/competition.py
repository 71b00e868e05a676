"""Market concentration and market leadership per municipality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.analytics.holdings import aggregate_operation_totals
from lagoa.functions.numbers import sum_or_zero
from lagoa.model import SMALL_PROVIDER
from lagoa.operators.ranking import top_n_per_key
from lagoa.operators.sequences import find_runs
from lagoa.plans.silver import read_silver_rows
from lagoa.sources.workspace import materialize

_MARKET_KEY = ["codigo_ibge", "sk_tempo"]


def concentration(silver: DataFrame) -> DataFrame:
    """Compute market concentration metrics per municipality and month.

    Includes provider count, Herfindahl-Hirschman index, top-three share and small-provider share.
    """
    small_accesses = F.when(
        F.col("porte_prestadora") == SMALL_PROVIDER, F.col("acessos")
    )
    providers = aggregate_operation_totals(
        silver, sum_or_zero(small_accesses).alias("small")
    )
    providers = materialize(
        providers.select(*_MARKET_KEY, "total", "small"), "holdings"
    )
    market_total = F.sum("total")
    markets = providers.groupBy(*_MARKET_KEY).agg(
        F.count("*").alias("providers"),
        market_total.alias("total_acessos"),
        (F.sum(F.col("total") ** 2) / market_total**2 * 10_000).alias("hhi"),
        (F.sum("small") / market_total).alias("small_share"),
    )
    top3_totals = (
        top_n_per_key(providers, _MARKET_KEY, [F.desc("total")], count=3)
        .groupBy(*_MARKET_KEY)
        .agg(market_total.alias("top3"))
    )
    top3_share = (F.col("top3") / F.col("total_acessos")).alias("top3_share")
    return markets.join(top3_totals, _MARKET_KEY).select(
        *_MARKET_KEY, "providers", "total_acessos", "hhi", top3_share, "small_share"
    )


def leader_spells(silver: DataFrame) -> DataFrame:
    """Return each run of reported months in which a municipality has the same largest provider."""
    leaders = top_n_per_key(
        aggregate_operation_totals(silver), _MARKET_KEY, [F.desc("total"), "cnpj"]
    )
    run_window = Window.partitionBy("codigo_ibge").orderBy("run_no")
    return find_runs(leaders, ["codigo_ibge"], "sk_tempo", ["cnpj"]).select(
        "codigo_ibge",
        F.col("first").alias("first_month"),
        F.col("last").alias("last_month"),
        "cnpj",
        F.lag("cnpj").over(run_window).alias("previous_cnpj"),
        F.col("length").cast("int").alias("months_led"),
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration for every municipality and month."""
    return concentration(read_silver_rows(spark, data_dir))


def market_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes of market leader in each municipality."""
    return leader_spells(read_silver_rows(spark, data_dir))
