"""Graph analyses of corporate families, takeover chains and provider centrality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import OPERATION_KEY
from lagoa.functions.keys import all_not_null
from lagoa.functions.months import CALENDAR_MONTHS, month_index
from lagoa.model import NO_ECONOMIC_GROUP
from lagoa.operators.graphs import (
    bipartite_page_rank,
    connected_components,
    resolve_chains,
)
from lagoa.operators.joins import join_null_safe, join_tiled
from lagoa.operators.ranking import top_n_per_key
from lagoa.plans.silver import (
    read_bronze_rows,
    filter_dated_rows,
    filter_active_rows,
    read_silver_rows,
)
from lagoa.sources.workspace import materialize

CENTRALITY_ITERATIONS = 20
CENTRALITY_DAMPING = 0.85

_GROUP_COLUMN = "grupo_economico"


def corporate_families(rows: DataFrame) -> DataFrame:
    """Label each provider with the id (smallest cnpj) and size of its corporate family.

    Families are linked by shared economic groups. Connected components runs on the groups, which
    are far fewer than the providers: each provider adds edges from its first group in sort order
    to its other groups, and is assigned that group's component.
    """
    memberships = materialize(
        rows.filter(F.isnotnull("cnpj"))
        .select("cnpj", _economic_group_or_null().alias("b"))
        .distinct(),
        "memberships",
    )
    min_groups = memberships.groupBy("cnpj").agg(F.min("b").alias("a"))
    components = connected_components(join_null_safe(memberships, min_groups, ["cnpj"]))
    providers = join_null_safe(
        min_groups, components.toDF("a", "component"), ["a"], "left"
    ).select(
        "cnpj",
        F.coalesce("component", "a").alias("component"),
        F.when(F.isnull("a"), F.col("cnpj")).alias("alone"),
    )
    family_key = ["component", "alone"]
    families = providers.groupBy(*family_key).agg(
        F.min("cnpj").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_null_safe(providers, families, family_key).drop(*family_key)


def succession_chains(silver: DataFrame) -> DataFrame:
    """Return each group's direct successor and the final group in its succession chain.

    The successor is the group under which the most providers from this group's last month report
    in the following month.
    """
    memberships = materialize(
        filter_dated_rows(silver, "cnpj")
        .filter(_economic_group_or_null().isNotNull())
        .select(_GROUP_COLUMN, "cnpj", month_index(F.col("sk_tempo")).alias("month"))
        .distinct(),
        "memberships",
    )
    last_months = memberships.groupBy(_GROUP_COLUMN).agg(F.max("month").alias("month"))

    def build_join_key(month: Column) -> Column:
        return F.struct("cnpj", month.alias("month")).alias("provider_month")

    outgoing = join_null_safe(
        memberships, last_months, [_GROUP_COLUMN, "month"], "left_semi"
    )
    outgoing = outgoing.select(build_join_key(F.col("month") + 1), _GROUP_COLUMN)
    incoming = memberships.select(
        build_join_key(F.col("month")), F.col(_GROUP_COLUMN).alias("successor")
    )
    transitions = join_tiled(
        outgoing, incoming, "provider_month", tile_by=_GROUP_COLUMN
    )
    transitions = transitions.groupBy(_GROUP_COLUMN, "successor").count()
    successors = top_n_per_key(
        transitions, [_GROUP_COLUMN], [F.desc("count"), "successor"]
    )
    edges = last_months.join(successors, _GROUP_COLUMN, "left").select(
        _GROUP_COLUMN, "successor"
    )
    chains = resolve_chains(edges, _GROUP_COLUMN, "successor", max_hops=CALENDAR_MONTHS)
    return chains.withColumnRenamed("end", "final_group")


def centrality(silver: DataFrame, iterations: int = CENTRALITY_ITERATIONS) -> DataFrame:
    """Compute each provider's PageRank in the provider-municipality graph, weighted by accesses."""
    edges = (
        filter_active_rows(silver.filter(all_not_null(*OPERATION_KEY)))
        .groupBy(*OPERATION_KEY)
        .agg(F.sum("acessos").alias("weight"))
    )
    scores = bipartite_page_rank(
        edges, *OPERATION_KEY, "weight", iterations, CENTRALITY_DAMPING
    )
    return scores.withColumnRenamed("degree", "municipalities")


def _economic_group_or_null() -> Column:
    return F.nullif(_GROUP_COLUMN, F.lit(NO_ECONOMIC_GROUP))


def economic_group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into families, linked transitively by current or past group membership."""
    return corporate_families(read_bronze_rows(spark, data_dir))


def group_succession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each inactive group to its final successor by following the chain of takeovers."""
    return succession_chains(read_silver_rows(spark, data_dir))


def provider_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's centrality in the provider-municipality graph."""
    return centrality(read_silver_rows(spark, data_dir))
