"""A second, conformed star schema whose joins neither drop nor double-count accesses.

Its dimensions have one row per key: municipalities use their canonical name and providers are
versioned (SCD Type 2). Each dimension also has an all-null unknown member for unmatched rows.
Surrogate keys are hashes of the natural keys, so they are stable across loads.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.keys import safe_hash_key
from lagoa.functions.months import half_year, is_calendar_month, month_key, quarter
from lagoa.operators.joins import join_null_safe
from lagoa.operators.profile import union_all
from lagoa.plans.gold import TECHNOLOGY_ATTRIBUTES, access_star
from lagoa.plans.lake import Lake
from lagoa.plans.master_data import (
    canonical_geography,
    provider_history,
    is_valid_in_month,
)
from lagoa.plans.silver import read_bronze_rows, filter_dated_rows, load_silver
from lagoa.session import run_concurrently

CONFORMED_FACT = "conformed_acessos"

_DEGENERATE_DIMENSIONS = ("tipo_pessoa", "tipo_produto")


class BrokenStar(RuntimeError):
    """Raised when the stored star fails referential integrity or does not reconcile with silver."""


class _Dimension(NamedTuple):
    table: str
    key: str
    natural_key: Sequence[str]

    def key_value(self) -> Column:
        return safe_hash_key(*self.natural_key).alias(self.key)


_MONTH = _Dimension("conformed_tempo", "tempo_key", ["sk_tempo"])
_GEOGRAPHY = _Dimension("conformed_geo", "geo_key", ["codigo_ibge"])
_PROVIDER = _Dimension("conformed_empresa", "empresa_key", ["cnpj", "valid_from"])
_TECHNOLOGY = _Dimension(
    "conformed_tecnologia", "tecnologia_key", TECHNOLOGY_ATTRIBUTES
)
_DIMENSIONS = (_MONTH, _GEOGRAPHY, _PROVIDER, _TECHNOLOGY)


def load_conformed_star(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the four conformed dimensions and their fact table in gold, then verify them."""
    months = filter_dated_rows(silver).select("sk_tempo", "ano", "mes").distinct()
    calendar_cols = {
        "trimestre": quarter(F.col("mes")),
        "semestre": half_year(F.col("mes")),
    }
    members = (
        months.withColumns(calendar_cols),
        canonical_geography(silver).drop("spellings", "states"),
        provider_history(silver),
        silver.select(*TECHNOLOGY_ATTRIBUTES).dropna("all").distinct(),
    )
    writes = (
        partial(
            lake.gold(dimension.table).overwrite, _add_unknown_member(df, dimension)
        )
        for dimension, df in zip(_DIMENSIONS, members)
    )
    run_concurrently(lake.spark, writes)
    lake.gold(CONFORMED_FACT).overwrite(
        _build_fact(silver, lake.gold(_PROVIDER.table).read())
    )
    verify_conformed_star(lake, silver)


def verify_conformed_star(lake: Lake, silver: DataFrame) -> None:
    """Raise `BrokenStar` unless each key has exactly one member and totals match silver."""
    fact = lake.gold(CONFORMED_FACT).read()
    keys = [dimension.key for dimension in _DIMENSIONS]
    fact_keys = fact.unpivot([], keys, "name", "key").withColumn("members", F.lit(0))
    dim_keys = (
        lake.gold(table)
        .read()
        .select(F.lit(key), key, F.lit(1))
        .toDF(*fact_keys.columns)
        for table, key, _ in _DIMENSIONS
    )
    member_counts = (
        union_all([fact_keys, *dim_keys])
        .groupBy("name", "key")
        .agg(F.sum("members").alias("members"))
    )
    violation, actual, expected = run_concurrently(
        lake.spark,
        [
            member_counts.filter(F.col("members") != 1).first,
            fact.agg(F.zeroifnull(F.sum("row_count")), F.sum("total_acessos")).first,
            silver.agg(F.count("*"), F.sum("acessos")).first,
        ],
    )
    if violation:
        raise BrokenStar(
            f"{violation.name} {violation.key} has {violation.members} members"
        )
    if actual != expected:
        raise BrokenStar(
            f"rows and accesses are {tuple(actual)}, but {tuple(expected)} in silver"
        )


def read_denormalized_fact(lake: Lake) -> DataFrame:
    """Read the fact table joined to its four dimensions."""
    return reduce(
        lambda df, dimension: df.join(lake.gold(dimension.table).read(), dimension.key),
        _DIMENSIONS,
        lake.gold(CONFORMED_FACT).read(),
    )


def _add_unknown_member(members: DataFrame, dimension: _Dimension) -> DataFrame:
    unknown = members.sparkSession.range(1, numPartitions=1).drop("id")
    return members.unionByName(unknown, allowMissingColumns=True).select(
        dimension.key_value(), "*"
    )


def _build_fact(silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Build the fact, aggregating before the provider join as cnpj and month fix the version."""
    has_valid_month = is_calendar_month(F.col("ano"), F.col("mes"))
    measures = {"row_count": F.count("*"), **access_star().measures}
    groups = silver.groupBy(
        F.when(has_valid_month, month_key(F.col("ano"), F.col("mes"))).alias(
            "sk_tempo"
        ),
        F.when(has_valid_month, F.col("cnpj")).alias("cnpj"),
        _GEOGRAPHY.key_value(),
        _TECHNOLOGY.key_value(),
        *_DEGENERATE_DIMENSIONS,
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    versions = providers.select("cnpj", "valid_from", "valid_to")
    return join_null_safe(
        groups, versions, ["cnpj"], "left", is_valid_in_month(F.col("sk_tempo"))
    ).select(
        _MONTH.key_value(),
        _GEOGRAPHY.key,
        _PROVIDER.key_value(),
        _TECHNOLOGY.key,
        *_DEGENERATE_DIMENSIONS,
        *measures,
    )


def gold_conformed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and the conformed star, and return the fact table joined to its dimensions."""
    lake = Lake.scratch(spark)
    load_conformed_star(
        lake, load_silver(lake, read_bronze_rows(spark, data_dir)).read()
    )
    return read_denormalized_fact(lake).select(
        *("sk_tempo", "codigo_ibge", "municipio", "uf", "regiao"),
        *("cnpj", "version_no", "grupo_economico", "porte_prestadora"),
        *TECHNOLOGY_ATTRIBUTES,
        *_DEGENERATE_DIMENSIONS,
        "row_count",
        *access_star().measures,
    )
