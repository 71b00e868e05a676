"""Gold layer: the access fact table and its date, geography, provider and technology dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.keys import hash_key, year_month_key
from lagoa.functions.months import half_year, quarter
from lagoa.model import PROVIDER_ATTRIBUTES, SILVER_COLUMNS
from lagoa.operators.star import Dimension, Star, write_dimensions, write_fact
from lagoa.plans.lake import Lake
from lagoa.plans.silver import read_bronze_rows, load_silver, read_silver_rows
from lagoa.session import built_once
from lagoa.sources.tables import Table

FACT = "fato_acessos"
DIMENSIONS = ("dim_tempo", "dim_geo", "dim_empresa", "dim_tecnologia")

TECHNOLOGY_ATTRIBUTES = ("tecnologia", "meio_de_acesso", "faixa_velocidade")

# The fact table aggregates across the speeds in a band and across municipality name variants.
_NON_GRAIN_COLUMNS = ("municipio", "velocidade", "acessos")


@built_once
def access_star() -> Star:
    """Return the star schema definition for the gold tables.

    Dimensions retain every spelling and version in the source, so their keys may not be unique.
    `lagoa.plans.audits` measures the resulting join fan-out in the fact table.
    """
    year, month = F.col("ano"), F.col("mes")
    calendar = Dimension(
        name="dim_tempo",
        key="sk_tempo",
        attributes=("ano", "mes"),
        required=("ano", "mes"),
        derived={
            "trimestre": quarter(month),
            "semestre": half_year(month),
            "sk_tempo": year_month_key(year, month),
        },
    )
    geography = Dimension(
        name="dim_geo",
        key="codigo_ibge",
        attributes=("codigo_ibge", "municipio", "uf", "regiao"),
        required=("uf",),
    )
    provider = Dimension(
        name="dim_empresa",
        key="cnpj",
        attributes=("cnpj", *PROVIDER_ATTRIBUTES),
        required=("cnpj",),
    )
    technology = Dimension(
        name="dim_tecnologia",
        key="sk_tecnologia",
        attributes=TECHNOLOGY_ATTRIBUTES,
        required=("tecnologia",),
        derived={"sk_tecnologia": hash_key(*TECHNOLOGY_ATTRIBUTES)},
    )
    dimensions = (calendar, geography, provider, technology)
    return Star(
        name=FACT,
        dimensions=dimensions,
        grain=[name for name in SILVER_COLUMNS if name not in _NON_GRAIN_COLUMNS],
        columns=[
            *(dimension.key for dimension in dimensions),
            "tipo_pessoa",
            "tipo_produto",
        ],
        measures={
            "total_acessos": F.sum("acessos"),
            "velocidade_media": F.round(F.avg("velocidade"), 2),
            "velocidade_minima": F.round(F.min("velocidade"), 2),
            "velocidade_maxima": F.round(F.max("velocidade"), 2),
        },
    )


def load_gold(lake: Lake, silver: DataFrame, unique: bool = False) -> Table:
    """Overwrite the four dimensions, then overwrite and return the fact table.

    By default, duplicate dimension keys fan out fact rows, as in a regular star join. With
    `unique`, each aggregated row is written once, so totals are never inflated.
    """
    star = access_star()
    write_dimensions(star, silver, lake.gold)
    return write_fact(star, silver, lake.gold, unique)


def dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each reported month with its quarter, half-year and key."""
    return _build_dimension(spark, data_dir, "dim_tempo")


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: each municipality name variant with its state and region."""
    return _build_dimension(spark, data_dir, "dim_geo")


def dim_empresa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension: each distinct name, economic group and size per cnpj."""
    return _build_dimension(spark, data_dir, "dim_empresa")


def dim_tecnologia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the technology dimension: each technology, medium and speed band, with a hash key."""
    return _build_dimension(spark, data_dir, "dim_tecnologia")


def fact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver to the fact grain, before dimension joins drop or duplicate any rows."""
    star = access_star()
    aggregated = star.groups(read_silver_rows(spark, data_dir), star.grain)
    return aggregated.select(*star.grain, *star.measures, "sk_tempo", "sk_tecnologia")


def fato_acessos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold; return the fact table, with fan-out from duplicate dimension keys."""
    lake = Lake.scratch(spark)
    return load_gold(
        lake, load_silver(lake, read_bronze_rows(spark, data_dir)).read()
    ).read()


def fato_acessos_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold; return a fact table in which no silver row is double-counted."""
    lake = Lake.scratch(spark)
    silver = load_silver(lake, read_bronze_rows(spark, data_dir)).read()
    return load_gold(lake, silver, unique=True).read()


def _build_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lake.scratch(spark)
    silver = load_silver(lake, read_bronze_rows(spark, data_dir)).read()
    write_dimensions(access_star(), silver, lake.gold, only=[name])
    return lake.gold(name).read()
