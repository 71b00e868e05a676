"""Conform raw bronze strings to typed silver rows. Conforming is a projection (no join or shuffle)."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.keys import all_not_null
from lagoa.functions.months import (
    is_calendar_month,
    is_month,
    is_report_year,
    month_key,
)
from lagoa.functions.numbers import parse_decimal_comma, parse_int
from lagoa.functions.text import lookup_group, is_n_digits, quoted
from lagoa.model import CNPJ_DIGITS, IBGE_DIGITS, REGION_STATES
from lagoa.operators.computed import mark_expensive, where_computed
from lagoa.plans.lake import MONTH, Lake
from lagoa.session import built_once, run_concurrently
from lagoa.sources.datasets import open_dataset
from lagoa.sources.tables import TableProperties, Table

INVALID_ROWS = "invalid_rows"


@built_once
def typed_numbers(thousands_separator: str | None = None) -> Mapping[str, Column]:
    """Return the expressions that parse each numeric column from its bronze string."""
    return {
        "ano": parse_int(F.col("ano")),
        "mes": parse_int(F.col("mes")),
        "velocidade": parse_decimal_comma(F.col("velocidade"), thousands_separator),
        "acessos": parse_int(F.col("acessos")),
    }


@built_once
def region() -> Column:
    """Look up the region for the state code in `uf`; null if there is no exact match."""
    return lookup_group(F.col("uf"), REGION_STATES)


def conform(bronze: DataFrame, thousands_separator: str | None = None) -> DataFrame:
    """Parse the numeric columns and add the region, preserving all rows and other columns."""
    other_columns = (
        quoted(name) for name in bronze.columns if name not in ("uf", "regiao")
    )
    typed_df = bronze.withColumns(
        {**typed_numbers(thousands_separator), "regiao": region()}
    )
    return typed_df.selectExpr("uf", *other_columns, "regiao")


def split_by_validity(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into valid and invalid rows, listing the latter's failures in `broken_rules`."""
    numeric_columns = typed_numbers()
    checks = {
        "ano": is_report_year(numeric_columns["ano"]),
        "mes": is_month(numeric_columns["mes"]),
        "uf": region().isNotNull(),
        "codigo_ibge": is_n_digits(F.col("codigo_ibge"), IBGE_DIGITS),
        "cnpj": is_n_digits(F.col("cnpj"), CNPJ_DIGITS),
        "tecnologia": F.isnotnull("tecnologia"),
        "acessos": numeric_columns["acessos"] >= 0,
    }
    passed = {rule: check.eqNullSafe(True) for rule, check in checks.items()}
    is_valid = reduce(and_, passed.values())
    broken_rules = F.array_compact(
        F.array(*(F.when(~ok, rule) for rule, ok in passed.items()))
    )
    return bronze.filter(is_valid), bronze.filter(~is_valid).withColumn(
        "broken_rules", broken_rules
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add `MONTH` to typed rows. Invalid dates map to 0, so there are at most 1,201 partitions."""
    year, month = F.col("ano"), F.col("mes")
    return df.withColumn(
        MONTH,
        F.when(is_calendar_month(year, month), month_key(year, month)).otherwise(0),
    )


def filter_dated_rows(df: DataFrame, *required: str) -> DataFrame:
    """Keep typed rows with a valid month, added as sk_tempo, and no nulls in `required` columns.

    If the table is partitioned by month, downstream filters on sk_tempo get partition pruning.
    """
    if MONTH in df.columns:
        valid_df = df.filter(all_not_null(*required) & (F.col(MONTH) > 0))
        return valid_df.withColumn("sk_tempo", F.col(MONTH))
    year, month = F.col("ano"), F.col("mes")
    valid_df = where_computed(
        df.filter(all_not_null(*required)), is_calendar_month(year, month)
    )
    return valid_df.withColumn("sk_tempo", month_key(year, month))


def filter_active_rows(df: DataFrame) -> DataFrame:
    """Keep typed rows that report at least one access."""
    return where_computed(df, F.col("acessos") > 0)


def load_silver(
    lake: Lake,
    bronze: DataFrame,
    thousands_separator: str | None = None,
    strict: bool = False,
    by_month: bool = False,
    notes: TableProperties | None = None,
) -> Table:
    """Overwrite the silver table with the conformed `bronze` rows.

    A `strict` load quarantines rows that fail validation. `by_month` partitions the table by month
    so that later deliveries can overwrite individual partitions.
    """
    silver = lake.silver()
    writes = []
    if strict:
        bronze, invalid_df = split_by_validity(bronze)
        writes.append(
            partial(lake.quarantine(INVALID_ROWS).overwrite, invalid_df, notes=notes)
        )
    conformed_df = conform(bronze, thousands_separator)
    if by_month:
        writes.append(partial(silver.overwrite, with_month(conformed_df), MONTH, notes))
    else:
        writes.append(partial(silver.overwrite, conformed_df, notes=notes))
    run_concurrently(lake.spark, writes)
    return silver


def read_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dataset(spark, data_dir, "acessos_bronze")


def read_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the bronze dataset on read, so a job parses only the columns it uses."""
    return mark_expensive(conform(read_bronze_rows(spark, data_dir)), "ano")


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform bronze into the silver table and return the stored rows."""
    return load_silver(Lake.scratch(spark), read_bronze_rows(spark, data_dir)).read()


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in strict mode and return the quarantined rows with the rules they failed."""
    lake = Lake.scratch(spark)
    load_silver(lake, read_bronze_rows(spark, data_dir), strict=True)
    return lake.quarantine(INVALID_ROWS).read()


def speed_thousands_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver with '.' as the thousands separator and report the effect per raw speed value."""
    bronze = read_bronze_rows(spark, data_dir)
    load_silver(Lake.scratch(spark), bronze, thousands_separator=".")
    raw_value = F.col("raw_value")
    return (
        bronze.filter(F.isnotnull("velocidade"))
        .groupBy(F.col("velocidade").alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain_speed", parse_decimal_comma(raw_value))
        .withColumn(
            "repaired_speed", parse_decimal_comma(raw_value, thousands_separator=".")
        )
        .withColumn("changed", ~F.equal_null("plain_speed", "repaired_speed"))
    )


def overwrite_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an all-string table in place to a typed, year-partitioned one; aggregate by year."""
    table = Lake.scratch(spark).silver().overwrite(read_bronze_rows(spark, data_dir))
    table.overwrite(conform(table.read()), partition_by="ano")
    return (
        Table(spark, table.path)
        .read()
        .groupBy("ano")
        .agg(
            F.count("*").alias("row_count"),
            F.count("regiao").alias("with_regiao"),
            F.sum("acessos").alias("total_acessos"),
            F.max("velocidade").alias("top_speed"),
        )
    )
