"""Dimensions with one row per key, or per key and validity period, for joins without fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.functions.numbers import sum_or_zero
from lagoa.model import CNPJ_DIGITS, PROVIDER_ATTRIBUTES
from lagoa.operators.joins import join_null_safe
from lagoa.operators.ranking import top_n_per_key
from lagoa.operators.sequences import find_runs
from lagoa.plans.deliveries import read_feed_rows, deduplicate_lines
from lagoa.plans.lake import Lake
from lagoa.plans.silver import filter_dated_rows, region, read_silver_rows
from lagoa.sources.tables import Table
from lagoa.sources.workspace import materialize

CURRENT_PROVIDERS = "dim_empresa_current"
PROVIDER_HISTORY = "dim_empresa_history"
CANONICAL_GEOGRAPHY = "dim_geo_canonical"


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return each provider's `last_month` and its most frequent attributes in that month."""
    latest = top_n_per_key(
        _count_provider_attributes(rows),
        ["cnpj"],
        [F.desc("sk_tempo"), *_most_frequent_first()],
    )
    return latest.select(
        "cnpj", *PROVIDER_ATTRIBUTES, F.col("sk_tempo").alias("last_month")
    )


def upsert_providers(table: Table, updates: DataFrame) -> Table:
    """Upsert `updates` into the provider table, ignoring any older than the stored row.

    `merge_action` records what this merge did to each row. If either side has a duplicate cnpj,
    the write fails and the table is left unchanged.
    """
    columns = ["cnpj", *PROVIDER_ATTRIBUTES, "last_month"]
    existing = table.read().select(*columns, F.lit(False).alias("incoming"))
    combined = existing.unionByName(
        updates.select(*columns, F.lit(True).alias("incoming"))
    )
    merged = combined.groupBy("cnpj").agg(
        F.max(F.struct("last_month", "incoming", *PROVIDER_ATTRIBUTES)).alias("winner"),
        F.count_if(~F.col("incoming")).alias("stored_rows"),
        F.count_if("incoming").alias("incoming_rows"),
    )
    is_duplicate_key = F.greatest("stored_rows", "incoming_rows") > 1
    action = (
        F.when(
            is_duplicate_key,
            F.raise_error(F.concat(F.lit("cnpj is not unique: "), "cnpj")),
        )
        .when(F.col("stored_rows") == 0, "inserted")
        .when(F.col("winner.incoming"), "replaced")
        .otherwise("kept")
    )
    rows = merged.select("cnpj", "winner.*", action.alias("merge_action"))
    return table.overwrite(rows.select(*columns, "merge_action"))


def provider_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 provider history.

    A new version starts when the most frequent monthly attributes change. `valid_to` is exclusive.
    """
    monthly = top_n_per_key(
        _count_provider_attributes(silver), ["cnpj", "sk_tempo"], _most_frequent_first()
    )
    return find_runs(monthly, ["cnpj"], "sk_tempo", PROVIDER_ATTRIBUTES).select(
        "cnpj",
        F.col("run_no").alias("version_no"),
        *PROVIDER_ATTRIBUTES,
        F.col("first").alias("valid_from"),
        F.lead("first")
        .over(Window.partitionBy("cnpj").orderBy("run_no"))
        .alias("valid_to"),
    )


def is_valid_in_month(month: Column) -> Column:
    """Return whether a `provider_history` version is valid in `month`."""
    return (F.col("valid_from") <= month) & (
        F.isnull("valid_to") | (month < F.col("valid_to"))
    )


def totals_by_owner(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Sum monthly accesses by each provider's point-in-time economic group and size.

    Each provider-month matches exactly one history version, so nothing is double-counted and an
    acquisition reassigns accesses only from its effective month onward.
    """
    monthly_totals = (
        filter_dated_rows(silver, "cnpj")
        .groupBy("cnpj", "sk_tempo")
        .agg(sum_or_zero("acessos").alias("total"))
    )
    return (
        join_null_safe(
            monthly_totals,
            history,
            ["cnpj"],
            condition=is_valid_in_month(F.col("sk_tempo")),
        )
        .groupBy("sk_tempo", "grupo_economico", "porte_prestadora")
        .agg(F.count("*").alias("providers"), F.sum("total").alias("total_acessos"))
    )


def miswritten_ids(silver: DataFrame) -> DataFrame:
    """Return each cnpj that is not exactly 14 digits, with a proposed fix and the affected totals.

    `repaired_cnpj` strips non-digits and restores leading zeros; it is null if there are no digits
    or too many. `confirmed` is true if other rows already use that id, so the fix is safe to apply.
    """
    digits = F.regexp_replace("cnpj", "[^0-9]", "")
    repaired = F.when(
        F.length(digits).between(1, CNPJ_DIGITS), F.lpad(digits, CNPJ_DIGITS, "0")
    )
    ids = materialize(
        silver.filter(F.isnotnull("cnpj"))
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("acessos").alias("total_acessos"),
        )
        .select("cnpj", repaired.alias("repaired_cnpj"), "row_count", "total_acessos"),
        "ids",
    )
    is_well_formed = F.equal_null("cnpj", "repaired_cnpj")
    valid_ids = ids.filter(is_well_formed).select(
        "repaired_cnpj", F.lit(True).alias("confirmed")
    )
    malformed_ids = join_null_safe(
        ids.filter(~is_well_formed), valid_ids, ["repaired_cnpj"], "left"
    )
    return malformed_ids.fillna({"confirmed": False})


def canonical_geography(silver: DataFrame) -> DataFrame:
    """Return each municipality with its most frequent name and most frequent valid state."""
    value_counts = (
        silver.filter(F.isnotnull("codigo_ibge"))
        .groupBy("codigo_ibge", "municipio", "uf")
        .count()
        .withColumn("uf", F.when(region().isNotNull(), F.col("uf")))
        .unpivot(["codigo_ibge", "count"], ["municipio", "uf"], "attribute", "value")
        .groupBy("codigo_ibge", "attribute", "value")
        .agg(F.sum("count").alias("votes"))
    )

    def has_value_for(attribute: str) -> Column:
        return (F.col("attribute") == attribute) & F.isnotnull("value")

    def most_frequent_value(attribute: str) -> Column:
        sort_key = F.when(has_value_for(attribute), F.struct(-F.col("votes"), "value"))
        return F.min(sort_key)["value"].alias(attribute)

    return (
        value_counts.groupBy("codigo_ibge")
        .agg(
            most_frequent_value("municipio"),
            most_frequent_value("uf"),
            F.count_if(has_value_for("municipio")).alias("spellings"),
            F.count_if(has_value_for("uf")).alias("states"),
        )
        .select(
            "codigo_ibge",
            "municipio",
            "uf",
            region().alias("regiao"),
            "spellings",
            "states",
        )
    )


def _count_provider_attributes(rows: DataFrame) -> DataFrame:
    return (
        filter_dated_rows(rows, "cnpj")
        .groupBy("cnpj", "sk_tempo", *PROVIDER_ATTRIBUTES)
        .count()
    )


def _most_frequent_first() -> list[Column]:
    return [F.desc("count"), *map(F.asc_nulls_last, PROVIDER_ATTRIBUTES)]


def dim_empresa_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current row per provider, then upsert updates from the delivery feed."""
    table = Lake.scratch(spark).gold(CURRENT_PROVIDERS)
    table.overwrite(latest_versions(read_silver_rows(spark, data_dir)))
    feed_rows = deduplicate_lines(
        read_feed_rows(spark, data_dir), "cnpj", "ano", "mes", *PROVIDER_ATTRIBUTES
    )
    return upsert_providers(table, latest_versions(feed_rows)).read()


def dim_empresa_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each provider's name, owner and size as non-overlapping SCD Type 2 versions."""
    history = provider_history(read_silver_rows(spark, data_dir))
    return Lake.scratch(spark).gold(PROVIDER_HISTORY).overwrite(history).read()


def dim_geo_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one geography row per municipality, resolving conflicting spellings and states."""
    geography = canonical_geography(read_silver_rows(spark, data_dir))
    return Lake.scratch(spark).gold(CANONICAL_GEOGRAPHY).overwrite(geography).read()


def accesses_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider history and return monthly totals by point-in-time owner."""
    silver = read_silver_rows(spark, data_dir)
    history = (
        Lake.scratch(spark).gold(PROVIDER_HISTORY).overwrite(provider_history(silver))
    )
    return totals_by_owner(silver, history.read())


def provider_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose fixes for punctuated or unpadded provider ids, which duplicate providers in gold."""
    return miswritten_ids(read_silver_rows(spark, data_dir))
