"""Entity resolution: match provider ids by similar names or overlapping service areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import OPERATION_KEY
from lagoa.functions.keys import all_not_null
from lagoa.operators.edit_distance import find_similar_texts
from lagoa.operators.joins import join_tiled
from lagoa.operators.set_similarity import find_similar_sets
from lagoa.plans.silver import read_bronze_rows
from lagoa.sources.workspace import materialize


def similar_names(rows: DataFrame) -> DataFrame:
    """Return provider pairs whose trimmed, lowercased names are within an edit distance of two.

    Names are deduplicated first, so each is compared once however many providers and rows use it.
    """
    names = materialize(
        rows.filter(all_not_null("cnpj") & (F.trim("empresa") != ""))
        .select("cnpj", F.lower(F.trim("empresa")).alias("text"))
        .distinct(),
        "names",
    )
    similar_pairs = find_similar_texts(names.select("text").distinct())
    fuzzy_matches = names.join(similar_pairs, F.col("text") == F.col("text_a")).select(
        F.col("cnpj").alias("other"), F.col("text_b").alias("text"), "distance"
    )
    exact_matches = names.select(
        F.col("cnpj").alias("other"), "text", F.lit(0).alias("distance")
    )
    return (
        join_tiled(
            names, exact_matches.unionByName(fuzzy_matches), "text", tile_by="cnpj"
        )
        .filter(F.col("cnpj") != F.col("other"))
        .groupBy(
            F.least("cnpj", "other").alias("cnpj_a"),
            F.greatest("cnpj", "other").alias("cnpj_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def similar_footprints(rows: DataFrame) -> DataFrame:
    """Return provider pairs whose municipality sets have a Jaccard similarity of at least 0.5.

    Only providers serving three or more municipalities are compared.
    """
    footprints = (
        rows.filter(all_not_null(*OPERATION_KEY)).select(*OPERATION_KEY).distinct()
    )
    pairs = find_similar_sets(footprints.toDF("owner", "item"))
    return pairs.withColumnsRenamed({"owner_a": "cnpj_a", "owner_b": "cnpj_b"})


def provider_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider ids with near-identical names, which suggest mistyped ids or branches."""
    return similar_names(read_bronze_rows(spark, data_dir))


def approx_similar_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with similar service areas, which may be competitors or the same business."""
    return similar_footprints(read_bronze_rows(spark, data_dir))
