"""Cluster municipalities by their mix of access media."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.numbers import sum_or_zero
from lagoa.model import ACCESS_MEDIA
from lagoa.plans.silver import filter_active_rows, read_silver_rows
from lagoa.sources.workspace import materialize

NUM_SEGMENTS = 5


def compute_media_shares(silver: DataFrame) -> DataFrame:
    """Compute each municipality's `mix`: its all-time access share for each of `ACCESS_MEDIA`."""
    medium = F.col("meio_de_acesso")
    accesses = F.col("acessos")
    shares = (
        sum_or_zero(F.when(medium == name, accesses)) / F.sum(accesses)
        for name in ACCESS_MEDIA
    )
    return (
        filter_active_rows(
            silver.filter(F.isnotnull("codigo_ibge") & medium.isin(*ACCESS_MEDIA))
        )
        .groupBy("codigo_ibge")
        .agg(F.array(*shares).alias("mix"))
    )


def media_segments(
    silver: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each municipality's `mix` and the `segment` assigned by k-means."""
    media_shares = materialize(compute_media_shares(silver), "mixes")
    if media_shares.isEmpty():
        return media_shares.withColumn("segment", F.lit(0))
    features = media_shares.withColumn("features", array_to_vector(F.col("mix")))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five segments by their mix of access media."""
    return media_segments(read_silver_rows(spark, data_dir))
