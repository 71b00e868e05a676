"""Repartition small inputs before steps whose cost Spark cannot estimate from data size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for uncoalesced shuffles: as configured, or one per core."""
    spark = df.sparkSession
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    return int(configured or spark.sparkContext.defaultParallelism)


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute rows across all shuffle partitions before a step with high fan-out.

    The keys are hashed first. Spark would otherwise optimize away this shuffle after an aggregation
    on the same keys, and then coalesce that aggregation's small result into one task.
    """
    return df.repartition(get_shuffle_partitions(df), F.xxhash64(*keys))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to process expensive rows in parallel."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
