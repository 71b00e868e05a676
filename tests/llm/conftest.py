import pytest

from lagoa.session import scoped_defaults
from lagoa.sources.workspace import materialize


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three partitions to keep the many small shuffles cheap while still splitting the data."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def fullest_ranges(spark, monkeypatch):
    """Record the skew of each running total in a test: the share of rows in its largest range."""
    max_range_shares = []

    def materialize_and_record_skew(df, label):
        materialized = materialize(df, label)
        counts = [count for _, count in materialized.groupBy("range").count().collect()]
        max_range_shares.append(max(counts) / sum(counts))
        return materialized

    monkeypatch.setattr("lagoa.llm.running.materialize", materialize_and_record_skew)
    with scoped_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield max_range_shares
