"""Sales star schema over order lines, built by the same loader from a different specification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.keys import safe_hash_key
from lagoa.functions.months import month_key
from lagoa.functions.numbers import finite
from lagoa.operators.star import Dimension, Star, write_star
from lagoa.plans.lake import Lake
from lagoa.sources.datasets import open_dataset


def sales_star() -> Star:
    """Define a star schema of quantity and price by month, supplier, product and return flag."""
    grain = ("sk_tempo", "l_suppkey", "p_type", "p_brand", "l_returnflag")
    price = finite(F.col("l_extendedprice"))
    return Star(
        name="fato_vendas",
        dimensions=(
            Dimension("dim_tempo", "sk_tempo", ["sk_tempo"], required=["sk_tempo"]),
            Dimension(
                "dim_fornecedor", "l_suppkey", ["l_suppkey"], required=["l_suppkey"]
            ),
            Dimension(
                "dim_produto",
                "sk_produto",
                ["p_type", "p_brand"],
                required=["p_type"],
                derived={"sk_produto": safe_hash_key("p_type", "p_brand")},
            ),
        ),
        grain=grain,
        columns=grain,
        measures={
            "total_quantity": F.sum(finite(F.col("l_quantity"))),
            "price_mean": F.avg(price),
            "price_min": F.min(price),
            "price_max": F.max(price),
        },
    )


def order_lines(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Enrich each line item with its order month and its part's type and brand."""
    month = month_key(F.year("o_orderdate"), F.month("o_orderdate"))
    return (
        lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(part, F.col("l_partkey") == F.col("p_partkey"))
        .select(
            month.alias("sk_tempo"),
            "l_suppkey",
            "p_type",
            "p_brand",
            "l_returnflag",
            "l_quantity",
            "l_extendedprice",
        )
    )


def star_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales star schema and return its stored fact table."""
    lake = Lake.scratch(spark)
    inputs = (
        open_dataset(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    source = lake.table("silver", "vendas").overwrite(order_lines(*inputs)).read()
    return write_star(sales_star(), source, lake.gold, unique=True).read()
