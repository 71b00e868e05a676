from pyspark.sql import functions as F

from lagoa.llm.running import with_running_totals
from tests.llm.corpora import make_df


def test_running_totals_accumulate_per_group_across_partitions(spark):
    groups = ["hot"] * 200 + ["cold"] * 5 + [None] * 7
    df = make_df(
        spark, [(group, i) for i, group in enumerate(groups)], "group string, own long"
    )
    actual = with_running_totals(
        df, [-F.col("own")], {"sum": F.col("own")}, F.col("group")
    )
    assert {row.own: row.sum for row in actual.collect()} == {
        i: sum(j for j in range(i, len(groups)) if groups[j] == group)
        for i, group in enumerate(groups)
    }
    assert (
        "SinglePartition" not in actual._jdf.queryExecution().executedPlan().toString()
    )


def test_tied_rows_get_consecutive_ranks(spark):
    df = make_df(spark, [(1,)] * 4 + [(0,)], "value int")
    actual = with_running_totals(df, ["value"], {"rank": F.lit(1)})
    assert sorted(actual.collect()) == [(0, 1), (1, 2), (1, 3), (1, 4), (1, 5)]
