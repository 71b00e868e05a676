"""Flatten reply trees into linear conversations.

A message table has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch is
a root-to-leaf path. Paths are stored as one row per message, never as arrays, and are computed by
pointer doubling with self-joins, so a thread of a million replies takes twenty joins and is
partitioned across the cluster by message id.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagoa.llm.corpus import document_text
from lagoa.llm.running import with_running_totals
from lagoa.operators.joins import join_null_safe
from lagoa.sources.workspace import materialize

_MESSAGE_KEY = ["conv_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log (conv_id, turn, role, text) to messages, each replying to the previous one.

    Rows are ordered by `turn` (nulls last), then role and text. Duplicate rows and turns are kept.
    """
    messages = turns.select("conv_id", "turn", "role", document_text())
    order_by = [F.isnull("turn"), "turn", F.isnull("role"), "role", "text"]
    messages = with_running_totals(
        messages, order_by, {"message_id": F.lit(1)}, within=F.col("conv_id")
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id")
    return messages.select(
        *_MESSAGE_KEY,
        parent_id,
        "role",
        "text",
        F.lit(None).cast("double").alias("score")
    )


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return the turns of each conversation's top `max_branches` branches, or of all if None.

    The output has `conv_id`, `leaf_id`, `branch_score`, `position` (0 at the root), `role` and
    `text`. A branch's score is its mean message score, ignoring nulls and NaNs. Unscored branches
    rank last. Ties are broken by longest branch, then by lowest leaf id.

    A message whose parent is null or missing is a root. Messages with a null id, or unreachable
    from any root because of a cycle, are excluded. Duplicate ids resolve to the highest-scoring row.
    A null `conv_id` forms its own conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    best_row = F.max(F.struct(score, "parent_id", "role", "text")).alias("best")
    messages = (
        messages.filter(F.isnotnull("message_id")).groupBy(_MESSAGE_KEY).agg(best_row)
    )
    messages = materialize(messages.select(*_MESSAGE_KEY, "best.*"), "messages")

    parent_keys = messages.select("conv_id", F.col("message_id").alias("parent_id"))
    tree = messages.select(*_MESSAGE_KEY, "parent_id", "score")
    tree = join_null_safe(
        tree,
        parent_keys.withColumn("is_reply", F.lit(True)),
        parent_keys.columns,
        "left",
    )
    tree = materialize(tree, "tree")

    ancestors = _find_leaf_ancestors(tree)
    branches = (
        join_null_safe(ancestors, tree, _MESSAGE_KEY)
        .groupBy("conv_id", "leaf_id")
        .agg(
            F.round(F.avg("score"), 12).alias("branch_score"),
            F.max(F.when(F.isnull("is_reply"), F.col("distance"))).alias("depth"),
        )
        .filter(F.isnotnull("depth"))
    )
    if max_branches is not None:
        order_by = (F.desc_nulls_last("branch_score"), F.desc("depth"), "leaf_id")
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
        branches = branches.withColumn("rank", rank).filter(
            F.col("rank") <= max_branches
        )
    selected_nodes = join_null_safe(ancestors, branches, ["conv_id", "leaf_id"])
    position = (F.col("depth") - F.col("distance")).alias("position")
    return join_null_safe(selected_nodes, messages, _MESSAGE_KEY).select(
        "conv_id", "leaf_id", "branch_score", position, "role", "text"
    )


def _find_leaf_ancestors(tree: DataFrame) -> DataFrame:
    """Return the `message_id` and `distance` of each `leaf_id`'s ancestors, including itself.

    Loop invariant: each leaf has all its ancestors up to distance `stride`, and each internal node
    has its ancestor at exactly that distance. Extending these paths by one stride doubles both.
    """
    replies = tree.filter("is_reply")
    parents = replies.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    nodes = join_null_safe(
        tree, parents.withColumn("answered", F.lit(True)), _MESSAGE_KEY, "left"
    )
    self_edge = F.when(
        F.isnull("answered"), F.struct("message_id", F.lit(0).alias("distance"))
    )
    parent_edge = F.struct(
        F.col("parent_id").alias("message_id"), F.lit(1).alias("distance")
    )
    initial_paths = nodes.select(
        "conv_id",
        F.col("message_id").alias("origin"),
        F.isnull("answered").alias("from_leaf"),
        F.inline(
            F.array_compact(F.array(self_edge, F.when(F.col("is_reply"), parent_edge)))
        ),
    )
    path_dfs = [
        materialize(
            initial_paths.withColumn("distance", F.col("distance").cast("long")),
            "paths",
        )
    ]

    def union_leaf_paths() -> DataFrame:
        return reduce(lambda acc, df: acc.unionByName(df), path_dfs).filter("from_leaf")

    # An acyclic path cannot be longer than its conversation's reply count.
    max_depth = replies.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    stride = 1
    while stride < max_depth:
        jumps = path_dfs[-1].filter(F.col("distance") == stride)
        if jumps.isEmpty():
            break
        paths = (
            union_leaf_paths()
            .filter("distance > 0")
            .unionByName(jumps.filter(~F.col("from_leaf")))
        )
        next_hops = jumps.select("conv_id", "origin", "message_id").toDF(
            *_MESSAGE_KEY, "beyond"
        )
        extended_paths = join_null_safe(paths, next_hops, _MESSAGE_KEY).withColumns(
            {"message_id": F.col("beyond"), "distance": F.col("distance") + stride}
        )
        path_dfs.append(materialize(extended_paths.drop("beyond"), "paths"))
        stride *= 2
    return union_leaf_paths().select(
        *_MESSAGE_KEY, F.col("origin").alias("leaf_id"), "distance"
    )
