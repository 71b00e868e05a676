"""Graph algorithms implemented as joins and aggregations over edge lists.

Adjacency lists are never collected, so high-degree nodes are safe. Iterations are checkpointed to
shared scratch storage, which truncates lineage and limits the cost of a lost executor to one step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagoa.operators.joins import join_null_safe
from lagoa.sources.workspace import materialize

STEPS_PER_CHECKPOINT = 5
ORDERED_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` linked to another node by undirected edges (a, b).

    Each step merges every node into the minimum of itself and its neighbours. The first two steps
    order nodes by id, which resolves cliques and stars. Each later step orders them by a new hash,
    which shrinks any graph by a constant factor regardless of diameter (randomised contraction;
    Bögeholz, Brand and Todor, 2020).
    """
    mappings: list[DataFrame] = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        mapping = _find_min_neighbours(edges, step=len(mappings))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = join_null_safe(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _materialize_edges(edges)
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = join_null_safe(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = labels.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def resolve_chains(
    links: DataFrame, node_col: str, successor_col: str, max_hops: int
) -> DataFrame:
    """Add the terminal node (`end`) of each node's successor chain and the `hops` to reach it.

    `links` must have one row per node. Uses pointer jumping, which doubles the distance covered
    in each iteration.
    """
    chains = links.withColumns(
        {
            "end": F.coalesce(successor_col, node_col),
            "hops": F.isnotnull(successor_col).cast("int"),
            "arrived": F.isnull(successor_col),
        }
    )
    for _ in range(max_hops.bit_length() + 1):
        chains = materialize(chains, "chains")
        if chains.filter(~F.col("arrived")).isEmpty():
            return chains.drop("arrived")
        pointers = chains.select(
            F.col(node_col).alias("end"),
            F.struct("end", "hops", "arrived").alias("onward"),
        )
        chains = join_null_safe(chains, pointers, ["end"]).select(
            *links.columns,
            "onward.end",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            "onward.arrived",
        )
    raise ValueError(f"a chain loops or is longer than {max_hops} hops")


def bipartite_page_rank(
    edges: DataFrame,
    side: str,
    other_side: str,
    weight_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute `degree` and PageRank `score` for one `side` of a weighted bipartite graph.

    Edges are undirected. Scores start uniform and are updated synchronously. Each side depends only
    on the other's previous scores, so an iteration computes just the side the final result needs.
    """
    edges = materialize(edges.select(side, other_side, weight_col), "edges")
    num_nodes = max(
        1, sum(edges.agg(F.count_distinct(side), F.count_distinct(other_side)).first())
    )

    def aggregate_scores(df: DataFrame, node_col: str, score: Column) -> DataFrame:
        return df.groupBy(node_col).agg(
            F.count("*").alias("degree"),
            score.alias("score"),
            (score / F.sum(weight_col)).alias("per_weight"),
        )

    sender, receiver = (other_side, side) if iterations % 2 else (side, other_side)
    scores = aggregate_scores(edges, sender, F.lit(1 / num_nodes))
    new_score = (1 - damping) / num_nodes + damping * F.sum(
        F.col(weight_col) * F.col("per_weight")
    )
    for step in range(iterations):
        contributions = scores.select(sender, "per_weight")
        if step and step % STEPS_PER_CHECKPOINT == 0:
            contributions = materialize(contributions, "scores")
        scores = aggregate_scores(
            join_null_safe(edges, contributions, [sender]), receiver, new_score
        )
        sender, receiver = receiver, sender
    return scores.drop("per_weight")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "links"
    )


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = (
            F.xxhash64(F.lit(step), endpoint) if step >= ORDERED_STEPS else F.lit(0)
        )
        return F.struct(priority.alias("shuffled"), F.col(endpoint).alias("id"))

    min_endpoint = F.least(sort_key("a"), sort_key("b"))
    return (
        edges.select(
            min_endpoint.alias("lower"), F.explode(F.array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )
