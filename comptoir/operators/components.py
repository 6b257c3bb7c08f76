"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the member of its neighbourhood with the smallest hash. This
eliminates a constant fraction of the nodes regardless of topology, so even a long chain takes a
logarithmic number of passes, each on a smaller graph than the last. The first pass compares raw
ids instead of hashes, which immediately resolves star graphs centred on their smallest id.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.pairs import symmetrize_pairs
from comptoir.operators.skew import fits_broadcast, skew_join
from comptoir.sources.scratch import materialize, materialize_with_metrics


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent: the node with the smallest hash among it and its neighbours."""
    a, b = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    parent = F.min_by(F.when(a <= b, F.col("a")).otherwise(F.col("b")), F.least(a, b))
    return (
        symmetrize_pairs(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(parent.alias("parent"))
    )


def _replace_with_parents(
    df: DataFrame, column: str, parents: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their parents, leaving nodes without one unchanged."""
    parent_lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("_parent")
    )
    joined = skew_join(df, parent_lookup, column, spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_parent")


def _resolve_roots(parents_by_pass: list[DataFrame]) -> DataFrame:
    """Resolve each node to its root by composing the parent mappings of all passes.

    Passes are applied in reverse, starting with the smallest, so the work shrinks geometrically.
    Consecutive passes that are small enough to broadcast are applied in one step.
    """
    later_mappings: list[DataFrame] = []
    for parents in reversed(parents_by_pass):
        if parents is parents_by_pass[0] or not fits_broadcast(parents):
            for mapping in later_mappings:
                parents = _replace_with_parents(
                    parents, "parent", mapping, spread_by="node"
                )
            later_mappings = [materialize(parents)]
        else:
            later_mappings.insert(0, parents)
    return later_mappings[0].select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected edges ``(a, b)``.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.
    """
    parents_by_pass = []
    for seed in count():
        non_loop_edges = edges.where(F.col("a") != F.col("b"))
        distinct_edges = (
            non_loop_edges.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(distinct_edges, edges=F.count("*"))
        if not metrics["edges"]:
            return (_resolve_roots(parents_by_pass) if parents_by_pass else edges).toDF(
                "node", "label"
            )
        parents = _choose_parents(edges, seed)
        parents_by_pass.append(
            parents if fits_broadcast(parents) else materialize(parents)
        )
        edges = edges.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            edges = _replace_with_parents(
                edges, endpoint, parents_by_pass[-1], spread_by="edge"
            )


def with_components(nodes: DataFrame, node_id: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` (the smallest node id in it) and ``component_size``."""
    labels = connected_components(edges)
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    members = skew_join(labels, component_stats, "label", spread_by="node")
    return nodes.join(
        members.withColumnRenamed("node", node_id), node_id, "left"
    ).select(
        *nodes.columns,
        F.coalesce("component", node_id).alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
