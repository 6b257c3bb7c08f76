"""Weighted PageRank on an undirected graph, solved with the conjugate gradient method.

Writing each score as ``strength * y / N`` turns the PageRank equations into
``(S - d W) y = 1 - d``, where ``S`` is the diagonal matrix of strengths, ``W`` the weight matrix
and ``d`` the damping factor. The system is symmetric positive definite, so conjugate gradient
applies and needs about a third as many passes over the edges as power iteration. This is the
Chronopoulos and Gear (1989) variant, preconditioned by ``S``, in which one Spark job per iteration
computes all the reductions needed for the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.pairs import symmetrize_pairs
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import cached, materialize, materialize_with_metrics

NEIGHBOURS_PER_ROW = 4096
EDGES_PER_TASK = 2**23
MAX_ITERATIONS = 200


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build adjacency lists, splitting each hub's list into ``parts`` according to its degree.

    In every iteration, each partition emits one partial sum per target node. Partitions are
    therefore few and large: many small ones would shuffle nearly one row per edge.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    edge_count = nodes.agg(F.sum("neighbours")).first()[0] or 1
    num_partitions = -(-edge_count // (EDGES_PER_TASK * cores)) * cores
    hubs = materialize(
        nodes.where("parts > 1").select(F.col("node").alias("a"), "parts")
    )
    salt = F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).alias("part")
    link = F.struct("b", "weight").alias("link")
    salted_edges = skew_join(edges, hubs, "a", spread_by="b").select(
        F.col("a").alias("node"), salt, link
    )
    grouped = salted_edges.repartition(num_partitions, "node", "part").groupBy(
        "node", "part"
    )
    adjacency = grouped.agg(F.collect_list("link").alias("links"))
    return adjacency.selectExpr(
        "node", "part", "links.b AS targets", "links.weight AS weights"
    )


def _make_matvec_step(
    adjacency: DataFrame, columns: list[str], damping: float
) -> Callable:
    """Build a step that adds ``product`` (matrix times scaled residual) and computes reductions."""
    scaled_residual = F.col("residual") / F.col("strength")
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    message_columns = ("node", salt.alias("part"), scaled_residual.alias("scaled"))
    inflow = F.sum(F.col("weights")[F.col("place")] * F.col("scaled")).alias("inflow")
    product = (F.col("residual") - damping * F.col("inflow")).alias("product")
    metrics = {
        "energy": F.sum(scaled_residual * F.col("residual")),
        "curvature": F.sum(scaled_residual * F.col("product")),
        "worst": F.max(F.abs("residual")),
    }

    def matvec(state: DataFrame) -> tuple[DataFrame, dict]:
        joined = adjacency.join(
            state.select(*message_columns).hint("shuffle_hash"), ["node", "part"]
        )
        messages = joined.select(
            "scaled", "weights", F.posexplode("targets").alias("place", "node")
        )
        inflows = messages.groupBy("node").agg(inflow).hint("shuffle_hash")
        return materialize_with_metrics(
            state.join(inflows, "node").select(*columns, product), **metrics
        )

    return matvec


def pagerank(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each ``node``'s ``neighbours``, ``strength`` and PageRank ``score``; scores sum to 1.

    ``pairs`` has one row ``(a, b, weight)`` per edge and should be materialized. Iteration stops
    once no residual exceeds ``tolerance * (1 - damping)``, which guarantees a relative error of at
    most ``tolerance`` for every score.
    """
    edges = symmetrize_pairs(pairs)
    nodes, graph_stats = materialize_with_metrics(
        edges.groupBy(F.col("a").alias("node")).agg(
            F.count("*").alias("neighbours"),
            F.sum("weight").alias("strength"),
            F.ceil(F.count("*") / NEIGHBOURS_PER_ROW).alias("parts"),
        ),
        size=F.count("*"),
        mean_strength=F.coalesce(F.avg("strength"), F.lit(1.0)),
    )
    # Start with scores proportional to strength, which is the undamped solution.
    state = nodes.withColumns(
        {
            "y": F.lit(1 / graph_stats["mean_strength"]),
            "residual": (1 - damping)
            * (1 - F.col("strength") / graph_stats["mean_strength"]),
            "direction": F.lit(0.0),
            "direction_product": F.lit(0.0),
        }
    )
    with cached(_build_adjacency_lists(edges, nodes)) as adjacency:
        # Populate the cache first; Spark does not know its partitioning until then.
        adjacency.count()
        matvec = _make_matvec_step(adjacency, state.columns, damping)
        gamma, alpha = float("inf"), 1.0
        for _ in range(MAX_ITERATIONS):
            state, metrics = matvec(state)
            if not graph_stats["size"] or metrics["worst"] <= tolerance * (1 - damping):
                score = F.col("strength") * F.col("y") / graph_stats["size"]
                return state.select(
                    "node", "neighbours", "strength", score.alias("score")
                )
            beta, gamma = metrics["energy"] / gamma, metrics["energy"]
            alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
            direction = F.col("residual") / F.col("strength") + beta * F.col(
                "direction"
            )
            direction_product = F.col("product") + beta * F.col("direction_product")
            state = state.withColumns(
                {
                    "y": F.col("y") + alpha * direction,
                    "residual": F.col("residual") - alpha * direction_product,
                    "direction": direction,
                    "direction_product": direction_product,
                }
            )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} steps"
    )
