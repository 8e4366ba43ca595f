"""Community detection by the Louvain method (Blondel et al., 2008), with all nodes moving in parallel."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.session import checkpoint, materialize

MAX_SWEEPS = 200


def louvain(
    edges: DataFrame,
    resolution: float = 1.0,
    min_gain: float = 1e-3,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Assign a `community` to each `node`, treating (`source`, `target`, integer `weight`) edges as undirected.

    Nodes move to the neighbouring community with the highest modularity gain. Each community is then collapsed
    into one node and the process repeats until the total potential gain is below `min_gain`. A lower
    `resolution` gives larger communities. Weights are summed as integers, so the result is deterministic.
    Raises RuntimeError if a level does not converge within `max_sweeps`.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    graph = _links(symmetric_edges)
    membership = graph.filter("source = target").selectExpr(
        "source AS member", "source AS node"
    )
    total_weight = graph.agg(F.sum("weight")).first()[0]
    for level in count() if total_weight else ():
        labels = _move_nodes(
            graph,
            resolution / total_weight,
            min_gain * total_weight / 2,
            level,
            max_sweeps,
        )
        if labels is None:
            break
        membership = membership.join(labels, "node").selectExpr(
            "member", "community AS node"
        )
        for key in ("source", "target"):
            graph = (
                graph.join(labels.withColumnRenamed("node", key), key)
                .drop(key)
                .withColumnRenamed("community", key)
            )
        graph = _links(graph)
    return membership.selectExpr("member AS node", "node AS community")


def _links(edges: DataFrame) -> DataFrame:
    """Sum the weights of parallel edges and ensure that every node has a self-loop."""
    with_self_loops = edges.selectExpr(
        "source", "stack(2, target, weight, source, 0L) AS (target, weight)"
    )
    return materialize(
        with_self_loops.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _move_nodes(
    edges: DataFrame, penalty: float, min_gain: float, level: int, max_sweeps: int
) -> DataFrame | None:
    """Run the local moving phase from singleton communities and return the converged assignments.

    Returns None if the potential gain is already below `min_gain` on the first sweep.
    """
    state = edges.groupBy(F.expr("source AS node")).agg(
        F.expr("sum(weight) AS strength")
    )
    state = state.withColumn("community", F.col("node"))
    for sweep in range(max_sweeps):
        best_moves = checkpoint(_best_offers(edges, state, penalty))
        if best_moves.agg(F.sum("gain")).first()[0] < min_gain:
            return state.select("node", "community") if sweep else None
        # Moving all nodes at once would make neighbours oscillate. The first sweep only moves nodes towards
        # higher weighted degree; later sweeps update a pseudo-random two thirds of the nodes.
        if sweep == 0:
            can_move = "(best.size, best.community) > (strength, node)"
        else:
            can_move = f"pmod(xxhash64(node, {level}, {sweep}), 3) > 0"
        state = best_moves.selectExpr(
            "node",
            "strength",
            f"IF({can_move}, best.community, community) AS community",
        )
    raise RuntimeError(f"The communities did not settle within {max_sweeps} sweeps")


def _best_offers(edges: DataFrame, state: DataFrame, penalty: float) -> DataFrame:
    """Find each node's `best` community and the `gain` over its current one.

    A community's score is the node's edge weight to it minus the weight expected under the null model.
    `penalty` is the null model's coefficient: the resolution divided by the total edge weight.
    """
    community_sizes = state.groupBy("community").agg(F.expr("sum(strength) AS size"))
    candidates = (
        edges.join(state.withColumnRenamed("node", "target"), "target")
        .groupBy(F.expr("source AS node"), "community")
        .agg(
            F.expr("sum(IF(source = target, 0, weight)) AS tie"),
            F.expr("bool_or(source = target) AS is_own"),
        )
        .join(community_sizes, "community")
        .join(state.drop("community"), "node")
        .withColumn(
            "surplus",
            F.expr(f"tie - {penalty!r}D * strength * (size - IF(is_own, strength, 0))"),
        )
    )
    return candidates.groupBy("node", "strength").agg(
        F.expr("max(struct(surplus, is_own, size, community)) AS best"),
        F.expr("max(IF(is_own, community, NULL)) AS community"),
        F.expr("max(surplus) - max(IF(is_own, surplus, NULL)) AS gain"),
    )
