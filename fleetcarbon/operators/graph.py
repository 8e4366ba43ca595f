"""Graph algorithms as iterative joins of an edge table and a node table. Neither is collected to the driver.

Every node has a self-loop that carries its state into the next iteration. Each iteration therefore reads
the previous state only once, so several can share one query plan before the lineage is truncated.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import stack
from fleetcarbon.session import checkpoint, materialize

RANK_STEPS_PER_PASS = 12
PATH_STEPS_PER_PASS = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a PageRank `score` per `node` from (`source`, `target`, `weight`) edges, within L1 error `tolerance`.

    The scores solve `mass = 1 + damping * inflow(mass)`, normalised to sum to 1, which also accounts for
    uniform teleportation from dangling nodes. Each pass propagates the residual for several steps, then
    takes the optimal linear combination of those steps (restarted GMRES). This needs a third of the shuffles
    of fixed-point iteration. If GMRES ever does worse, it falls back to fixed-point iteration, which always
    converges.
    """
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "source").withColumn(
        "share", damping * F.col("weight") / F.col("outflow")
    )
    graph = materialize(
        stack([transitions.select("source", "target", "share"), _self_links(nodes)])
    )
    state = graph.filter("is_self").selectExpr(
        "source AS node", "0D AS mass", "1D AS r0"
    )
    residual_cols = [f"r{step}" for step in range(RANK_STEPS_PER_PASS + 1)]
    use_gmres = True
    while True:
        for step in range(RANK_STEPS_PER_PASS):
            state_exprs = [
                f"sum(IF(is_self, {name}, 0D)) AS {name}"
                for name in ["mass", *residual_cols[: step + 1]]
            ]
            next_residual = f"coalesce(sum(share * r{step}), 0D) AS r{step + 1}"
            messages = graph.join(state.withColumnRenamed("node", "source"), "source")
            state = messages.groupBy(F.expr("target AS node")).agg(
                *map(F.expr, [*state_exprs, next_residual])
            )
        steps = checkpoint(state)
        fixed_point = _combine(residual_cols, np.ones(RANK_STEPS_PER_PASS))
        gmres = (
            _combine(residual_cols, _best_mix(steps, residual_cols))
            if use_gmres
            else fixed_point
        )
        bounds = [
            f"2 * sum(abs({residual})) / {1 - damping} / sum({mass})"
            for mass, residual in (fixed_point, gmres)
        ]
        fixed_point_error, gmres_error = (
            abs(bound or 0.0) for bound in steps.selectExpr(*bounds).first()
        )
        use_gmres = gmres_error < fixed_point_error
        mass, residual = gmres if use_gmres else fixed_point
        state = steps.selectExpr("node", f"{mass} AS mass", f"{residual} AS r0")
        if min(fixed_point_error, gmres_error) <= tolerance:
            total_mass = state.agg(F.sum("mass")).first()[0]
            return state.select(
                "node", (F.col("mass") / (total_mass or 1.0)).alias("score")
            )


def _best_mix(steps: DataFrame, residual_cols: Sequence[str]) -> np.ndarray:
    """Solve the least-squares normal equations for the step coefficients that minimise the residual."""
    deltas = [
        f"({before} - {after})"
        for before, after in zip(residual_cols, residual_cols[1:])
    ]
    vectors = steps.selectExpr(
        f"array({', '.join(deltas)}) AS changes", residual_cols[0]
    )
    gram_exprs = [
        F.expr(f"sum(change * changes[{index}])") for index in range(len(deltas))
    ]
    rows = (
        vectors.select("*", F.posexplode("changes").alias("row", "change"))
        .groupBy("row")
        .agg(*gram_exprs, F.expr(f"sum(change * {residual_cols[0]})"))
        .collect()
    )
    if not rows:
        return np.ones(len(deltas))
    inner_products = np.array(sorted(rows))[:, 1:]
    scale = np.sqrt(np.diag(inner_products)) + np.finfo(float).tiny ** 0.25
    return (
        np.linalg.lstsq(
            inner_products[:, :-1] / np.outer(scale, scale),
            inner_products[:, -1] / scale,
        )[0]
        / scale
    )


def _combine(residual_cols: Sequence[str], coefficients: np.ndarray) -> tuple[str, str]:
    """Build SQL expressions for the mass and residual after applying a linear combination of the steps."""
    terms = list(zip(coefficients.tolist(), residual_cols, residual_cols[1:]))
    mass = "mass" + "".join(f" + {coef!r}D * {before}" for coef, before, _ in terms)
    residual = residual_cols[0] + "".join(
        f" - {coef!r}D * ({before} - {after})" for coef, before, after in terms
    )
    return mass, residual


def shortest_paths(
    edges: DataFrame, origins: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum `cost` from `origins` to each reachable `node` over (`source`, `target`, `cost` >= 0) edges.

    The `by` columns identify independent graphs. Runs Bellman-Ford until an iteration improves no cost.
    """
    nodes = stack(
        [origins.select(*by, "node"), edges.select(*by, F.col("target").alias("node"))]
    ).distinct()
    self_loops = _self_links(nodes).withColumn("cost", F.lit(0.0))
    graph = materialize(
        stack([edges.select(*by, "source", "target", "cost"), self_loops])
    )
    state = origins.select(*by, "node", F.lit(0.0).alias("least"))
    while True:
        for _ in range(PATH_STEPS_PER_PASS):
            messages = graph.join(
                state.withColumnRenamed("node", "source"), [*by, "source"]
            )
            state = messages.groupBy(*by, F.expr("target AS node")).agg(
                F.expr("min(least + cost) AS least"),
                F.expr("min(IF(is_self, least, NULL)) AS before"),
            )
        state = checkpoint(state)
        if not state.filter("before IS NULL OR least < before").count():
            return state.select(*by, "node", F.col("least").alias("cost"))


def _self_links(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns(
        {"source": F.col("node"), "target": F.col("node"), "is_self": F.lit(True)}
    ).drop("node")
