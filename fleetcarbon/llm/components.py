"""Connected components, including within groups without materializing all pairs in each group."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.scratch import Store, for_narrow_rows
from fleetcarbon.llm.workers import Batches, map_batches, plain_rows
from fleetcarbon.operators.key_filter import KeyFilter

# Given the index of a tile member and an array of candidate indices, tests which candidates share an edge with it.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds an edge predicate from the payloads of a tile's members.
Matcher = Callable[[Sequence], EdgePredicate]

EDGES_PER_BATCH = 50_000


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each node with its component's minimum node ID, given edges as bigint columns `node` and `label`.

    The minimum node itself is omitted. Large-star and small-star steps alternate (Kiveris et al., 2014),
    so chains converge in a logarithmic number of iterations. Neighbours are only aggregated to their minimum, and
    joins run between materialized tables so that Spark can split the skewed partitions of high-degree nodes.
    """
    store = for_narrow_rows(store)
    endpoints = F.greatest("node", "label").alias("node"), F.least(
        "node", "label"
    ).alias("label")
    edges = store(
        edges.select(*endpoints).filter(F.col("node") != F.col("label")).distinct()
    )
    while not _is_star_forest(edges):
        parents = store(_get_min_labels(edges)).withColumnRenamed("node", "label")
        edges = store(
            edges.join(parents, "label", "left").select(
                "node", F.coalesce("lowest", "label").alias("label")
            )
        )
        new_node = F.when(F.col("label") == F.col("lowest"), F.col("node")).otherwise(
            F.col("label")
        )
        joined = edges.join(store(_get_min_labels(edges)), "node")
        edges = store(
            joined.select(
                new_node.alias("node"), F.col("lowest").alias("label")
            ).distinct()
        )
    return edges


def _get_min_labels(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("label").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every labelled node has exactly one label and is not itself used as a label."""
    endpoints = edges.select("node", F.lit(1).alias("labelled")).union(
        edges.select("label", F.lit(0))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("labelled").alias("labelled"), F.count("*").alias("links")
    )
    return (
        node_stats.filter((F.col("labelled") == 1) & (F.col("links") > 1)).count() == 0
    )


def with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `label` for each row's `node`, defaulting to the node ID if it is not in `components`."""
    return df.join(components, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def components_within_groups(
    members: DataFrame, matcher: Matcher, tile_weight: int, store: Store
) -> DataFrame:
    """Compute connected components, using `matcher` to decide which members of the same group share an edge.

    `members` has columns `group`, `node`, `weight` and `payload`. The result equals an all-pairs comparison, but
    already connected pairs are skipped, and no task holds more than about two tiles of `tile_weight`:

    1. Hash-partition each group into tiles. Multi-tile groups are partitioned twice with different salts, so the
       tiles overlap and a large cluster of similar members merges into one component in linear time.
    2. In multi-tile groups, compare members outside the largest component against every tile in their group.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), _tile_count(tile_weight).alias("tiles")
    )
    candidate_groups = store(group_stats.filter(F.col("size") > 1).drop("size"))
    members = store(
        KeyFilter(candidate_groups, ["group"])
        .passing(members)
        .join(candidate_groups, "group")
    )

    tiled = members.withColumn(
        "across", F.explode(F.sequence(F.lit(0), (F.col("tiles") > 1).cast("int")))
    )
    tiled = tiled.withColumns(
        {"down": _assign_tile("tiles", F.col("across")), "label": F.col("node")}
    )
    components = connected_components(
        _find_edges_in_tiles(_with_role_flags(tiled, True, True), matcher), store
    )
    if candidate_groups.filter(F.col("tiles") > 1).isEmpty():
        return components

    multi_tile = members.filter(F.col("tiles") > 1)
    weights = (
        with_component_label(multi_tile, components)
        .groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    outside_tiles = F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
        "outside_tiles"
    )
    split_groups = weights.groupBy("group").agg(
        F.max_by("label", F.struct("weight", "label")).alias("largest"), outside_tiles
    )
    split_groups = for_narrow_rows(store)(
        split_groups.filter(F.col("outside_tiles") > 0)
    )
    if split_groups.isEmpty():
        return components
    multi_tile = store(
        with_component_label(multi_tile, components).join(split_groups, "group")
    )
    probes = multi_tile.filter(F.col("label") != F.col("largest")).withColumn(
        "across", _assign_tile("outside_tiles")
    )
    probes = _with_role_flags(
        probes.withColumn("down", _explode_tiles("tiles")), True, False
    )
    candidates = multi_tile.withColumn(
        "across", _explode_tiles("outside_tiles")
    ).withColumn("down", _assign_tile("tiles"))
    extra_edges = _find_edges_in_tiles(
        probes.union(_with_role_flags(candidates, False, True)), matcher
    )
    return connected_components(components.union(extra_edges), store)


def _tile_count(tile_weight: int) -> Column:
    return F.ceil(F.sum("weight") / tile_weight)


def _assign_tile(tile_count_col: str, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("node", *salt), F.col(tile_count_col))


def _explode_tiles(tile_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))


def _with_role_flags(tiled: DataFrame, is_probe: bool, is_candidate: bool) -> DataFrame:
    role_flags = F.lit(is_probe).alias("asks"), F.lit(is_candidate).alias("answers")
    return tiled.select("group", "across", "down", "label", *role_flags, "payload")


def _find_edges_in_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    def find_edges(batches: Batches) -> Batches:
        tiles = groupby(plain_rows(batches), itemgetter(0, 1, 2))
        edges = (
            edge
            for _, tile in tiles
            for edge in _find_spanning_edges(*list(zip(*tile))[3:], matcher)
        )
        for edge_batch in batched(edges, EDGES_PER_BATCH):
            yield pa.record_batch(
                [pa.array(ids, pa.int64()) for ids in zip(*set(edge_batch))],
                ["node", "label"],
            )

    tile_keys = ["group", "across", "down"]
    return map_batches(
        tiled.repartition(*tile_keys).sortWithinPartitions(*tile_keys),
        find_edges,
        "node bigint, label bigint",
    )


def _find_spanning_edges(
    labels: Sequence[int],
    is_probe: Sequence[bool],
    is_candidate: Sequence[bool],
    payloads: Sequence,
    matcher: Matcher,
) -> Iterator[tuple[int, int]]:
    """Compare a tile's probes (`asks`) with its candidates (`answers`) and return at most one edge per member."""
    has_edge = matcher(payloads)
    roots = np.array(labels)
    is_eligible = np.array(is_candidate)
    for probe in np.flatnonzero(is_probe).tolist():
        is_eligible[probe] = False
        candidates = (is_eligible & (roots != roots[probe])).nonzero()[0]
        if len(candidates) and len(
            matched_roots := roots[candidates[has_edge(probe, candidates)]]
        ):
            roots_to_merge = np.sort(np.append(matched_roots, roots[probe]))
            roots[
                roots_to_merge.take(roots_to_merge.searchsorted(roots), mode="clip")
                == roots
            ] = roots_to_merge[0]
    return (
        (label, root) for label, root in zip(labels, roots.tolist()) if label != root
    )
