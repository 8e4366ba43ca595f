"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. Sketch each text once, deriving LSH band keys from its MinHash values and packing their low bits into a signature.
2. Collapse texts with identical shingle sets into one node, so exact duplicates add no further work.
3. Treat nodes that share a band as candidates. Estimate their similarity from a popcount over their signatures,
   corrected for random collisions, and prune those clearly below the threshold.
4. Within each cluster of remaining candidates, verify matches against the full shingle sets.

Only texts that reach step 4 are shuffled, and neither step 3 nor step 4 materialises the pairs in a bucket or cluster.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import (
    text_key,
    text_or_empty,
    join_sparse_lookup,
    with_texts,
)
from fleetcarbon.llm.components import (
    EdgePredicate,
    components_within_groups,
    with_component_label,
)
from fleetcarbon.llm.scratch import Store, for_narrow_rows, keep, working_tables
from fleetcarbon.llm.words import mix, shingle_sets, spread_ranges
from fleetcarbon.llm.workers import map_texts, record_array, text_slices
from fleetcarbon.operators.frames import fresh_name
from fleetcarbon.operators.key_filter import KeyFilter

SKETCH_TYPE = "n_shingles bigint, set_key binary, bands array<bigint>, signature binary"
SHINGLES_PER_BATCH = 512

# Each text counts as at least this many shingles, which caps the number of texts per tile.
MIN_TEXT_WEIGHT = 256


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and much lower above it.
    `margin` is how many standard deviations the estimate may fall below the threshold before a pair is pruned.
    `tile_signatures` and `tile_shingles` limit per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    margin: float = 4.5
    tile_signatures: int = 4096
    tile_shingles: int = 1_000_000

    def __post_init__(self):
        if (
            self.bits < 1
            or self.permutations % 64
            or not 1 <= self.band_rows <= self.permutations
        ):
            raise ValueError(
                "Need at least one bit, and a multiple of 64 permutations that fills a band"
            )

    @property
    def bands(self) -> int:
        return self.permutations // self.band_rows

    @property
    def chance(self) -> float:
        """Probability that the retained bits of two different MinHash values collide."""
        return 0.5**self.bits

    @property
    def lowest_estimate(self) -> float:
        threshold = self.threshold_percent / 100
        match_prob = self.chance + (1 - self.chance) * threshold
        return threshold - self.margin * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - self.chance)


DEFAULT_MINHASH_SETTINGS = MinHashSettings()


def sketch(texts: pa.Array, settings: MinHashSettings) -> pa.StructArray:
    """Compute each text's shingle set size and digest, LSH band keys and packed signature."""
    sets = shingle_sets(texts, settings.shingle_words)
    seeds = mix(np.arange(1, settings.permutations + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    minhashes = np.full((len(sets), settings.permutations), 2**32 - 1, dtype=np.uint32)
    for text_minhashes, shingles in zip(minhashes, sets):
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + SHINGLES_PER_BATCH, None].astype(np.uint32)
                * multipliers
            )
            np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)

    # The low bits of a product depend only on the low bits of its factors, so rehash the MinHash values first.
    minhashes = mix(minhashes + seeds)
    band_keys = (
        minhashes[:, : settings.bands * settings.band_rows]
        .reshape(len(sets), settings.bands, -1)
        .sum(axis=2)
    )
    low_bytes = minhashes.astype(np.uint8)
    bit_planes = np.hstack(
        [np.packbits((low_bytes >> bit) & 1, axis=1) for bit in range(settings.bits)]
    )
    return record_array(
        n_shingles=np.array([len(shingles) for shingles in sets]),
        set_key=pa.array([hashlib.sha256(shingles).digest()[:16] for shingles in sets]),
        bands=pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * settings.bands, band_keys.view(np.int64).ravel()
        ),
        signature=pa.array([signature.tobytes() for signature in bit_planes]),
    )


def unpack_signatures(
    signatures: Sequence[bytes], settings: MinHashSettings
) -> np.ndarray:
    """Unpack signatures into an array of 64-bit words, indexed by text and bit plane."""
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(
        len(signatures), settings.bits, -1
    )


def estimate_similarity(
    signature: np.ndarray, candidates: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Estimate the Jaccard similarity between an unpacked signature and each candidate signature."""
    mismatches = np.bitwise_count(
        np.bitwise_or.reduce(candidates ^ signature, axis=1)
    ).sum(axis=1)
    return 1 - mismatches / (settings.permutations * (1 - settings.chance))


def _match_signatures(
    signatures: Sequence[bytes], settings: MinHashSettings
) -> EdgePredicate:
    unpacked = unpack_signatures(signatures, settings)
    cutoff = settings.lowest_estimate
    return (
        lambda index, candidates: estimate_similarity(
            unpacked[index], unpacked[candidates], settings
        )
        >= cutoff
    )


def _match_texts(texts: Sequence[str], settings: MinHashSettings) -> EdgePredicate:
    texts = pa.array(texts)
    sets = [
        shingles
        for chunk in text_slices(texts)
        for shingles in shingle_sets(texts[chunk], settings.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    starts = np.cumsum(sizes) - sizes
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    in_query = np.zeros(len(vocabulary), dtype=np.int32)

    def is_match(index: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = codes[starts[index] : starts[index] + sizes[index]]
        candidate_sizes = sizes[candidates]
        in_query[query_codes] = 1
        overlap = np.add.reduceat(
            in_query[codes[spread_ranges(starts[candidates], candidate_sizes)]],
            np.cumsum(candidate_sizes) - candidate_sizes,
        )
        in_query[query_codes] = 0
        return 100 * overlap >= settings.threshold_percent * (
            len(query_codes) + candidate_sizes - overlap
        )

    return is_match


def _cluster_nodes(
    nodes: DataFrame, docs: DataFrame, settings: MinHashSettings, store: Store
) -> DataFrame:
    """Find connected components by estimated similarity within LSH buckets, then refine them by exact similarity."""
    buckets = nodes.select(
        F.explode("bands").alias("group"),
        "node",
        F.lit(1).alias("weight"),
        F.col("signature").alias("payload"),
    )
    signature_matcher = partial(_match_signatures, settings=settings)
    approx_components = components_within_groups(
        buckets, signature_matcher, settings.tile_signatures, store
    )
    clustered = approx_components.union(
        approx_components.select("label", "label").distinct()
    )
    weight = F.greatest("n_shingles", F.lit(MIN_TEXT_WEIGHT)).alias("weight")
    candidates = clustered.join(nodes, "node").select(
        F.col("label").alias("group"), "node", weight, "text_key"
    )
    texts = with_texts(for_narrow_rows(store)(candidates), docs)
    clusters = store(
        texts.select("group", "node", "weight", F.col("text").alias("payload"))
    )
    return components_within_groups(
        clusters,
        partial(_match_texts, settings=settings),
        settings.tile_shingles,
        store,
    )


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketch_expr = map_texts(
        docs.sparkSession,
        partial(sketch, settings=settings),
        SKETCH_TYPE,
        text_or_empty(),
    )
    sketches = docs.select(
        "doc_id", text_key().alias("text_key"), sketch_expr.alias("sketch")
    )
    return sketches.select("doc_id", "text_key", "sketch.*")


def _find_group_representatives(
    sketches: DataFrame, docs: DataFrame, settings: MinHashSettings, store: Store
) -> DataFrame:
    """Map each shingle set in a group of two or more rows to the id and text key of the group's first row."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.count("*").alias("rows"),
            F.min(sort_key).alias("first"),
            *[
                F.first(name).alias(name)
                for name in ("n_shingles", "bands", "signature")
            ],
        )
    )
    nodes = store(
        sets.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "text_key": F.col("first.text_key"),
            }
        )
    )
    components = _cluster_nodes(nodes, docs, settings, store)
    store = for_narrow_rows(store)
    labelled = store(
        with_component_label(
            nodes.select("node", "set_key", "rows", "first"), components
        )
    )
    groups = labelled.groupBy("label").agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first")
    )
    representatives = groups.filter(F.col("rows") > 1).select(
        "label",
        F.col("first.doc_id").alias("first_id"),
        F.col("first.text_key").alias("first_key"),
    )
    return store(
        labelled.select("set_key", "label")
        .join(store(representatives), "label")
        .drop("label")
    )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH_SETTINGS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two texts match if the Jaccard similarity of their shingle sets is at least the threshold. `component_id` is
    the lowest id in the connected component, and `kept` is true when it equals the row's `doc_id`.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Duplicate rows and
    ids are treated as separate documents. Null ids sort last and compare equal to each other. Only `doc_id` and
    `text` are read. Empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, settings))
        doc_keys = sketches.select("doc_id", "n_shingles", "set_key")
        grouped = join_sparse_lookup(
            doc_keys,
            F.col("set_key"),
            _find_group_representatives(sketches, docs, settings, store),
            "group",
        )
        component_id = F.coalesce("group.first_id", "doc_id")
        is_first = component_id.eqNullSafe(F.col("doc_id"))
        return keep(
            grouped.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_first.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH_SETTINGS
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the lowest id is retained, with ties broken by text digest; of duplicate rows, only one is retained.
    Rows without words belong to no group and are all retained.
    """
    join_key = fresh_name()
    first_id_col = fresh_name()
    is_first_text_col = fresh_name()
    with working_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, settings))
        texts = sketches.select("text_key", "set_key").distinct()
        grouped = texts.join(
            _find_group_representatives(sketches, docs, settings, store), "set_key"
        )
        group_lookup = for_narrow_rows(keep)(
            grouped.select(
                F.col("text_key").alias(join_key),
                F.col("first_id").alias(first_id_col),
                (F.col("text_key") == F.col("first_key")).alias(is_first_text_col),
            )
        )
    keyed_docs = docs.withColumn(join_key, text_key())
    group_filter = KeyFilter(group_lookup, [join_key])
    candidates = group_filter.passing(keyed_docs).join(group_lookup, join_key, "left")
    representatives = candidates.filter(
        F.col(is_first_text_col) & F.col("doc_id").eqNullSafe(F.col(first_id_col))
    ).dropDuplicates([join_key])
    deduplicated = (
        candidates.filter(F.col(is_first_text_col).isNull())
        .union(representatives)
        .drop(join_key, first_id_col, is_first_text_col)
    )
    return deduplicated.union(group_filter.failing(keyed_docs).drop(join_key))
