"""Exact substring deduplication: remove repeated byte strings of a minimum length using a suffix array.

1. Sample suffixes at content-defined anchors (see `anchors`). Discard those whose first symbol is unique in the
   corpus, since they cannot share a long prefix.
2. Split the remaining text into pieces and deduplicate them.
3. Sort the pieces' anchored suffixes with the distributed difference-cover algorithm (see `suffix_array`).
4. Partition the sorted suffixes into ranges. Each task merges in the suffixes between anchors and compares
   adjacent prefixes byte by byte.

Hashes are only used to prune candidates before sorting, so the result is byte-exact.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetcarbon.llm.anchors import PIECE_TYPE, AnchorSelector
from fleetcarbon.llm.columns import (
    content_key,
    text_key,
    text_or_empty,
    join_sparse_lookup,
    with_texts,
)
from fleetcarbon.llm.scratch import Store, keep, working_tables
from fleetcarbon.llm.suffix_array import (
    collect_by_position,
    compute_suffix_ranks,
    with_lexicographic_names,
)
from fleetcarbon.llm.workers import Batches, map_batches, map_texts
from fleetcarbon.operators.frames import fresh_name

MIN_REPEAT_BYTES = 200
SUFFIXES_PER_RANGE = 50_000
SPANS_TYPE = "array<struct<begin: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    suffixes_per_range: int = SUFFIXES_PER_RANGE,
) -> DataFrame:
    """Remove every substring of `text` of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed. They may overlap or be in the same text, but never cross document boundaries.
    Adds `removed_spans` (merged spans with `begin` and `end` byte offsets), `kept_bytes`, and `kept_text`, in which
    partially removed characters are replaced with U+FFFD. `suffixes_per_range` limits per-task memory and does
    not affect the result.

    Null text is treated as empty, and long texts are never truncated. Each row is a separate document regardless
    of its id, so duplicate rows count as repeats of each other. Other columns are preserved unless they share a
    name with an output column. Empty input returns an empty DataFrame.
    """
    selector = AnchorSelector(min_bytes)
    with working_tables(docs.sparkSession) as store:
        candidates = _extract_candidate_pieces(
            docs.where(F.octet_length("text") >= min_bytes), selector, store
        )
        distinct_pieces = candidates.groupBy("piece_key").agg(
            F.sum("copies").alias("copies"),
            *[
                F.first(name).alias(name)
                for name in ("bytes", "anchors", "first_windows")
            ],
        )
        pieces = store(
            distinct_pieces.withColumn("sequence", F.monotonically_increasing_id())
        )
        suffixes = _rank_anchored_suffixes(pieces, selector, store)
        matches = _find_repeated_windows(suffixes, selector, suffixes_per_range, store)
        spans = keep(_map_spans_to_texts(matches, pieces, candidates, store))

    lookup_col = fresh_name()
    removed = F.coalesce(F.col(lookup_col)["spans"], F.array().cast(SPANS_TYPE))
    joined = (
        join_sparse_lookup(docs, text_key(), spans, lookup_col)
        .withColumn("removed_spans", removed)
        .drop(lookup_col)
    )
    deduped = joined.withColumn(
        "kept_bytes",
        _remove_byte_spans(text_or_empty().cast("binary"), F.col("removed_spans")),
    )
    return deduped.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _extract_candidate_pieces(
    docs: DataFrame, selector: AnchorSelector, store: Store
) -> DataFrame:
    """Return the pieces of each distinct text that may contain a repeated window."""

    def split_into_pieces(texts: pa.Array, shared_hashes: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), shared_hashes)
        pieces = [
            list(selector.pieces(text.as_py(), hashes.values.to_numpy()))
            for text, hashes in rows
        ]
        return pa.array(pieces, pa.list_(PIECE_TYPE))

    with working_tables(docs.sparkSession) as temp_store:
        fingerprints = map_texts(
            docs.sparkSession, selector.fingerprints, "array<bigint>", text_or_empty()
        )
        hashes_by_text = temp_store(
            docs.select(text_key().alias("text_key"), fingerprints.alias("hashes"))
        )
        symbols = hashes_by_text.select("text_key", F.explode("hashes").alias("hash"))
        duplicate_hashes = temp_store(
            symbols.groupBy("hash").count().where(F.col("count") > 1).select("hash")
        )
        shared_hashes = symbols.join(duplicate_hashes, "hash", "left_semi")
        candidate_texts = temp_store(
            shared_hashes.groupBy("text_key").agg(F.collect_set("hash").alias("shared"))
        )
        pieces = F.arrow_udf(split_into_pieces, from_arrow_type(pa.list_(PIECE_TYPE)))(
            "text", "shared"
        )
        candidates = with_texts(candidate_texts, docs).select(
            "text_key", "copies", F.inline(pieces)
        )
        return store(candidates.withColumn("piece_key", content_key(F.col("bytes"))))


def _rank_anchored_suffixes(
    pieces: DataFrame, selector: AnchorSelector, store: Store
) -> DataFrame:
    """Return anchored suffixes whose first symbol is repeated, with their `rank` and the bytes around the anchor."""
    anchor = F.col("anchor")
    anchored = pieces.select(
        "sequence", "bytes", F.posexplode("anchors").alias("position", "anchor")
    )
    symbols = anchored.select(
        "sequence",
        "position",
        _slice_bytes(anchor, selector.symbol_bytes).alias("symbol"),
    )
    named = with_lexicographic_names(symbols, ["symbol"], store).groupBy("sequence")
    named = named.agg(
        collect_by_position("name").alias("symbols"),
        collect_by_position("occurrences").alias("counts"),
    )
    sequences = store(named.where(F.array_max("counts") > 1))
    ranks = compute_suffix_ranks(sequences, selector.depth, store)
    ranks = ranks.groupBy("sequence").agg(collect_by_position("rank").alias("ranks"))

    ranked = pieces.join(sequences, "sequence").join(ranks, "sequence")
    suffixes = ranked.select("*", F.posexplode("anchors").alias("position", "anchor"))
    position = F.col("position")
    first_window = F.get("first_windows", position)
    last_window = F.least(
        F.get("first_windows", position + 1) - 1, F.length("bytes") - selector.length
    )
    return suffixes.where(
        (F.get("counts", position) > 1) & (first_window <= last_window)
    ).select(
        F.get("symbols", position).alias("name"),
        F.get("counts", position).alias("occurrences"),
        F.get("ranks", position).alias("rank"),
        "sequence",
        "anchor",
        (anchor - last_window).alias("least_lead"),
        _slice_bytes(first_window, anchor - first_window).alias("before"),
        _slice_bytes(anchor, selector.length).alias("after"),
    )


def _slice_bytes(offset: Column, size: Column | int) -> Column:
    return F.substring("bytes", offset + 1, size)


def _find_repeated_windows(
    suffixes: DataFrame, selector: AnchorSelector, range_size: int, store: Store
) -> DataFrame:
    """Return the spans within each piece that are covered by repeated windows.

    Suffixes are partitioned by first symbol. Skewed groups with more than `range_size` suffixes are split into
    ranges by rank, and a second pass compares distinct windows across those ranges.
    """

    def compare_suffixes(batches: Batches) -> Batches:
        for block in _rebatch_by_range(batches):
            yield from selector.compare_neighbours(block)

    is_split = F.col("occurrences") > range_size
    range_id = F.when(is_split, F.expr(f"rank div {range_size}")).otherwise(0)
    ranges = suffixes.withColumns({"is_split": is_split, "range": range_id}).drop(
        "occurrences"
    )
    ordered = ranges.repartition("name", "range").sortWithinPartitions("rank")
    spans = store(
        map_batches(
            ordered,
            compare_suffixes,
            "sequence bigint, begin bigint, end bigint, window binary",
        )
    )
    confirmed = spans.where(F.col("window").isNull())
    unconfirmed = spans.where(F.col("window").isNotNull())
    cross_range_duplicates = store(
        unconfirmed.groupBy("window").count().where(F.col("count") > 1)
    )
    return confirmed.unionByName(
        unconfirmed.join(cross_range_duplicates, "window", "left_semi")
    ).drop("window")


def _rebatch_by_range(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no range is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        names = rows["name"].to_numpy()
        range_ids = rows["range"].to_numpy()
        last_range_start = int(
            ((names == names[-1]) & (range_ids == range_ids[-1])).argmax()
        )
        if last_range_start:
            yield rows[:last_range_start]
        pending = [rows[last_range_start:]]
    yield from pending


def _map_spans_to_texts(
    matches: DataFrame, pieces: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Convert piece-relative spans to text offsets for every occurrence. Duplicate pieces are covered in full."""
    full_spans = pieces.where(F.col("copies") > 1).select(
        "sequence", F.lit(0), F.length("bytes")
    )
    by_piece = (
        _merge_spans(matches.union(full_spans), "sequence")
        .join(pieces, "sequence")
        .select("piece_key", "spans")
    )
    spans = candidates.join(store(by_piece), "piece_key").select(
        "text_key", "offset", F.inline("spans")
    )
    shifted = spans.withColumns(
        {name: F.col(name) + F.col("offset") for name in ("begin", "end")}
    )
    return _merge_spans(shifted, "text_key")


def _merge_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key by sorting begins and ends separately and splitting at gaps."""
    grouped = spans.groupBy(key_col).agg(
        F.sort_array(F.collect_list("begin")).alias("begins"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged_begins = F.filter(
        "begins",
        lambda begin, index: F.coalesce(begin > F.get("ends", index - 1), F.lit(True)),
    )
    merged_ends = F.filter(
        "ends",
        lambda end, index: F.coalesce(end < F.get("begins", index + 1), F.lit(True)),
    )
    return grouped.select(
        key_col,
        F.arrays_zip(merged_begins, merged_ends).cast(SPANS_TYPE).alias("spans"),
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(content: Column) -> Column:
        begins = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["begin"], F.length(content).cast("bigint"))
        parts = F.zip_with(
            begins,
            ends,
            lambda begin, end: F.substring(content, begin + 1, end - begin).cast(
                "string"
            ),
        )
        return F.concat_ws("", parts).cast("binary")

    # Bind the bytes to a lambda argument so they are copied from the text once instead of once per gap.
    return F.transform(F.array(data), concat_gaps)[0]
