"""Distributed suffix sorting using the difference cover modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, 2006).

Many bounded-length sequences are sorted together, and suffixes never cross sequence boundaries. Every step is a
Spark sort, aggregation or join, and none collects all equal suffixes into a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.ordering import compute_exclusive_prefix_sums
from fleetcarbon.llm.scratch import Store

# For prefixes of up to this many symbols, sorting directly is cheaper than another level of recursion.
DIRECT_DEPTH = 12
END_SENTINEL = -1


def with_lexicographic_names(
    df: DataFrame, key_cols: Sequence[str], store: Store
) -> DataFrame:
    """Replace the key columns with an order-preserving long `name`, and add each key's count as `occurrences`."""
    counts = (
        df.groupBy(*key_cols).agg(F.count("*").alias("occurrences")).orderBy(*key_cols)
    )
    return df.join(
        store(counts.withColumn("name", F.monotonically_increasing_id())),
        list(key_cols),
    ).drop(*key_cols)


def collect_by_position(value_col: str) -> Column:
    """Collect a column's values into an array ordered by `position`."""
    return F.sort_array(F.collect_list(F.struct("position", value_col)))[value_col]


def compute_suffix_ranks(sequences: DataFrame, depth: int, store: Store) -> DataFrame:
    """Rank all suffixes of the input sequences by their first `depth` symbols.

    `sequences` is a materialized table with `sequence` (a non-negative long) and `symbols` (an array of non-negative
    longs). Returns `sequence`, `position` and `rank`. Each rank is at least the number of suffixes with a smaller
    prefix and less than the number with a smaller or equal prefix. If `depth` is large enough to distinguish all
    suffixes, the ranks form the inverse suffix array.
    """
    if depth <= DIRECT_DEPTH:
        prefix = [f"symbol_{offset}" for offset in range(depth)]
        suffixes = _suffixes(
            sequences,
            **{
                name: _element_at_offset("symbols", offset)
                for offset, name in enumerate(prefix)
            },
        )
        id_cols = ["sequence", "position"]
        return compute_exclusive_prefix_sums(
            suffixes, prefix + id_cols, id_cols, {"rank": F.lit(1)}, store
        )[0]
    reduced_ranks = compute_suffix_ranks(
        store(_encode_triples(sequences, store)), math.ceil(depth / 3), store
    )
    sample = reduced_ranks.select(
        F.expr("sequence div 2").alias("sequence"),
        F.expr("2 * position + sequence % 2").alias("position"),
        "rank",
    )
    sample_ranks = sample.groupBy("sequence").agg(
        collect_by_position("rank").alias("sample_ranks")
    )
    return _merge_suffixes(
        store(
            sequences.select("sequence", "symbols").join(
                sample_ranks, "sequence", "left"
            )
        ),
        store,
    )


def _suffixes(sequences: DataFrame, **columns: Column) -> DataFrame:
    """Explode sequences into one row per suffix, evaluating `columns` against each sequence's arrays."""
    positions = sequences.select(
        "*", F.posexplode("symbols").alias("position", "symbol")
    )
    return positions.select(
        "sequence",
        "position",
        *[column.alias(name) for name, column in columns.items()],
    )


def _element_at_offset(array_col: str, offset: int) -> Column:
    return F.coalesce(F.get(array_col, F.col("position") + offset), F.lit(END_SENTINEL))


def _sample_rank(offset: int) -> Column:
    """Return the rank of the sampled suffix at `position + offset`. Two of every three positions are sampled."""
    index = F.expr(f"position + {offset} - 1 - (position + {offset}) div 3").cast("int")
    return F.coalesce(F.get("sample_ranks", index), F.lit(END_SENTINEL))


def _encode_triples(sequences: DataFrame, store: Store) -> DataFrame:
    """Reduce each sequence to two: the lexicographic names of its triples at positions 1, 4, 7, ... and 2, 5, 8, ..."""
    triple = {
        name: _element_at_offset("symbols", offset)
        for offset, name in enumerate(["first", "second", "third"])
    }
    named = with_lexicographic_names(
        _suffixes(sequences, **triple).filter("position % 3 > 0"), list(triple), store
    )
    reduced_sequence_id = F.expr("2 * sequence + position % 3 - 1").alias("sequence")
    return named.groupBy(reduced_sequence_id).agg(
        collect_by_position("name").alias("symbols")
    )


def _merge_suffixes(sequences: DataFrame, store: Store) -> DataFrame:
    """Merge the suffixes at positions 0, 3, 6, ... with the ranked sample.

    A residue-0 suffix can be compared by sample rank with a residue-1 suffix after one symbol, and with a residue-2
    suffix after two. It is therefore sorted in two lists, one per residue, and ranked by summing its predecessors.
    """
    residue = F.col("position") % 3
    suffixes = _suffixes(
        sequences,
        first=F.col("symbol"),
        second=_element_at_offset("symbols", 1),
        own_rank=F.when(residue > 0, _sample_rank(0)),
        one_on=_sample_rank(1),
        two_on=_sample_rank(2),
    )
    list_ids = F.when(residue == 0, F.array(F.lit(1), F.lit(2))).otherwise(
        F.array(residue)
    )
    in_second_list = F.col("list") == 2
    exploded = suffixes.withColumn("list", F.explode(list_ids)).withColumns(
        {
            # Use the sign bit to separate the lists while keeping the first symbol as the leading sort key.
            "first": F.when(in_second_list, F.col("first")).otherwise(
                F.col("first") + F.lit(-(2**63))
            ),
            "second": F.when(in_second_list, F.col("second")).otherwise(
                F.col("one_on")
            ),
            "third": F.when(in_second_list, F.col("two_on")).otherwise(0),
        }
    )
    counts, totals = compute_exclusive_prefix_sums(
        exploded,
        ["first", "second", "third", "sequence", "position"],
        ["sequence", "position", "list", "own_rank"],
        {f"residue_{remainder}": residue == remainder for remainder in range(3)},
        store,
    )
    n_unsampled_before = F.col("residue_0") - F.when(
        in_second_list, totals["residue_0"] // 2
    ).otherwise(0)
    sampled = counts.filter(residue > 0).select(
        "sequence", "position", F.col("own_rank") + n_unsampled_before
    )
    n_before = F.when(in_second_list, F.col("residue_2")).otherwise(
        F.col("residue_0") + F.col("residue_1")
    )
    return (
        counts.filter(residue == 0)
        .groupBy("sequence", "position")
        .agg(F.sum(n_before).alias("rank"))
        .union(sampled)
    )
