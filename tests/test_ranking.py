"""Check running totals and row replication against plain Python, on both the regular and skewed-key paths."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import local_frame, repeat_rows
from fleetcarbon.operators.ranking import running_totals
from fleetcarbon.session import temporary_settings

MANY_SMALL_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("max_window_rows", [0, 50, 10_000])
def test_running_totals(spark, max_window_rows, descending):
    rng = random.Random(1)
    group_sizes = {None: 400, 1: 900, 2: 60, **dict.fromkeys(range(3, 80), 3), 80: 1}
    rows = [
        (key, rng.random(), rng.randrange(5))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    totals_by_key, expected = defaultdict(int), []
    for key, value, n in sorted(rows, key=lambda row: row[1], reverse=descending):
        totals_by_key[key] += n
        expected.append((key, value, n, totals_by_key[key]))

    with temporary_settings(spark, MANY_SMALL_PARTITIONS):
        counts_df = local_frame(
            spark, rows, {"key": "bigint", "value": "double", "n": "bigint"}
        )
        order = F.desc("value") if descending else F.col("value")
        actual = running_totals(
            counts_df, ["key"], order, ["n"], max_window_rows
        ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, totals_by_key[row[0]]) for row in expected
    )


def test_skewed_group_is_split_across_partitions(spark):
    with temporary_settings(spark, MANY_SMALL_PARTITIONS):
        skewed_df = spark.range(5000).selectExpr(
            "1 AS key", "2 + id * 1e-12 AS value", "1L AS n"
        )
        totals_df = running_totals(
            skewed_df, ["key"], F.col("value"), ["n"], max_window_rows=100
        )
        partition_stats = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n_through"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 5000 / 3
    assert max(max_total for _, _, max_total in partition_stats) == 5000


def test_repeat_rows_across_chunks(spark):
    expected_counts = {"none": 0, "one": 1, "a_chunk": 4, "many": 13}
    df = local_frame(
        spark, list(expected_counts.items()), {"name": "string", "times": "bigint"}
    )
    assert Counter(
        name for name, in repeat_rows(df, "times", chunk=4).collect()
    ) == +Counter(expected_counts)
