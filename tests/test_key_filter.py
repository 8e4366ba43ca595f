"""The Bloom filter has no false negatives and rejects most non-matching keys."""

import pytest

from fleetcarbon.operators.key_filter import KeyFilter


@pytest.mark.parametrize("word_bits, most_passing", [(2, 20_000), (10, 2_100)])
def test_filter_splits_all_rows_without_false_negatives(spark, word_bits, most_passing):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    bloom_filter = KeyFilter(
        df.filter("key IS NULL OR key % 10 = 0"), ["key"], word_bits
    )
    passing, failing = (
        {row.key for row in split_df.collect()}
        for split_df in (bloom_filter.passing(df), bloom_filter.failing(df))
    )
    assert passing >= {None, *range(10, 20_000, 10)}
    assert len(passing) <= most_passing
    assert len(passing) + len(failing) == len(passing | failing) == 20_000
