"""Incremental deduplication of incoming trips against a stored table."""

from collections.abc import Collection
from datetime import date
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.functions.clock import is_one_of_dates
from fleetcarbon.operators.columns import PICKUP_MONTH, TripColumns, identity_columns
from fleetcarbon.operators.frames import stack
from fleetcarbon.operators.key_filter import KeyFilter
from fleetcarbon.session import materialize

# With this many keys, the Bloom filter's false positive rate is about 0.5%.
KEYS_PER_FILTER = 8_000_000


def possible_copies(
    stored: DataFrame, incoming: DataFrame, keys_per_filter: int = KEYS_PER_FILTER
) -> DataFrame:
    """Return stored trips that may duplicate a valid `incoming` row. The result size scales with `incoming`.

    A file contains a few late-arriving rows for nearly every past day, so history is pruned at scan time with a
    Bloom filter on their timestamps. If there are too many keys for one filter, days are batched, with one filter
    and one job per batch. A day is returned unfiltered only if it has no more stored rows than incoming rows.
    """
    columns = TripColumns.of(incoming)
    key_cols = [columns.pickup, columns.dropoff]
    pickup_day = F.to_date(columns.pickup).alias("day")
    combined = stack(
        [
            incoming.select(pickup_day, F.lit(True).alias("is_new")),
            stored.select(pickup_day),
        ]
    )
    daily_counts = combined.groupBy("day").agg(
        F.count("is_new").alias("new"), F.count("*").alias("both")
    )
    incoming_days = daily_counts.filter(F.col("new") > 0).collect()
    late_days = sorted(row for row in incoming_days if row.both > 2 * row.new)

    def filter_days(df: DataFrame, days: Collection[date]) -> DataFrame:
        if PICKUP_MONTH in df.columns:
            df = df.filter(
                is_one_of_dates(PICKUP_MONTH, [day.replace(day=1) for day in days])
            )
        return df.filter(is_one_of_dates(columns.pickup, days)).drop(PICKUP_MONTH)

    batch_ids = (
        (n_keys - 1) // max(keys_per_filter, 1)
        for n_keys in accumulate(row.new for row in late_days)
    )
    batches = [
        [row.day for row, _ in batch]
        for _, batch in groupby(zip(late_days, batch_ids), lambda pair: pair[1])
    ]
    filtered = [
        KeyFilter(filter_days(incoming, days), key_cols).passing(
            filter_days(stored, days)
        )
        for days in batches
    ]
    unfiltered = filter_days(
        stored, {row.day for row in incoming_days} - {row.day for row in late_days}
    )
    return stack([unfiltered, *filtered[:1], *map(materialize, filtered[1:])])


def new_trips(incoming: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Deduplicate valid `incoming` rows, keeping the earliest `file_month` and dropping trips already stored.

    A single aggregation finds duplicates both within the incoming rows and against the stored ones.
    """
    dfs = [incoming.withColumn("is_stored", F.lit(False))]
    if stored is not None:
        dfs.append(
            possible_copies(stored, incoming).withColumn("is_stored", F.lit(True))
        )
    trips = (
        stack(dfs)
        .groupBy(*identity_columns(incoming))
        .agg(
            F.min("file_month").alias("file_month"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )
    return trips.filter(~F.col("is_stored")).drop("is_stored")
