"""Exactly-once streaming ingestion of trips, feeding any number of derived tables.

Duplicates can arrive months apart, so no watermark could expire the state of a streaming `dropDuplicates`:
it would hold the whole year on the executors and shuffle all copies of a row to one task. Instead, each
batch is deduplicated against the trips in the target table that share its pickup times.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcarbon.operators.cleaning import plausible
from fleetcarbon.operators.columns import PICKUP_MONTH
from fleetcarbon.operators.enrichment import FEATURE_COLUMNS, Factors, enrich
from fleetcarbon.operators.frames import stack
from fleetcarbon.operators.increments import new_trips
from fleetcarbon.session import concurrently
from fleetcarbon.sources.trip_tables import by_pickup_month
from fleetcarbon.sources.warehouse import Warehouse
from fleetcarbon.streaming.feed import Arrivals, Feed

ENRICHED = "live_trips"
BATCH_MARK = "batch_"
FILE_MARK = "file_"
NO_BATCH = -1
DERIVED = ["pickup_date", *FEATURE_COLUMNS, "batch"]


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose new trips have been written to the enriched table."""

    warehouse: Warehouse
    number: int

    def trips_since(self, after_batch_id: int) -> DataFrame:
        """Return the trips from batches after `after_batch_id`, up to and including this one."""
        trips = self.warehouse.read(ENRICHED)
        return trips.filter(
            F.col("batch").between(after_batch_id + 1, self.number)
        ).drop("batch", PICKUP_MONTH)

    def latest_file(self, vehicle_type: str) -> date:
        """Return the month of a fleet's latest source file read by this batch or an earlier one."""
        markers = [
            marker.split("_")
            for marker in self.warehouse.marks(ENRICHED, f"{FILE_MARK}{vehicle_type}_")
        ]
        return max(
            (
                date.fromisoformat(month)
                for batch, month in markers
                if int(batch) <= self.number
            ),
            default=date.min,
        )

    def last_recorded(self, table: str) -> int:
        """Return the ID of the last batch committed to a table before this one, or `NO_BATCH` if there is none."""
        return max(
            (
                batch
                for batch in _recorded(self.warehouse, table)
                if batch < self.number
            ),
            default=NO_BATCH,
        )

    def is_recorded(self, table: str) -> bool:
        return self.warehouse.is_marked(table, f"{BATCH_MARK}{self.number}")

    def record(self, table: str) -> None:
        """Write this batch's commit marker for a table."""
        self.warehouse.mark(table, f"{BATCH_MARK}{self.number}")

    def accumulate(
        self,
        name: str,
        summarize: Callable[[DataFrame], DataFrame],
        merge_fns: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Merge the aggregates of the new trips into the previous running totals and return the result.

        `merge_fns` maps each measure to an aggregate function; the other columns are the grouping key. Writes
        alternate between two tables, so a replayed batch can still read the previous totals.
        """
        source, target = (
            f"running_totals/{name}_{batch_id % 2}"
            for batch_id in (self.number - 1, self.number)
        )
        last_id = self.last_recorded(source)
        parts = [summarize(self.trips_since(last_id))] + (
            [] if last_id == NO_BATCH else [self.warehouse.read(source)]
        )
        agg_exprs = [
            aggregate(measure).alias(measure)
            for measure, aggregate in merge_fns.items()
        ]
        self.warehouse.write(
            target,
            stack(parts).groupBy(*parts[0].drop(*merge_fns).columns).agg(*agg_exprs),
        )
        self.record(target)
        return self.warehouse.read(target)


Sink = Callable[[Batch], None]


def follow_trips(
    feed: Feed, factors: Factors, warehouse: Warehouse, sinks: Sequence[Sink] = ()
) -> StreamingQuery:
    """Start or resume the stream, writing each batch's new trips as one partition of the enriched table.

    Sinks must be idempotent: the latest batch is replayed on every start, which backfills newly added sinks.
    The table's schema evolves when a file has a new column or a wider type.
    """

    def enrich_trips(trips: DataFrame) -> DataFrame:
        return by_pickup_month(
            enrich(trips.withColumn("pickup_date", F.to_date("pickup")), factors)
        )

    def run_sinks(batch: Batch) -> None:
        concurrently(warehouse.spark, lambda sink: sink(batch), sinks)

    def process_batch(arrivals: Arrivals, batch_id: int) -> None:
        batch = Batch(warehouse, batch_id)
        if not batch.is_recorded(ENRICHED):
            incoming = warehouse.widen_for(
                ENRICHED, plausible(arrivals.rows, feed.rules)
            ).drop(*DERIVED, PICKUP_MONTH)
            existing = (
                warehouse.read(ENRICHED)
                .filter(F.col("batch") < batch_id)
                .drop(*DERIVED)
                if batch_id
                else None
            )
            warehouse.write_partition(
                ENRICHED,
                "batch",
                batch_id,
                enrich_trips(new_trips(incoming, existing)),
                PICKUP_MONTH,
            )
            for vehicle_type, month in arrivals.latest_files.items():
                warehouse.mark(
                    ENRICHED, f"{FILE_MARK}{vehicle_type}_{batch_id}_{month}"
                )
            batch.record(ENRICHED)
        run_sinks(batch)

    warehouse.recover(ENRICHED)
    warehouse.declare(
        ENRICHED,
        enrich_trips(feed.layout).schema.add("batch", "long"),
        ["batch", PICKUP_MONTH],
    )
    if committed_batch_ids := _recorded(warehouse, ENRICHED):
        run_sinks(Batch(warehouse, max(committed_batch_ids)))
    return feed.start(process_batch, warehouse, ENRICHED)


def _recorded(warehouse: Warehouse, table: str) -> list[int]:
    return [int(batch_id) for batch_id in warehouse.marks(table, BATCH_MARK)]
