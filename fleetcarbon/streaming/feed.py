"""Streaming source of raw trips from all fleets."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetcarbon.fleets import FLEETS
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules
from fleetcarbon.operators.columns import tag_fleet, unify
from fleetcarbon.operators.frames import stack
from fleetcarbon.sources.deliveries import Landing, month_of_file
from fleetcarbon.sources.warehouse import Warehouse

FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Arrivals:
    """A micro-batch of raw `rows` with standardized column names, `vehicle_type` and `file_month`.

    `latest_files` maps each vehicle type to the month of the latest delivery in the batch, even if it was empty.
    """

    rows: DataFrame
    latest_files: Mapping[str, date] = field(default_factory=dict)


@dataclass(frozen=True)
class Feed:
    """A `stream` of new files, a function to `unpack` each micro-batch, and the schema known so far (`layout`).

    Without an `interval`, the job processes the available files and stops. With a trigger interval such as
    "5 minutes", it keeps polling for new files.
    """

    stream: DataFrame
    layout: DataFrame
    unpack: Callable[[DataFrame], Arrivals] = Arrivals
    interval: str | None = None
    rules: CleaningRules = STANDARD_RULES

    @classmethod
    def of_tables(cls, warehouse: Warehouse, **options: object) -> "Feed":
        """Stream the raw tables' files. `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source."""
        static_dfs = {fleet: warehouse.read(fleet.table("trips")) for fleet in FLEETS}
        streams = {}
        for fleet, static_df in static_dfs.items():
            name = fleet.table("trips")
            reader = warehouse.spark.readStream.schema(static_df.schema).options(
                **options
            )
            # The file source requires a directory or glob, so use a glob for single-file tables.
            is_file = warehouse.files.is_file(warehouse.path(name))
            streams[fleet] = reader.parquet(
                warehouse.path(f"{{{name}}}" if is_file else name)
            )
        return cls(unify(streams), unify(static_dfs).limit(0))

    @classmethod
    def of_landing(cls, landing: Landing, **options: object) -> "Feed":
        """Stream monthly deliveries from the landing zone.

        A file source has a fixed schema, but any delivery may introduce schema drift. The stream therefore tracks
        only file paths, and each micro-batch reads its files grouped by schema, as the load stage does.
        """
        reader = (
            landing.spark.readStream.format("binaryFile")
            .schema(FILE_LISTING)
            .options(**options)
        )
        listings = [
            tag_fleet(
                reader.load(landing.pattern(fleet)).select(
                    "_metadata.file_path", month_of_file()
                ),
                fleet,
            )
            for fleet in FLEETS
        ]
        empty_df = unify(
            {
                fleet: landing.read_months(fleet, landing.delivered(fleet))
                for fleet in FLEETS
            }
        ).limit(0)

        def read_batch_files(listing_df: DataFrame) -> Arrivals:
            files = listing_df.collect()
            fleet_dfs = {}
            latest_file_months = {}
            for fleet in FLEETS:
                if fleet_files := [
                    file for file in files if file.vehicle_type == fleet.vehicle_type
                ]:
                    fleet_dfs[fleet] = landing.read_files(
                        [unquote(file.file_path) for file in fleet_files]
                    )
                    latest_file_months[fleet.vehicle_type] = max(
                        file.file_month for file in fleet_files
                    )
            return Arrivals(
                unify(fleet_dfs) if fleet_dfs else empty_df, latest_file_months
            )

        return cls(stack(listings), empty_df, read_batch_files)

    def start(
        self, sink: Callable[[Arrivals, int], None], warehouse: Warehouse, name: str
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `sink`, resuming from the warehouse checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: sink(self.unpack(batch_df), batch_id)
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
            .start()
        )
