"""Incrementally merge monthly files into the clean tables, deduplicating redelivered trips.

A merge writes a file's new trips to a staging table, logs its counts in `FLEET_merges`, and then renames the
staged files into the target's month partitions. The log entry is the commit point: staged files are always
eventually published for a logged merge, and never for an unlogged one.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.fleets import Fleet
from fleetcarbon.functions.clock import is_one_of_dates
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules, plausible
from fleetcarbon.operators.columns import (
    PICKUP_MONTH,
    TripColumns,
    as_wall_clock,
    identity_columns,
)
from fleetcarbon.operators.frames import fit_to_table, local_frame, stack
from fleetcarbon.operators.increments import new_trips
from fleetcarbon.plans.clean import HOLDS_FILE
from fleetcarbon.session import concurrently
from fleetcarbon.sources.trip_tables import TripTable, by_pickup_month
from fleetcarbon.sources.warehouse import DATA_ENTRIES, Warehouse, draft_of

log = logging.getLogger(__name__)

MERGED = "merged"
MERGE_COLUMNS = {
    "vehicle_type": "string",
    "file_month": "date",
    **dict.fromkeys(
        ["raw_rows", "rejected", "inserted", "repeats", "stored_after", "merge_no"],
        "bigint",
    ),
}


class CleanTable:
    """One fleet's clean table and its merge log."""

    def __init__(
        self, warehouse: Warehouse, fleet: Fleet, rules: CleaningRules = STANDARD_RULES
    ):
        self.warehouse = warehouse
        self.fleet = fleet
        self.rules = rules
        self.name = fleet.table("clean")
        self.record = fleet.table("merges")

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Merge each unprocessed file in `raw_df` in month order, and return the full merge log."""
        raw_df = as_wall_clock(raw_df)
        merge_log = self._open(raw_df)
        cleaned_months = map(
            date.fromisoformat, self.warehouse.marks(self.name, HOLDS_FILE)
        )
        pending_df = raw_df.filter(
            ~is_one_of_dates(
                "file_month", [*cleaned_months, *(row.file_month for row in merge_log)]
            )
        )
        row_count = self.warehouse.read(self.name).count()
        for merge_no, file_stats in enumerate(
            self._describe(pending_df), start=len(merge_log) + 1
        ):
            row_count = self._merge(
                raw_df.filter(F.col("file_month") == file_stats.file_month),
                file_stats,
                row_count,
                merge_no,
            )
        return self.warehouse.read(self.record).drop("merge_no")

    def _open(self, raw_df: DataFrame) -> list[Row]:
        """Finish publishing the last committed merge and return the merge log.

        A table written by the clean stage is reused as is.
        """
        warehouse = self.warehouse
        table = TripTable(self.warehouse, self.name)
        warehouse.recover(self.name)
        if not table.exists():
            table.write(raw_df.select(*identity_columns(raw_df)).limit(0))
        if not warehouse.is_marked(self.name, MERGED):
            warehouse.write(
                self.record,
                local_frame(warehouse.spark, [], MERGE_COLUMNS),
                ["merge_no"],
            )
            warehouse.mark(self.name, MERGED)
            return []
        merge_log = warehouse.read(self.record).collect()
        if warehouse.is_marked(draft_of(self.name), f"merge_{len(merge_log)}"):
            last_merge = max(merge_log, key=lambda row: row.merge_no)
            # Skip publishing if an intervening refresh has already processed the file.
            if not warehouse.is_marked(
                self.name, f"{HOLDS_FILE}{last_merge.file_month}"
            ):
                self._publish()
        return merge_log

    def _describe(self, raw_df: DataFrame) -> list[Row]:
        """Return the `raw_rows` and `rejected` counts for each file, in month order."""
        rejected_count = F.count("*") - F.count_if(
            self.rules.passes(TripColumns.of(raw_df))
        )
        stats_df = raw_df.groupBy("file_month").agg(
            F.count("*").alias("raw_rows"), rejected_count.alias("rejected")
        )
        return sorted(stats_df.collect())

    def _merge(
        self, source_df: DataFrame, file_stats: Row, row_count: int, merge_no: int
    ) -> int:
        """Insert one file's new trips, log the merge, and return the table's updated row count."""
        warehouse = self.warehouse
        staging_table = draft_of(self.name)
        target_df = warehouse.read(self.name)
        schema_df = target_df.drop(PICKUP_MONTH).withColumn(
            "file_month", F.lit(file_stats.file_month)
        )
        inserts_df = new_trips(
            fit_to_table(plausible(source_df, self.rules), schema_df),
            target_df if row_count else None,
        )
        warehouse.write(
            staging_table,
            by_pickup_month(inserts_df.drop("file_month")),
            [PICKUP_MONTH],
        )
        warehouse.mark(staging_table, f"merge_{merge_no}")

        inserted = warehouse.read(staging_table).count()
        log_entry = (
            self.fleet.vehicle_type,
            *file_stats,
            inserted,
            file_stats.raw_rows - file_stats.rejected - inserted,
            row_count + inserted,
            merge_no,
        )
        # Overwrite the partition, since an append would also commit files left over from a killed attempt.
        warehouse.replace_partitions(
            self.record,
            local_frame(warehouse.spark, [log_entry], MERGE_COLUMNS),
            ["merge_no"],
        )
        self._publish()
        log.info(
            "Merged the file of %s into %s: %d new trips",
            f"{file_stats.file_month:%Y-%m}",
            self.name,
            inserted,
        )
        return row_count + inserted

    def _publish(self) -> None:
        """Move the remaining staged files into the table, first invalidating each target partition's version."""
        warehouse = self.warehouse
        staging_path = self.warehouse.path(draft_of(self.name))
        for partition, file in warehouse.files.nested_names(
            staging_path, f"{PICKUP_MONTH}=*/{DATA_ENTRIES}"
        ):
            warehouse.mark_partition(self.name, *partition.split("="), MERGED)
            warehouse.files.rename(
                f"{staging_path}/{partition}/{file}",
                f"{warehouse.path(self.name)}/{partition}/{file}",
            )


def merge_new_files(data: TripData, warehouse: Warehouse) -> DataFrame:
    """Merge unprocessed raw files into each fleet's clean table, and return the combined merge logs."""
    raw_tables = data.raw_tables

    def merge_fleet(fleet: Fleet) -> DataFrame:
        return CleanTable(warehouse, fleet, data.rules).catch_up(raw_tables[fleet])

    return stack(concurrently(data.spark, merge_fleet, raw_tables))


@query
def merge_monthly_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each monthly file into the clean tables, and count its inserted, duplicate and rejected rows."""
    return merge_new_files(TripData(spark, data_dir), Warehouse(spark, out_dir))
