"""Apply reissued (corrected) monthly files to a fleet's stored tables."""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.fleets import YELLOW, Fleet
from fleetcarbon.functions.aggregates import total_co2, trip_count
from fleetcarbon.functions.clock import is_one_of_dates
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules
from fleetcarbon.operators.enrichment import Factors
from fleetcarbon.operators.frames import fit_to_table, local_frame, stack
from fleetcarbon.plans.load import ISSUE_MARK, applied_issues
from fleetcarbon.plans.months import refresh_fleet
from fleetcarbon.session import checkpoint
from fleetcarbon.sources.deliveries import months_of
from fleetcarbon.sources.trip_tables import TripTable
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ISSUE = {"file_month": "date", "issued_at": "timestamp_ntz"}


def latest_issues(reissues_df: DataFrame) -> dict[date, datetime]:
    """Return the latest `issued_at` timestamp for each reissued file month."""
    return dict(reissues_df.groupBy("file_month").agg(F.max("issued_at")).collect())


def _rows_of(reissues_df: DataFrame, issue_times: Mapping[date, datetime]) -> DataFrame:
    issue_keys_df = local_frame(
        reissues_df.sparkSession, list(issue_times.items()), ISSUE
    )
    return reissues_df.join(F.broadcast(issue_keys_df), list(ISSUE)).drop("issued_at")


def as_reissued(raw_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Return the raw rows with each reissued file replaced by its latest reissue."""
    issue_times = latest_issues(reissues_df)
    return stack(
        [
            raw_df.filter(~is_one_of_dates("file_month", issue_times)),
            _rows_of(reissues_df, issue_times),
        ]
    )


def swap_in_reissues(
    warehouse: Warehouse, fleet: Fleet, reissues_df: DataFrame
) -> None:
    """Overwrite each reissued raw partition with its latest reissue, unless that or a newer one is already applied.

    A reissue is marked as applied only after it is written, so retrying an interrupted run rewrites the whole month.
    """
    table_name = fleet.table("trips")
    warehouse.recover(table_name)
    pending = {
        month: issued_at
        for month, issued_at in latest_issues(reissues_df).items()
        if _stamp(issued_at) > max(applied_issues(warehouse, fleet, month), default="")
    }
    if pending:
        warehouse.replace_partitions(
            table_name,
            fit_to_table(_rows_of(reissues_df, pending), warehouse.read(table_name)),
            ["file_month"],
        )
    for month, issued_at in pending.items():
        warehouse.mark(table_name, f"{ISSUE_MARK}{month}_{_stamp(issued_at)}")
        log.info(
            "Replaced %s in %s by the issue of %s",
            f"{month:%Y-%m}",
            table_name,
            issued_at,
        )


class FleetTables:
    """One fleet's raw, clean and transformed tables, and its monthly totals."""

    def __init__(
        self,
        warehouse: Warehouse,
        fleet: Fleet,
        factors: Factors,
        rules: CleaningRules = STANDARD_RULES,
    ):
        self.warehouse = warehouse
        self.fleet = fleet
        self.factors = factors
        self.rules = rules
        self.raw, self.enriched, self.totals = map(
            fleet.table, ("trips", "transformed", "monthly_totals")
        )

    def apply_reissues(self, reissues_df: DataFrame) -> None:
        """Apply reissued files and rebuild the affected pickup months. Idempotent and safe to interrupt."""
        swap_in_reissues(self.warehouse, self.fleet, reissues_df)
        self.refresh()

    def refresh(self) -> None:
        """Refresh the clean trips, enriched trips and monthly totals from the raw table."""
        warehouse = self.warehouse
        refresh_fleet(
            TripData(warehouse.spark, warehouse.root, self.rules),
            warehouse,
            self.fleet,
            self.factors,
        )
        trips_df = TripTable(warehouse, self.enriched).read(months_of(self.rules.years))
        by_month = trips_df.groupBy(F.col("month_of_year").alias("month"))
        warehouse.write(self.totals, by_month.agg(trip_count(), total_co2()))


def _stamp(issued_at: datetime) -> str:
    return f"{issued_at:%Y%m%dT%H%M%S%f}"


def compare_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two snapshots of the monthly totals, filling in 0 where a month is missing from one."""
    old_df = before_df.withColumnsRenamed(
        {"n": "n_before", "total_co2_kg": "kg_before"}
    )
    new_df = after_df.withColumnsRenamed({"n": "n_after", "total_co2_kg": "kg_after"})
    return (
        old_df.join(new_df, "month", "full")
        .select("month", "n_before", "n_after", "kg_before", "kg_after")
        .fillna(0)
    )


@query
def replace_reissued_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply reissued monthly files to a stored copy of the yellow tables, and compare totals before and after."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    tables = FleetTables(warehouse, YELLOW, data.factors, data.rules)
    warehouse.copy_from(data.tables, tables.raw, ["file_month"])
    tables.refresh()
    before_df = checkpoint(warehouse.read(tables.totals))
    tables.apply_reissues(data.tables.read(YELLOW.table("reissues")))
    return compare_totals(before_df, warehouse.read(tables.totals))
