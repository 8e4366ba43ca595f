"""Trip table storage, partitioned by pickup month regardless of data volume.

Duplicate trips share a pickup time, so each month can be cleaned, enriched with CO2 and overwritten independently.
"""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.functions.clock import is_one_of_dates
from fleetcarbon.operators.columns import PICKUP_MONTH, TripColumns
from fleetcarbon.session import concurrently
from fleetcarbon.sources.warehouse import Warehouse


def pickup_month_of(trips: DataFrame) -> Column:
    return F.trunc(TripColumns.of(trips).pickup, "month").alias(PICKUP_MONTH)


def by_pickup_month(trips: DataFrame) -> DataFrame:
    """Prepare trips for a partitioned write, with `pickup_month` as the last column.

    Trips read from a partitioned trip table are already clustered by month. Other inputs are rebalanced so that
    each task does not write a small file for every month. Large months are still split across tasks.
    """
    if PICKUP_MONTH in trips.columns:
        return trips.select(
            *[f"`{name}`" for name in trips.columns if name != PICKUP_MONTH],
            PICKUP_MONTH,
        )
    return trips.select("*", pickup_month_of(trips)).hint("rebalance", PICKUP_MONTH)


class TripTable:
    """A fleet's clean or transformed table. Each partition can have a version, cleared when its rows change."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name

    def exists(self) -> bool:
        """Return whether the table exists and is partitioned by pickup month."""
        return self.warehouse.partition_columns(self.name) == [PICKUP_MONTH]

    def months(self) -> set[date]:
        values = (
            self.warehouse.partition_values(self.name, PICKUP_MONTH)
            if self.exists()
            else []
        )
        return set(map(date.fromisoformat, values))

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given months using partition pruning."""
        trips = self.warehouse.read(self.name)
        return (
            trips
            if months is None
            else trips.filter(is_one_of_dates(PICKUP_MONTH, months))
        )

    def write(self, trips: DataFrame) -> None:
        """Overwrite the whole table."""
        self.warehouse.write(self.name, by_pickup_month(trips), [PICKUP_MONTH])

    def replace(
        self,
        trips: DataFrame,
        nonempty_months: Collection[date],
        empty_months: Collection[date] = (),
    ) -> None:
        """Overwrite `nonempty_months` with `trips`, which must cover exactly those, and truncate `empty_months`."""
        if self.months() <= {*nonempty_months, *empty_months}:
            self.write(trips)
            return
        if nonempty_months:
            aligned_df = self.warehouse.widen_for(self.name, by_pickup_month(trips))
            self.warehouse.replace_partitions(self.name, aligned_df, [PICKUP_MONTH])
        for month in empty_months:
            self.warehouse.empty_partition(self.name, PICKUP_MONTH, month)

    def versions(self) -> dict[date, str | None]:
        """Return each stored month's version, or None if it does not have exactly one version marker."""
        markers = self.warehouse.partition_marks(self.name, PICKUP_MONTH)
        tags_by_month = {
            month: markers.get(str(month), []) for month in sorted(self.months())
        }
        return {
            month: tags[0] if len(tags) == 1 else None
            for month, tags in tags_by_month.items()
        }

    def set_versions(self, versions: Mapping[date, str]) -> None:
        def write_version_marker(month: date) -> None:
            self.warehouse.mark_partition(
                self.name, PICKUP_MONTH, month, versions[month]
            )

        concurrently(self.warehouse.spark, write_version_marker, versions)
