"""Immutable daily CO2 totals, with late-arriving trips recorded as adjustments."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcarbon.fleets import VEHICLE_TYPES
from fleetcarbon.functions.aggregates import sum_or_zero
from fleetcarbon.operators.frames import local_frame, stack
from fleetcarbon.session import side_by_side
from fleetcarbon.sources.warehouse import Warehouse
from fleetcarbon.streaming.trips import Batch

log = logging.getLogger(__name__)

CLOSED_DAYS = "closed_days"
OPEN_DAYS = "open_days"
ADJUSTMENTS = "late_adjustments"
DAY = ["vehicle_type", "pickup_date"]
DAY_LAYOUT = (
    "vehicle_type string, pickup_date date, trips bigint, kg double, batch bigint"
)
YEAR_END = "year_end"
YEAR_END_BATCH = -1


class DailyClose:
    """Maintains daily totals and late adjustments for a stream of complete monthly files.

    A day closes once the file for its month, or a later one, has been read. Trips that arrive in a later
    file, or after the close, go to the adjustments table. Early trips are aggregated in the open days table.

    All three tables are partitioned by batch ID, and each batch reads only the output of earlier batches.
    Replaying a batch after an interruption is therefore idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def book(self, batch: Batch) -> None:
        """Process a micro-batch as a `follow_trips` sink. The feed must not split a monthly delivery across batches."""
        new_trips = batch.trips_since(batch.last_recorded(ADJUSTMENTS))
        self.warehouse.recover(ADJUSTMENTS)
        self.warehouse.declare(
            ADJUSTMENTS,
            new_trips.withColumn("batch", F.lit(0).cast("bigint")).schema,
            ["batch"],
        )
        self.warehouse.widen_for(ADJUSTMENTS, new_trips)
        for name in (CLOSED_DAYS, OPEN_DAYS):
            self.warehouse.declare(name, StructType.fromDDL(DAY_LAYOUT), ["batch"])
        if batch.is_recorded(ADJUSTMENTS):
            return
        if self.warehouse.is_marked(CLOSED_DAYS, YEAR_END):
            self.warehouse.write_partition(
                ADJUSTMENTS, "batch", batch.number, new_trips
            )
        else:
            self._close_days(
                new_trips,
                batch.number,
                {name: batch.latest_file(name) for name in VEHICLE_TYPES},
            )
        batch.record(ADJUSTMENTS)

    def close_year(self) -> None:
        """Close all remaining open days. Call this only after the stream has caught up and stopped."""
        self.warehouse.mark(CLOSED_DAYS, YEAR_END)
        open_df = self.warehouse.read(OPEN_DAYS).filter(
            ~_closed(self._closed_through())
        )
        self.warehouse.write_partition(
            CLOSED_DAYS, "batch", YEAR_END_BATCH, _add_up(open_df)
        )

    def statement(self) -> DataFrame:
        """Return the closed and late-arriving trip counts and CO2 totals by fleet and day."""
        closed_df = self.warehouse.read(CLOSED_DAYS).selectExpr(
            *DAY, "trips AS closed_trips", "kg AS closed_kg"
        )
        late_df = self.warehouse.read(ADJUSTMENTS).selectExpr(
            *DAY, "1L AS late_trips", "trip_co2_kgs AS late_kg"
        )
        agg_exprs = [
            sum_or_zero(name).alias(name)
            for name in ("closed_trips", "closed_kg", "late_trips", "late_kg")
        ]
        return stack([closed_df, late_df]).groupBy(*DAY).agg(*agg_exprs)

    def _close_days(
        self,
        new_trips: DataFrame,
        batch_id: int,
        latest_file_months: Mapping[str, date],
    ) -> None:
        """Record new trips and close completed days. The collected totals are bounded by the number of days."""
        warehouse = self.warehouse
        daily_df = new_trips.groupBy(*DAY, "file_month").agg(
            F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("kg")
        )
        daily_rows = daily_df.collect()
        prev_watermarks = self._closed_through(before_batch=batch_id)
        watermarks = {
            name: max(month, latest_file_months[name])
            for name, month in prev_watermarks.items()
        }
        for row in daily_rows:
            watermarks[row.vehicle_type] = max(
                watermarks[row.vehicle_type], row.file_month
            )

        was_closed = _closed(prev_watermarks)
        is_closed = _closed(watermarks)
        is_late = was_closed | F.expr("file_month > pickup_date")
        on_time_df = local_frame(
            warehouse.spark, daily_rows, dict(daily_df.dtypes)
        ).filter(~is_late)
        open_df = warehouse.read(OPEN_DAYS).filter(
            (F.col("batch") < batch_id) & ~was_closed
        )
        outputs = {
            ADJUSTMENTS: new_trips.filter(is_late),
            OPEN_DAYS: _add_up(on_time_df.filter(~is_closed)),
            CLOSED_DAYS: _add_up(stack([on_time_df, open_df]).filter(is_closed)),
        }
        writes = [
            partial(warehouse.write_partition, name, "batch", batch_id, df)
            for name, df in outputs.items()
        ]
        side_by_side(warehouse.spark, *writes)
        for vehicle_type, month in watermarks.items() - prev_watermarks.items():
            warehouse.mark(CLOSED_DAYS, f"{vehicle_type}_{batch_id}_{month}")
            log.info(
                "Batch %d closed %s through %s",
                batch_id,
                vehicle_type,
                f"{month:%Y-%m}",
            )

    def _closed_through(self, before_batch: float = float("inf")) -> dict[str, date]:
        """Return each fleet's watermark: the latest month closed by a batch earlier than `before_batch`."""
        watermarks = {}
        for vehicle_type in VEHICLE_TYPES:
            markers = [
                tag.split("_")
                for tag in self.warehouse.marks(CLOSED_DAYS, f"{vehicle_type}_")
            ]
            closed_months = [
                date.fromisoformat(month)
                for batch_id, month in markers
                if int(batch_id) < before_batch
            ]
            watermarks[vehicle_type] = max(closed_months, default=date.min)
        return watermarks


def _closed(watermarks: Mapping[str, date]) -> Column:
    """Build a predicate for rows whose pickup date is in or before their fleet's last closed month."""
    map_entries = ", ".join(
        f"'{vehicle_type}', DATE '{month}'"
        for vehicle_type, month in watermarks.items()
    )
    return F.expr(f"trunc(pickup_date, 'month') <= map({map_entries})[vehicle_type]")


def _add_up(daily_df: DataFrame) -> DataFrame:
    """Sum partial totals by fleet and day, coalesced to one file since a year has only a few hundred rows."""
    return (
        daily_df.coalesce(1)
        .groupBy(*DAY)
        .agg(F.sum("trips").alias("trips"), F.sum("kg").alias("kg"))
    )
