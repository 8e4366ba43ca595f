"""Streaming jobs that incrementally update tables as trips arrive.

Every job resumes from its checkpoint, and every sink is idempotent. A failure at any point therefore
neither loses nor double-counts a trip, and the final tables don't depend on arrival order or batching.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import total_co2, trip_count
from fleetcarbon.geography.zones import with_borough
from fleetcarbon.operators.enrichment import FEATURE_COLUMNS
from fleetcarbon.reports.periods import by_period, extremes
from fleetcarbon.sources.warehouse import Warehouse
from fleetcarbon.streaming.feed import Arrivals, Feed
from fleetcarbon.streaming.trips import ENRICHED, Batch, Sink, follow_trips

MONTHLY_TOTALS = "live_monthly_totals"
EXTREMES = "live_period_extremes"
BOROUGH_WINDOWS = "live_borough_windows"
QUALITY = "live_quality"
QUALITY_BY_BATCH = "running_totals/live_quality"

SUMS = {"n": F.sum, "total_co2_kg": F.sum}


def upsert_monthly_totals(batch: Batch) -> None:
    """Upsert one row per fleet and month. Each is a partition, so a batch overwrites only the months it changed."""

    def summarize(trips: DataFrame) -> DataFrame:
        return trips.groupBy("vehicle_type", F.col("month_of_year").alias("month")).agg(
            trip_count(),
            total_co2(),
            F.max("trip_co2_kgs").alias("max_co2"),
            F.lit(batch.number).alias("changed_in"),
        )

    totals = batch.accumulate(
        MONTHLY_TOTALS, summarize, {**SUMS, "max_co2": F.max, "changed_in": F.max}
    )
    changed_totals = totals.filter(
        F.col("changed_in") > batch.last_recorded(MONTHLY_TOTALS)
    ).drop("changed_in")
    batch.warehouse.replace_partitions(
        MONTHLY_TOTALS, changed_totals, ["vehicle_type", "month"]
    )
    batch.record(MONTHLY_TOTALS)


def refresh_extremes(batch: Batch) -> None:
    """Update running totals per period, and write the periods with the highest and lowest average CO2 per grain."""
    totals = batch.accumulate(
        EXTREMES, lambda trips: by_period(trips, trip_count(), total_co2()), SUMS
    )
    batch.warehouse.write(
        EXTREMES,
        extremes(totals.withColumn("avg_co2", F.col("total_co2_kg") / F.col("n"))),
    )


def refresh_borough_windows(
    batch: Batch, zones: DataFrame, length: str = "1 hour", step: str = "15 minutes"
) -> None:
    """Update trip counts and CO2 per pickup borough in sliding windows. `length` must be a multiple of `step`.

    Each trip is counted once in a tumbling window of size `step`. These are then summed into the sliding windows.
    """

    def summarize(trips: DataFrame) -> DataFrame:
        joined = with_borough(trips, zones, "pulocationid", "borough")
        return joined.groupBy(
            "borough", F.window("pickup", step).start.alias("step")
        ).agg(trip_count(), total_co2())

    step_totals = batch.accumulate(BOROUGH_WINDOWS, summarize, SUMS)
    windows = step_totals.groupBy(
        "borough", F.window("step", length, step).start.alias("window_start")
    )
    batch.warehouse.write(
        BOROUGH_WINDOWS,
        windows.agg(*[F.sum(measure).alias(measure) for measure in SUMS]),
    )


def monitor_quality(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that counts raw rows failing each cleaning rule, by fleet, monthly file and meter vendor.

    Each batch's counts are written to their own partition and then summed, so replaying a batch is idempotent.
    """
    failures = feed.rules.failures()
    violations = {
        "bad_passengers": failures["passengers"],
        "bad_distance": failures["min_distance"] | failures["max_distance"],
        "bad_duration": failures["duration"],
        "bad_year": failures["year"],
        "rejected": F.greatest(*failures.values()),
    }
    keys = ["vehicle_type", "file_month", "vendorid"]
    counts = {
        "row_count": F.count("*"),
        **{name: F.count_if(condition) for name, condition in violations.items()},
    }

    def process_batch(arrivals: Arrivals, batch_id: int) -> None:
        metrics = arrivals.rows.groupBy(*keys).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        metrics = metrics.withColumns(
            {"vendorid": F.col("vendorid").cast("bigint"), "batch": F.lit(batch_id)}
        )
        warehouse.replace_partitions(QUALITY_BY_BATCH, metrics, ["batch"])
        totals = (
            warehouse.read(QUALITY_BY_BATCH)
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in counts])
        )
        warehouse.write(
            QUALITY,
            totals.withColumn("rejected_share", F.col("rejected") / F.col("row_count")),
        )

    return feed.start(process_batch, warehouse, QUALITY)


def _feed(data: TripData) -> Feed:
    return replace(Feed.of_tables(data.tables), rules=data.rules)


def _catch_up(data: TripData, out_dir: str | None, *sinks: Sink) -> Warehouse:
    """Stream the raw table files that have not yet been processed into the output directory."""
    warehouse = Warehouse(data.spark, out_dir)
    follow_trips(_feed(data), data.factors, warehouse, sinks).awaitTermination()
    return warehouse


@query
def stream_enriched_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and enrich trips as their files arrive, appending each to the enriched table exactly once."""
    base_columns = [
        "vehicle_type",
        "pickup",
        "dropoff",
        "passenger_count",
        "trip_distance",
        "total_amount",
    ]
    return (
        _catch_up(TripData(spark, data_dir), out_dir)
        .read(ENRICHED)
        .select(*base_columns, *FEATURE_COLUMNS)
    )


@query
def stream_monthly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly CO2 totals incrementally, revising months that receive late-arriving trips."""
    return _catch_up(TripData(spark, data_dir), out_dir, upsert_monthly_totals).read(
        MONTHLY_TOTALS
    )


@query
def stream_period_extremes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each fleet's hour, weekday, week and month with the highest and lowest average CO2 as trips arrive."""
    period_extremes = _catch_up(
        TripData(spark, data_dir), out_dir, refresh_extremes
    ).read(EXTREMES)
    return period_extremes.select(
        "vehicle_type", "grain", "extreme", "period", "avg_co2", "n"
    )


@query
def stream_borough_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the trip streams' CO2 per pickup borough in one-hour windows that slide every fifteen minutes."""
    data = TripData(spark, data_dir)
    return _catch_up(
        data, out_dir, partial(refresh_borough_windows, zones=data.zones())
    ).read(BOROUGH_WINDOWS)


@query
def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rule violations per monthly file and meter vendor as rows arrive, to detect bad source files early."""
    warehouse = Warehouse(spark, out_dir)
    monitor_quality(_feed(TripData(spark, data_dir)), warehouse).awaitTermination()
    return warehouse.read(QUALITY)
