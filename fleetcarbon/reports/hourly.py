"""Reports that treat each trip as a half-open interval [pickup, dropoff) at one-second resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import trip_count
from fleetcarbon.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    to_epoch_seconds,
)


def _with_span(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"start": to_epoch_seconds("pickup"), "end": to_epoch_seconds("dropoff")}
    )


def cut_into_slots(intervals: DataFrame, slot_seconds: int) -> DataFrame:
    """Explode each interval (`start` < `end`, in seconds) into one row per time slot it overlaps.

    Adds the slot start as `slot` and the overlap bounds as `enters` and `leaves`. The maximum duration
    enforced during cleaning bounds the number of rows per trip.
    """
    start = F.col("start")
    end = F.col("end")
    step = F.lit(slot_seconds)
    segments = intervals.withColumn(
        "slot", F.explode(F.sequence(start - F.pmod(start, step), end - 1, step))
    )
    return segments.withColumns(
        {
            "enters": F.greatest("start", "slot"),
            "leaves": F.least(end, F.col("slot") + step),
        }
    )


def prorate_by_hour(trips: DataFrame) -> DataFrame:
    """Prorate each trip's CO2 across clock hours by the seconds driven in each.

    A trip without a positive duration is treated as lasting one second, so all its CO2 goes to the pickup hour.
    """
    intervals = _with_span(trips).withColumn(
        "end", F.greatest(F.col("end"), F.col("start") + 1)
    )
    overlap_fraction = (F.col("leaves") - F.col("enters")) / (
        F.col("end") - F.col("start")
    )
    hourly_totals = (
        cut_into_slots(intervals, SECONDS_PER_HOUR)
        .groupBy("vehicle_type", "slot")
        .agg(
            trip_count(),
            F.sum(F.col("trip_co2_kgs") * overlap_fraction).alias("co2_kg"),
        )
    )
    return hourly_totals.select(
        "vehicle_type",
        from_epoch_seconds(F.col("slot")).alias("hour_start"),
        "n",
        "co2_kg",
    )


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each fleet's peak concurrent trip count and when it is first reached, for each day with a pickup.

    Trips are split at midnight so that days are independent, and start and end events are netted per
    second. Each day's running sum then covers at most 86,401 rows, regardless of trip volume.
    """
    segments = cut_into_slots(
        _with_span(trips).filter(F.col("end") > F.col("start")), SECONDS_PER_DAY
    )
    events = segments.selectExpr(
        "vehicle_type",
        "slot",
        "stack(2, enters, 1, enters = start, leaves, -1, false) AS (second, step, is_pickup)",
    )
    deltas = events.groupBy("vehicle_type", "slot", "second").agg(
        F.sum("step").alias("step"), F.bool_or("is_pickup").alias("has_pickup")
    )
    window = (
        Window.partitionBy("vehicle_type", "slot")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_sort_key = F.col("under_way") * (SECONDS_PER_DAY + 1) - F.col("second")
    daily_stats = (
        deltas.withColumn("under_way", F.sum("step").over(window))
        .groupBy("vehicle_type", "slot")
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.max_by("second", peak_sort_key).alias("second"),
            F.bool_or("has_pickup").alias("has_pickup"),
        )
    )
    peak_at = from_epoch_seconds(F.col("second"))
    return daily_stats.filter("has_pickup").select(
        "vehicle_type",
        F.to_date(peak_at).alias("pickup_date"),
        "peak_trips",
        peak_at.alias("peak_at"),
    )


@query
def hourly_prorated_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly emission inventory by prorating each trip's CO2 across the clock hours it overlaps."""
    return prorate_by_hour(TripData(spark, data_dir).enriched())


@query
def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent trip count, a lower bound on the vehicles a fleet needs."""
    return daily_peaks(TripData(spark, data_dir).clean())
