"""Daily CO2 reports. Trips are aggregated first, so window functions run over calendar totals, not trip rows."""

from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import sum_or_zero, total_co2, trip_count
from fleetcarbon.functions.periods import month_of
from fleetcarbon.operators.frames import each_date, fleet_frame, stack

ROLLUP_LEVELS = ["day", "month", "quarter", "fleet", "all"]

# Relative tolerance: smaller differences between totals are floating-point error caused by summation order.
SUMMATION_NOISE = 1e-10


def gap_free_totals(trips_df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Return zero-filled `n` and `total_co2_kg` for every combination of `dimensions`, for each fleet with trips.

    `dimensions` maps each grouping column of `trips_df` to a Spark generator that produces all its values.
    """
    spine_df = fleet_frame(trips_df.sparkSession)
    for name, values in dimensions.items():
        spine_df = spine_df.withColumn(name, values)
    flagged_df = trips_df.select(
        "vehicle_type", *dimensions, "trip_co2_kgs", F.lit(1).alias("is_trip")
    )
    totals_df = (
        stack([flagged_df, spine_df])
        .groupBy("vehicle_type", *dimensions)
        .agg(
            F.count("is_trip").alias("n"),
            sum_or_zero("trip_co2_kgs").alias("total_co2_kg"),
        )
    )
    max_trip_count = F.max("n").over(Window.partitionBy("vehicle_type"))
    return (
        totals_df.withColumn("busiest", max_trip_count)
        .filter(F.col("busiest") > 0)
        .drop("busiest")
    )


def daily_totals(trips_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return `n` and `total_co2_kg` per fleet for every `pickup_date` from `start_date` to `end_date` inclusive."""
    dated_df = trips_df.withColumn("pickup_date", F.to_date("pickup"))
    return gap_free_totals(dated_df, {"pickup_date": each_date(start_date, end_date)})


def with_trend(daily_df: DataFrame) -> DataFrame:
    """Add a seven-day moving average and a year-to-date total. The daily totals must have no missing dates."""
    window_7d = (
        Window.partitionBy("vehicle_type").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    window_ytd = Window.partitionBy("vehicle_type", F.year("pickup_date")).orderBy(
        "pickup_date"
    )
    return daily_df.withColumns(
        {
            "mean_7d_kg": F.avg("total_co2_kg").over(window_7d),
            "year_to_date_kg": F.sum("total_co2_kg").over(window_ytd),
        }
    )


def unusual_days(daily_df: DataFrame, min_z: float = 3.0) -> DataFrame:
    """Return the days whose total is more than `min_z` standard deviations from the mean for their weekday."""
    weekday_window = Window.partitionBy("vehicle_type", F.dayofweek("pickup_date"))
    co2 = F.col("total_co2_kg")
    mean = F.avg(co2).over(weekday_window)
    stddev = F.stddev_samp(co2).over(weekday_window)
    z_score = F.when(stddev > SUMMATION_NOISE * mean, (co2 - mean) / stddev)
    df = daily_df.select(
        "vehicle_type",
        "pickup_date",
        co2,
        mean.alias("weekday_mean_kg"),
        z_score.alias("z_score"),
    )
    return df.filter(F.abs("z_score") > min_z)


def calendar_subtotals(trips_df: DataFrame) -> DataFrame:
    """Roll up trips, miles and CO2 at five levels: day, month, quarter, fleet and grand total."""
    daily_df = trips_df.groupBy(
        "vehicle_type", F.to_date("pickup").alias("pickup_date")
    ).agg(trip_count(), F.sum("trip_distance").alias("miles"), total_co2())
    df = daily_df.withColumns(
        {
            "quarter": F.quarter("pickup_date").cast("bigint"),
            "month": month_of("pickup_date"),
        }
    )
    keys = ["vehicle_type", "quarter", "month", "pickup_date"]
    measures = ["n", "miles", "total_co2_kg"]
    level = F.lit(ROLLUP_LEVELS)[F.bit_count(F.grouping_id())]
    subtotals_df = df.rollup(*keys).agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in measures]
    )
    return subtotals_df.select(
        "level", *keys, *measures, (F.col("total_co2_kg") / F.col("n")).alias("avg_co2")
    )


def week_grid(trips_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return fleet totals for all 168 hours of the week. `kg_per_day` divides by the weekday's count in the range."""
    dates = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    weekday_counts = Counter(day.isoweekday() % 7 for day in dates)
    num_days = F.lit([weekday_counts[weekday] for weekday in range(7)])[
        F.col("day_of_week")
    ]
    dimensions = {
        "day_of_week": F.expr("explode(sequence(0, 6))"),
        "hour_of_day": F.expr("explode(sequence(0, 23))"),
    }
    return gap_free_totals(trips_df, dimensions).withColumns(
        {
            "avg_co2": F.try_divide("total_co2_kg", "n"),
            "kg_per_day": F.try_divide("total_co2_kg", num_days),
        }
    )


def days_of(data: TripData) -> DataFrame:
    """Return zero-filled daily totals for all years covered by the dataset's cleaning rules."""
    return daily_totals(data.enriched(), data.rules.first_day, data.rules.last_day)


@query
def daily_co2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled daily CO2 series with its seven-day moving average and year-to-date total."""
    return with_trend(days_of(TripData(spark, data_dir)))


@query
def unusual_emission_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose CO2 is unusually high or low for their weekday."""
    return unusual_days(days_of(TripData(spark, data_dir)))


@query
def co2_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, miles and CO2 by day, with month, quarter and fleet subtotals and a grand total."""
    return calendar_subtotals(TripData(spark, data_dir).enriched())


@query
def hour_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fleet's CO2 by weekday and hour, for a heat map."""
    data = TripData(spark, data_dir)
    return week_grid(data.enriched(), data.rules.first_day, data.rules.last_day)
