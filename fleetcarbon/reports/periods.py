"""The main report: the highest-CO2 trip, and the hour, weekday, week and month with the highest and lowest mean CO2."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import (
    round_for_ranking,
    mean_co2,
    total_co2,
    trip_count,
)
from fleetcarbon.functions.periods import GRAINS, Grain, label_period
from fleetcarbon.operators.ranking import top_rows

SINGLE_TRIP = "trip"
EXTREMES = ["heaviest", "lightest"]
NORMAL_95_PERCENT = 1.96


def by_period(
    trips: DataFrame,
    *measures: Column,
    grains: Sequence[Grain] = GRAINS,
    overall: str | None = None,
    by: Sequence[str] = ("vehicle_type",),
) -> DataFrame:
    """Aggregate enriched trips by the `by` columns, `grain` and `period` in one pass, using grouping sets.

    If `overall` is given, each group also gets a rollup row with that grain name and a null period.
    """
    grain_cols = [grain.column for grain in grains]
    grouping_sets = [[*by, column] for column in grain_cols] + (
        [list(by)] if overall else []
    )
    grain_name = F.coalesce(
        *[F.when(F.grouping(grain.column) == 0, grain.name) for grain in grains],
        F.lit(overall),
    )
    aggregated = trips.groupingSets(grouping_sets, *by, *grain_cols).agg(
        grain_name.alias("grain"), *measures
    )
    return aggregated.withColumn("period", F.coalesce(*grain_cols)).drop(*grain_cols)


def period_means(trips: DataFrame, grains: Sequence[Grain] = GRAINS) -> DataFrame:
    """Compute the trip count (`n`) and mean CO2 per trip (`avg_co2`) for every period that has trips."""
    means = by_period(trips, trip_count(), mean_co2(), grains=grains)
    return means.select("vehicle_type", "grain", "period", _label(), "n", "avg_co2")


def ranked_periods(means: DataFrame) -> DataFrame:
    """Rank periods (`place`) by descending mean CO2 within each fleet and grain, breaking ties by lowest period."""
    window = Window.partitionBy("vehicle_type", "grain").orderBy(
        round_for_ranking("avg_co2").desc_nulls_last(), "period"
    )
    return means.withColumn("place", F.row_number().over(window).cast("bigint"))


def extremes(means: DataFrame) -> DataFrame:
    """Return the rows with the highest and lowest mean CO2 per fleet and grain, labelled in `extreme`.

    Ties go to the lowest period in both cases. Periods with a null mean (no emission factor) are excluded.
    """
    candidates = means.filter(F.col("avg_co2").isNotNull()).withColumn(
        "extreme", F.explode(F.lit(EXTREMES))
    )
    rounded_mean = round_for_ranking("avg_co2")
    sort_key = F.when(F.col("extreme") == "heaviest", -rounded_mean).otherwise(
        rounded_mean
    )
    return top_rows(
        candidates, ["vehicle_type", "grain", "extreme"], [sort_key, "period"], 1
    ).drop("place")


def hourly_summary(trips: DataFrame) -> DataFrame:
    """Pre-aggregate enriched trips by fleet, `pickup` date and hour, as input for the report and monthly totals."""
    pickup_date = F.col("pickup").cast("date").alias("pickup")
    by_hour = trips.groupBy(
        "vehicle_type", pickup_date, *[grain.column for grain in GRAINS]
    )
    return by_hour.agg(
        *_trip_measures(), total_co2(), F.count("trip_co2_kgs").alias("n_priced")
    )


def _trip_measures() -> list[Column]:
    return [
        trip_count(),
        mean_co2(),
        F.max("trip_co2_kgs").alias("max_co2"),
        F.max_by("trip_distance", "trip_co2_kgs").alias("its_distance"),
    ]


def _summary_measures() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        F.try_divide(
            F.sum(F.col("avg_co2") * F.col("n_priced")), F.sum("n_priced")
        ).alias("avg_co2"),
        F.max("max_co2").alias("max_co2"),
        F.max_by("its_distance", "max_co2").alias("its_distance"),
    ]


def report(trips: DataFrame, summarised: bool = False) -> DataFrame:
    """Compute nine rows per fleet in one pass: the highest-CO2 trip and both extremes of the four grains.

    Set `summarised` if `trips` is the pre-aggregated output of `hourly_summary`.
    """
    stats = by_period(
        trips,
        *(_summary_measures() if summarised else _trip_measures()),
        overall=SINGLE_TRIP,
    )
    is_trip = F.col("grain") == SINGLE_TRIP
    report_df = extremes(stats).filter(~is_trip | (F.col("extreme") == "heaviest"))
    return report_df.select(
        "vehicle_type",
        "grain",
        "extreme",
        "period",
        _label(),
        F.when(is_trip, F.col("max_co2")).otherwise(F.col("avg_co2")).alias("co2_kg"),
        F.when(~is_trip, F.col("n")).alias("n"),
        F.when(is_trip, F.col("its_distance")).alias("trip_distance"),
    )


def report_lines(report_df: DataFrame, vehicle_types: Sequence[str] = ()) -> list[str]:
    """Format `report` rows in display order, then add a "no data" line for each of `vehicle_types` without rows."""
    grain_order = [SINGLE_TRIP, *(grain.name for grain in GRAINS)]
    rows = sorted(
        report_df.collect(),
        key=lambda row: (row.vehicle_type, grain_order.index(row.grain), row.extreme),
    )
    missing_types = sorted(set(vehicle_types) - {row.vehicle_type for row in rows})
    return [
        *map(_line, rows),
        *(
            f"{name}: no data (no trips, or no emission factor)"
            for name in missing_types
        ),
    ]


def _line(row: Row) -> str:
    if row.grain == SINGLE_TRIP:
        return f"{row.vehicle_type} largest trip: {row.co2_kg:.4f} kg CO2 over {row.trip_distance:.2f} miles"
    return f"{row.vehicle_type} {row.extreme} {row.grain}: {row.label} ({row.co2_kg:.4f} kg CO2 per trip, n = {row.n})"


def _label() -> Column:
    return label_period(F.col("grain"), F.col("period")).alias("label")


def confidence_intervals(trips: DataFrame, z: float = NORMAL_95_PERCENT) -> DataFrame:
    """Compute an interval of `z` standard errors around each period's mean, and flag possible extremes."""
    stats = by_period(
        trips,
        trip_count(),
        mean_co2(),
        F.stddev_samp("trip_co2_kgs").alias("deviation"),
    )
    margin = z * F.col("deviation") / F.sqrt("n")
    intervals = stats.filter(F.col("n") >= 2).select(
        "vehicle_type",
        "grain",
        "period",
        "n",
        "avg_co2",
        (F.col("avg_co2") - margin).alias("low_kg"),
        (F.col("avg_co2") + margin).alias("high_kg"),
    )
    window = Window.partitionBy("vehicle_type", "grain")
    lower = round_for_ranking("low_kg")
    upper = round_for_ranking("high_kg")
    return intervals.withColumns(
        {
            "maybe_heaviest": upper >= F.max(lower).over(window),
            "maybe_lightest": lower <= F.min(upper).over(window),
        }
    )


@query
def period_co2_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every hour, weekday, week and month by mean CO2 per trip, as supporting detail for the report."""
    return ranked_periods(period_means(TripData(spark, data_dir).enriched()))


@query
def extreme_period_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% confidence intervals for the period means, flagging those that could be the highest or lowest."""
    return confidence_intervals(TripData(spark, data_dir).enriched())
