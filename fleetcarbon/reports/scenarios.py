"""What-if emission scenarios: alternative vehicle types, ride pooling and time-varying emission factors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, REVISIONS_TABLE, TripData
from fleetcarbon.fleets import VEHICLE_TYPES
from fleetcarbon.functions.aggregates import sum_if, sum_or_zero, total_co2, trip_count
from fleetcarbon.functions.clock import SECONDS_PER_MINUTE, to_epoch_seconds
from fleetcarbon.functions.emissions import co2_kg
from fleetcarbon.functions.periods import year_of
from fleetcarbon.operators.columns import ROUTE, has_route
from fleetcarbon.operators.frames import stack
from fleetcarbon.operators.key_filter import KeyFilter
from fleetcarbon.operators.portions import in_portions
from fleetcarbon.operators.ranking import running_totals
from fleetcarbon.operators.revisions import factor_history
from fleetcarbon.session import materialize


def swap_vehicles(
    trips: DataFrame, factor_lookup: DataFrame, current_factor: Column
) -> DataFrame:
    """Compute each fleet's CO2 and city fuel use if its miles were driven by each vehicle type in the lookup."""
    fleet_miles = trips.groupBy("vehicle_type").agg(
        F.sum("trip_distance").alias("miles")
    )
    scenarios = factor_lookup.withColumnRenamed(
        "vehicle_type", "scenario_type"
    ).withColumn("vehicle_type", F.explode(F.lit(VEHICLE_TYPES)))
    miles = F.col("miles")
    scenario_factor = F.col("co2_grams_per_mile").cast("double")
    mpg = F.col("mpg_city")
    return scenarios.join(F.broadcast(fleet_miles), "vehicle_type").select(
        "vehicle_type",
        "scenario_type",
        miles,
        co2_kg(miles, current_factor).alias("current_kg"),
        co2_kg(miles, scenario_factor).alias("scenario_kg"),
        co2_kg(miles, current_factor - scenario_factor).alias("saved_kg"),
        F.when(mpg > 0, miles / mpg).alias("city_gallons"),
    )


def pool_rides(trips: DataFrame, slot_minutes: int = 10, seats: int = 4) -> DataFrame:
    """Estimate monthly trips and CO2 saved by pooling riders with the same route and time slot into the fewest cabs.

    The highest-CO2 trips in each pool are retained, so the estimate is conservative.
    Trips missing either zone are never pooled.
    """
    trip_kg = F.col("trip_co2_kgs")
    num_trips = F.col("n")
    pool_keys = ["vehicle_type", "month_of_year", *ROUTE, "slot"]
    slotted = trips.withColumn(
        "slot",
        F.floor(to_epoch_seconds("pickup") / (slot_minutes * SECONDS_PER_MINUTE)),
    )
    slotted = materialize(
        slotted.select(
            *pool_keys, trip_kg, F.col("passenger_count").cast("double").alias("riders")
        )
    )
    aggs = trip_count(), F.sum("riders").alias("riders")
    pools = in_portions(
        slotted.filter(has_route()),
        pool_keys,
        lambda df: df.groupBy(*pool_keys).agg(*aggs),
    )
    # Only the few pools that need fewer cabs than they have trips must be ranked.
    reducible = pools.filter(num_trips > F.ceil(F.col("riders") / seats))
    counts = (
        KeyFilter(reducible, pool_keys)
        .passing(slotted.filter(has_route()))
        .groupBy(*pool_keys, trip_kg)
        .agg(*aggs)
    )
    saved_trips = F.greatest(
        F.least(num_trips, F.col("n_through") - F.ceil(F.col("riders_total") / seats)),
        F.lit(0),
    )

    month_keys = ["vehicle_type", F.col("month_of_year").alias("month")]
    cumulative = running_totals(counts, pool_keys, trip_kg.desc(), ["n", "riders"])
    savings = cumulative.select(
        *month_keys,
        saved_trips.alias("saved_trips"),
        (saved_trips * trip_kg).alias("saved_kg"),
    )
    return (
        stack([slotted.groupBy(*month_keys).agg(trip_count(), total_co2()), savings])
        .groupBy("vehicle_type", "month")
        .agg(
            *[F.sum(name).alias(name) for name in ("n", "total_co2_kg")],
            *[sum_or_zero(name).alias(name) for name in ("saved_trips", "saved_kg")],
        )
    )


def apply_dated_factors(
    trips: DataFrame, revisions: DataFrame, flat_factor: Column
) -> DataFrame:
    """Compute yearly CO2 using the factor effective on each pickup date, alongside CO2 using a flat factor.

    Daily mileage totals are unioned with the factor changes, and the factor is then forward-filled.
    This is an as-of join on daily aggregates, which avoids a range join on individual trips.
    """
    daily_totals = trips.groupBy("vehicle_type", F.to_date("pickup").alias("day")).agg(
        trip_count(), F.sum("trip_distance").alias("miles")
    )
    factor_changes = factor_history(revisions).withColumnRenamed(
        "effective_from", "day"
    )
    as_of_window = Window.partitionBy("vehicle_type").orderBy(
        "day", F.col("n").asc_nulls_first()
    )
    effective_factor = F.last("co2_grams_per_mile", ignorenulls=True).over(as_of_window)
    miles = F.col("miles")
    return (
        stack([daily_totals, factor_changes])
        .withColumn("in_force", effective_factor)
        .filter(F.col("n").isNotNull())
        .groupBy("vehicle_type", year_of("day").alias("year"))
        .agg(
            F.sum("n").alias("n"),
            sum_if(F.col("in_force").isNull(), "n").alias("fallback_trips"),
            F.sum(miles).alias("miles"),
            F.sum(co2_kg(miles, F.coalesce("in_force", flat_factor))).alias("dated_kg"),
            F.sum(co2_kg(miles, flat_factor)).alias("flat_kg"),
        )
    )


def split_yearly_change(yearly: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in `dated_kg` into trip count, miles per trip and CO2 per mile effects.

    Uses the logarithmic mean Divisia index (LMDI; Ang, 2005), whose effects sum to the total change with no
    residual. A year is omitted unless both it and the previous year have positive emissions.
    """
    prev_year_window = (
        Window.partitionBy("vehicle_type").orderBy("year").rangeBetween(-1, -1)
    )
    kg, base_kg = F.col("dated_kg"), F.col("base_kg")
    drivers = {
        "trips": F.col("n"),
        "distance": F.col("miles") / F.col("n"),
        "factor": kg / F.col("miles"),
    }
    growth = {
        name: F.log(value) - F.max(F.log(value)).over(prev_year_window)
        for name, value in drivers.items()
    }
    yoy = yearly.withColumns(
        {"base_kg": F.max(kg).over(prev_year_window), **growth}
    ).filter((kg > 0) & (base_kg > 0))
    log_mean = F.coalesce(
        F.try_divide(kg - base_kg, F.log1p((kg - base_kg) / base_kg)), kg
    )
    effects = [(log_mean * F.col(name)).alias(f"from_{name}_kg") for name in drivers]
    return yoy.select(
        "vehicle_type",
        "year",
        kg.alias("total_co2_kg"),
        (kg - base_kg).alias("change_kg"),
        *effects,
    )


@query
def vehicle_swap_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's yearly CO2 and fuel use if it switched to each vehicle type in the lookup."""
    data = TripData(spark, data_dir)
    return swap_vehicles(
        data.clean(), data.tables.read(EMISSION_FACTORS_TABLE), data.factor()
    )


@query
def ride_pooling_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trips and CO2 saved if riders with the same route and pickup time slot shared cabs."""
    return pool_rides(TripData(spark, data_dir).enriched())


@query
def dated_factor_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten years of CO2 using the factor effective on each pickup date, compared with a flat factor."""
    data = TripData.decade(spark, data_dir)
    return apply_dated_factors(
        data.clean(), data.tables.read(REVISIONS_TABLE), data.factor()
    ).drop("miles")


@query
def co2_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each year's change in CO2 to trip count, trip distance and emission factor."""
    data = TripData.decade(spark, data_dir)
    return split_yearly_change(
        apply_dated_factors(
            data.clean(), data.tables.read(REVISIONS_TABLE), data.factor()
        )
    )
