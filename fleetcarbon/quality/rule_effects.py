"""Measure how much data each cleaning rule removes and how sensitive the results are to its thresholds."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import sum_if
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules, clean
from fleetcarbon.operators.enrichment import Factors, enrich
from fleetcarbon.operators.frames import fleet_frame, stack


def funnel(
    raw_df: DataFrame, clean_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the rows and miles remaining after each cleaning step from `raw_df` to `clean_df`.

    Evaluating the rules needs no shuffle: a single scan of four columns finds the last step that each row passes.
    """
    failures = rules.failures()
    step_names = ["raw", *failures, "duplicate"]
    final_step = len(step_names) - 1
    last_passed = F.coalesce(
        *[F.when(fails, i) for i, fails in enumerate(failures.values())],
        F.lit(final_step - 1),
    )
    union_df = stack(
        df.select("vehicle_type", "trip_distance", step.alias("survives"))
        for df, step in ((raw_df, last_passed), (clean_df, F.lit(final_step)))
    )
    # Clean trips appear in the union twice, so the rows from clean_df count only toward the final step.
    passes_step = [
        F.col("survives").between(step, max(step, final_step - 1))
        for step in range(len(step_names))
    ]
    metrics = [
        F.struct(
            F.lit(step).cast("bigint").alias("step"),
            F.lit(name).alias("rule_name"),
            F.count_if(passes_step[step]).alias("rows_left"),
            (
                F.count_if(passes_step[max(step - 1, 0)])
                - F.count_if(passes_step[step])
            ).alias("rows_dropped"),
            sum_if(passes_step[step], "trip_distance").alias("miles_left"),
        )
        for step, name in enumerate(step_names)
    ]
    agg_df = (
        stack([union_df, fleet_frame(raw_df.sparkSession)])
        .groupBy("vehicle_type")
        .agg(F.array(*metrics).alias("steps"))
    )
    return agg_df.select("vehicle_type", F.inline("steps"))


def vary_limits(
    raw_df: DataFrame,
    factors: Factors,
    mile_limits: Sequence[int] = (25, 50, 100, 200),
    second_limits: Sequence[int] = (10_800, 86_400, 172_800),
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate trips and CO2 per fleet for every combination of distance and duration limits.

    The data is cleaned once with the most permissive limits. Each combination is then a conditional aggregate.
    """
    relaxed_rules = replace(
        rules, max_miles=max(mile_limits), max_seconds=max(second_limits)
    )
    trips_df = enrich(clean(raw_df, relaxed_rules), factors).select(
        "vehicle_type",
        "trip_distance",
        "trip_co2_kgs",
        seconds_between().alias("seconds"),
    )
    metrics = []
    for miles, seconds in product(mile_limits, second_limits):
        in_range = F.expr(f"trip_distance <= {miles} AND seconds <= {seconds}")
        co2 = F.when(in_range, F.col("trip_co2_kgs"))
        metrics.append(
            F.struct(
                F.lit(miles),
                F.lit(seconds),
                F.count_if(in_range),
                F.sum(co2),
                F.avg(co2),
                F.max(co2),
            )
        )
    schema = "max_miles bigint, max_seconds bigint, n bigint, total_co2_kg double, avg_co2 double, max_co2 double"
    agg_df = (
        stack([trips_df, fleet_frame(raw_df.sparkSession)])
        .groupBy("vehicle_type")
        .agg(F.array(*metrics).cast(f"array<struct<{schema}>>").alias("outcomes"))
    )
    return agg_df.select("vehicle_type", F.inline("outcomes"))


@query
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and miles remaining after each cleaning rule, applied in order."""
    data = TripData(spark, data_dir)
    return funnel(data.raw(), data.clean())


@query
def cleaning_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how trip counts and CO2 vary with the distance and duration limits used in cleaning."""
    data = TripData(spark, data_dir)
    return vary_limits(data.raw(), data.factors)
