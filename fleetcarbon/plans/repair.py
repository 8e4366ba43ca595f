"""Audit the stored clean tables against the raw source data and repair any discrepancies."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetcarbon.fleets import FLEETS, Fleet
from fleetcarbon.functions.aggregates import sum_if, sum_or_zero
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules, plausible
from fleetcarbon.operators.columns import (
    PICKUP_MONTH,
    TripColumns,
    identity_columns,
    ride_columns,
    unify,
)
from fleetcarbon.operators.frames import stack
from fleetcarbon.operators.portions import Census, in_portions
from fleetcarbon.plans.clean import clean_by_month, ride_key
from fleetcarbon.quality.checks import DataTestError
from fleetcarbon.session import checkpoint, concurrently, materialize
from fleetcarbon.sources.trip_tables import TripTable, pickup_month_of
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FINDINGS = ["invalid", "duplicates", "stale", "missing"]
HAS_FINDINGS = f"{' + '.join(FINDINGS)} > 0"
COUNTS = ["stored_rows", *FINDINGS]
FLEET_MONTH = ["vehicle_type", PICKUP_MONTH]


def audit_clean_tables(
    warehouse: Warehouse,
    raw_tables: Mapping[Fleet, DataFrame],
    rules: CleaningRules = STANDARD_RULES,
    size_stats: Mapping[Fleet, Census] | None = None,
) -> DataFrame:
    """Count `stored_rows` and four types of discrepancy per fleet and `pickup_month` (null outside the rules' years).

    `invalid` rows fail a rule, `duplicates` are extra copies of valid rows, `stale` rows are distinct valid rows absent
    from the source, and `missing` rows are source trips that are not stored. Read-only; findings do not raise.

    `size_stats` describes each fleet's stored and source rows combined. It only affects task sizing, not the results.
    """
    audits = (
        _audit_fleet(warehouse, f, raw_tables.get(f), rules, (size_stats or {}).get(f))
        for f in FLEETS
    )
    return stack(audits).select(*FLEET_MONTH, *COUNTS)


def _audit_fleet(
    warehouse: Warehouse,
    fleet: Fleet,
    raw_df: DataFrame | None,
    rules: CleaningRules,
    stats: Census | None = None,
    list_repeats: bool = False,
) -> DataFrame:
    """Audit one fleet by comparing full rows, without the fleet tag or other fleets' columns.

    Also reports the distinct source `trips`, their row count (`sent_rows`) and the maximum copies of any one trip
    (`most_sent`). With `list_repeats`, trips duplicated in the source are grouped separately from the rest of their
    month, with their `ride_key` in the `repeated` column.
    """
    stored_df = unify({fleet: warehouse.read(fleet.table("clean"))}).drop(PICKUP_MONTH)
    input_dfs = [stored_df.withColumn("is_stored", F.lit(True))]
    if raw_df is not None:
        input_dfs.append(
            plausible(unify({fleet: raw_df}), rules).withColumn(
                "is_stored", F.lit(False)
            )
        )
    union_df = stack(input_dfs).drop("vehicle_type")
    key_cols = identity_columns(union_df.drop("is_stored"))
    aggs = F.count_if("is_stored").alias("copies"), F.count_if(
        ~F.col("is_stored")
    ).alias("sent")
    counts_df = in_portions(
        union_df,
        key_cols,
        lambda df: df.groupBy(*key_cols).agg(*aggs),
        try_first=ride_columns(union_df),
        census=stats,
    )
    is_valid = rules.passes().eqNullSafe(True)
    is_stored = F.col("copies") > 0
    in_source = F.col("sent") > 0
    month = F.when(rules.tests()["year"], pickup_month_of(counts_df)).alias(
        PICKUP_MONTH
    )
    duplicate_key_cols = (
        [F.when(F.col("sent") > 1, ride_key(counts_df)).alias("repeated")]
        if list_repeats
        else []
    )
    return counts_df.groupBy(
        F.lit(fleet.vehicle_type).alias("vehicle_type"), month, *duplicate_key_cols
    ).agg(
        F.sum("copies").alias("stored_rows"),
        sum_if(~is_valid, "copies").alias("invalid"),
        (sum_if(is_valid, "copies") - F.count_if(is_valid & is_stored)).alias(
            "duplicates"
        ),
        F.count_if(is_valid & ~in_source).alias("stale"),
        F.count_if(~is_stored).alias("missing"),
        F.count_if(in_source).alias("trips"),
        F.sum("sent").alias("sent_rows"),
        F.max("sent").alias("most_sent"),
    )


def repair(
    warehouse: Warehouse,
    raw_tables: Mapping[Fleet, DataFrame],
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Reconcile the clean tables with the source trips. Return the initial audit plus each month's `rows_after`.

    Only months with findings are rewritten, unless a table has a different layout or rows outside the rules' years.
    Raises DataTestError if a second audit still finds discrepancies. The rewrite and the second audit reuse the first
    audit's results instead of counting source duplicates again.
    """
    audits = (
        _audit_fleet(warehouse, fleet, raw_tables.get(fleet), rules, list_repeats=True)
        for fleet in FLEETS
    )
    details_df = materialize(stack(audits))
    sums = [F.sum(name).alias(name) for name in (*COUNTS, "trips", "sent_rows")]
    before_df = checkpoint(
        details_df.groupBy(*FLEET_MONTH).agg(
            *sums, F.max("most_sent").alias("most_sent")
        )
    )
    audit_rows = before_df.collect()
    failed_months = [row for row in audit_rows if any(row[name] for name in FINDINGS)]

    def repair_fleet(fleet: Fleet) -> None:
        table = TripTable(warehouse, fleet.table("clean"))
        raw_df = raw_tables[fleet]
        trip_counts = {
            row.pickup_month: row.trips
            for row in failed_months
            if row.vehicle_type == fleet.vehicle_type
        }
        if not trip_counts:
            return
        duplicate_keys_df = None
        if _key_types(table.read()) == _key_types(raw_df):
            duplicate_keys_df = details_df.filter(
                F.col("vehicle_type") == fleet.vehicle_type
            ).select("repeated")
        if None in trip_counts or not table.exists():
            table.write(clean_by_month(raw_df, rules, duplicate_keys_df))
        else:
            nonempty_months = [month for month, n in trip_counts.items() if n]
            df = clean_by_month(
                raw_df.filter(pickup_month_of(raw_df).isin(nonempty_months)),
                rules,
                duplicate_keys_df,
            )
            table.replace(df, nonempty_months, trip_counts.keys() - nonempty_months)
        log.info("Repaired %d months of %s", len(trip_counts), table.name)

    concurrently(warehouse.spark, repair_fleet, raw_tables)
    size_stats = {
        fleet: _census_after_repair(audit_rows, fleet) for fleet in raw_tables
    }
    # Avoid checkpointing this audit: Spark runs out of memory during planning if a trip is heavily duplicated.
    after_df = (
        materialize(audit_clean_tables(warehouse, raw_tables, rules, size_stats))
        if failed_months
        else before_df
    )
    if remaining := after_df.filter(HAS_FINDINGS).collect():
        raise DataTestError(f"The repaired clean tables still have faults: {remaining}")
    counts_df = stack(
        [
            before_df,
            after_df.select(*FLEET_MONTH, F.col("stored_rows").alias("rows_after")),
        ]
    )
    totals = [sum_or_zero(name).alias(name) for name in (*COUNTS, "rows_after")]
    return counts_df.groupBy(*FLEET_MONTH).agg(*totals)


def _key_types(trips_df: DataFrame) -> list[str]:
    """Return the column types hashed by `ride_key`. An audit widens them if the stored and source types differ."""
    return [
        dtype for _, dtype in trips_df.select(*astuple(TripColumns.of(trips_df))).dtypes
    ]


def _census_after_repair(audit_rows: Sequence[Row], fleet: Fleet) -> Census:
    """Return input size statistics for a fleet's post-repair audit: source rows plus one stored copy of each trip."""
    rows = [row for row in audit_rows if row.vehicle_type == fleet.vehicle_type]
    return Census(
        sum(row.sent_rows + row.trips for row in rows),
        max((row.most_sent for row in rows), default=0) + 1,
    )
