"""Incrementally refresh a fleet's clean and transformed tables by pickup month.

A month's version is a checksum of its raw rows across all source files. A month is rebuilt only if its stored
version differs from the current one, and the new version is recorded only after validation. Any job can therefore
modify the raw tables and any run can be interrupted: the next run processes only the months that are still stale.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.dataset import TripData
from fleetcarbon.fleets import Fleet
from fleetcarbon.functions.clock import is_one_of_dates
from fleetcarbon.operators.cleaning import plausible
from fleetcarbon.operators.columns import identity_columns, unify
from fleetcarbon.operators.enrichment import Factors, enrich_fleet
from fleetcarbon.plans.clean import clean_by_month
from fleetcarbon.quality.checks import Check, cleaning_checks, enforce
from fleetcarbon.session import concurrently
from fleetcarbon.sources.files import digest, fingerprints
from fleetcarbon.sources.trip_tables import TripTable, pickup_month_of
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NO_TRIPS = "empty"
CHECKSUMS = "checksums"


class Share(NamedTuple):
    """Count and checksum of one monthly file's valid rows for one pickup month. Months are ISO dates."""

    file_month: str
    pickup_month: str
    rows: int
    checksum: str


def refresh_fleet(
    data: TripData, warehouse: Warehouse, fleet: Fleet, factors: Factors
) -> None:
    """Rebuild the stale month partitions within `data.rules.years`. Other years are left unchanged.

    Raises DataTestError if the rebuilt clean trips violate a cleaning rule.
    """
    raw_df = data.raw_table(fleet)
    stats_by_month = defaultdict(list)
    for stats in sorted(_shares(data, warehouse, fleet)):
        stats_by_month[date.fromisoformat(stats.pickup_month)].append(stats)

    def clean_months(months: Collection[date]) -> DataFrame:
        file_months = {
            date.fromisoformat(stats.file_month)
            for month in months
            for stats in stats_by_month[month]
        }
        df = raw_df.filter(is_one_of_dates("file_month", file_months)).withColumn(
            "_month", pickup_month_of(raw_df)
        )
        return clean_by_month(
            df.filter(is_one_of_dates("_month", months)).drop("_month"), data.rules
        )

    def enrich_months(months: Collection[date]) -> DataFrame:
        return enrich_fleet(
            TripTable(warehouse, fleet.table("clean")).read(months), fleet, factors
        )

    versions = {
        month: digest(month_stats, raw_df.dtypes)
        for month, month_stats in stats_by_month.items()
    }
    _catch_up(
        warehouse,
        fleet,
        "clean",
        data.rules.years,
        versions,
        clean_months,
        cleaning_checks(data.rules),
    )
    versions = {
        month: digest(version, factors.get(fleet.vehicle_type))
        for month, version in versions.items()
    }
    _catch_up(
        warehouse, fleet, "transformed", data.rules.years, versions, enrich_months
    )


def _catch_up(
    warehouse: Warehouse,
    fleet: Fleet,
    stage: str,
    years: range,
    versions: Mapping[date, str],
    build_months: Callable[[Collection[date]], DataFrame],
    checks: Sequence[Check] = (),
) -> None:
    table = TripTable(warehouse, fleet.table(stage))
    warehouse.recover(table.name)
    stored_versions = table.versions()
    stale_months = [
        month
        for month, version in versions.items()
        if stored_versions.get(month) != version
    ]
    months_to_clear = [
        month
        for month in stored_versions.keys() - versions
        if month.year in years and stored_versions[month] != NO_TRIPS
    ]
    if table.exists() and not stale_months and not months_to_clear:
        log.info("Up to date: %s", table.name)
        return
    table.replace(build_months(stale_months), stale_months, months_to_clear)
    if checks:
        enforce(unify({fleet: table.read(stale_months)}), checks)
    table.set_versions(
        {
            month: versions.get(month, NO_TRIPS)
            for month in stale_months + months_to_clear
        }
    )
    log.info(
        "Redid %s for %s",
        table.name,
        ", ".join(f"{month:%Y-%m}" for month in sorted(stale_months + months_to_clear)),
    )


def _shares(data: TripData, warehouse: Warehouse, fleet: Fleet) -> list[Share]:
    """Return the valid row counts and checksums of a fleet's raw tables, by file month and pickup month.

    Results are cached per table partition, so only changed partitions are scanned.
    """
    fs, all_stats = warehouse.files, []
    for table_name in data.sources(fleet):
        # A table that is not partitioned by file month is treated as one partition, keyed by the empty string.
        partition_fingerprints = fingerprints(
            data.spark,
            [data.tables.path(table_name)],
            r"\.parquet/file_month=([\d-]+)/",
        )
        cache_paths = {
            partition: f"{warehouse.root}/{CHECKSUMS}/{digest(fingerprint, data.rules)}"
            for partition, fingerprint in partition_fingerprints.items()
        }
        uncached = {
            partition: []
            for partition, path in cache_paths.items()
            if not fs.exists(path)
        }
        if uncached:
            raw_df = data.tables.read(table_name)
            if "" not in uncached:
                raw_df = raw_df.filter(
                    is_one_of_dates("file_month", map(date.fromisoformat, uncached))
                )
            for stats in _measure(plausible(raw_df, data.rules)):
                uncached["" if "" in uncached else stats.file_month].append(stats)
            cache_entries = [
                (cache_paths[partition], json.dumps(partition_stats))
                for partition, partition_stats in uncached.items()
            ]
            concurrently(
                data.spark, lambda entry: fs.create_text(*entry), cache_entries
            )
        all_stats += [
            Share(*values)
            for path in cache_paths.values()
            for values in json.loads(fs.read_text(path))
        ]
    return all_stats


def _measure(df: DataFrame) -> list[Share]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"`{name}`, `{name}` IS NULL" for name in identity_columns(df)
    )
    checksum = F.expr(
        f"CAST(sum(CAST(xxhash64({hash_args}) AS DECIMAL(20))) AS STRING)"
    )
    month_cols = F.col("file_month").cast("string"), pickup_month_of(df).cast("string")
    return [
        Share(*row)
        for row in df.groupBy(*month_cols).agg(F.count("*"), checksum).collect()
    ]
