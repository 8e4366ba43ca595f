"""Access to the raw, clean and enriched trips of all fleets, used as the input to every query."""

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from fleetcarbon.fleets import FLEETS, Fleet, get_stage_table_names
from fleetcarbon.operators import cleaning
from fleetcarbon.operators.cleaning import (
    DECADE_RULES,
    REPORTING_YEAR,
    CleaningRules,
    session_rules,
)
from fleetcarbon.operators.columns import PICKUP_MONTH, unify
from fleetcarbon.operators.enrichment import (
    FEATURE_COLUMNS,
    Factors,
    enrich,
    factor_of_fleet,
    fleet_factors,
)
from fleetcarbon.operators.frames import stack
from fleetcarbon.session import concurrently, side_by_side, widen_shuffles
from fleetcarbon.sources.deliveries import months_of
from fleetcarbon.sources.files import digest, fingerprint
from fleetcarbon.sources.trip_tables import TripTable
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EMISSION_FACTORS_TABLE = "vehicle_emissions"
REVISIONS_TABLE = "emission_revisions"
ZONES_TABLE = "taxi_zones"


def read_stage(
    warehouse: Warehouse, stage: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Union all fleets' tables for a stage under common column names, optionally filtered by pickup year."""
    months = None if years is None else months_of(years)
    return unify(
        {
            fleet: TripTable(warehouse, fleet.table(stage)).read(months)
            for fleet in FLEETS
        }
    ).drop(PICKUP_MONTH)


class TripData:
    """Reads trips from a directory of raw tables and applies a set of cleaning rules.

    `FLEET_trips` is always read. `FLEET_archive`, if it exists, is included on request or when the rules start
    before the reporting year. The rules default to those configured on the session.

    If the end-to-end job has materialized enriched trips in the same directory from the same files and
    rules, they are reused instead of being recomputed. A report then scans only a few columns and avoids
    shuffling full rows.

    Files are listed on first use, so create a new instance to pick up later table changes. If the session
    does not set a shuffle partition count, it is increased to match the size of the raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules | None = None,
        with_archives: bool = False,
    ):
        self.spark = spark
        self.tables = Warehouse(spark, folder)
        self.rules = rules or session_rules(spark)
        self.with_archives = with_archives or self.rules.first_year < REPORTING_YEAR
        widen_shuffles(
            spark,
            (
                self.tables.path(name)
                for fleet in FLEETS
                for name in self.sources(fleet)
            ),
        )

    @classmethod
    def decade(
        cls, spark: SparkSession, folder: str, rules: CleaningRules = DECADE_RULES
    ) -> "TripData":
        """Create a dataset for a range of years, ten by default.

        Reads both the trips and archive tables of each fleet, since a pickup may be in another year's file.
        """
        return cls(spark, folder, session_rules(spark, rules), with_archives=True)

    @cached_property
    def factors(self) -> Factors:
        return fleet_factors(self.tables.read(EMISSION_FACTORS_TABLE))

    def factor(self) -> Column:
        """Return the emission factor for each row's fleet."""
        return factor_of_fleet(self.factors)

    def zones(self) -> DataFrame:
        return self.tables.read(ZONES_TABLE)

    def raw_table(self, fleet: Fleet) -> DataFrame:
        """Read a fleet's raw rows with their source column names."""
        source_tables = self.sources(fleet)
        if (
            self.rules.first_year < REPORTING_YEAR
            and fleet.table("archive") not in source_tables
        ):
            log.warning(
                "There is no %s; earlier years come from %s alone",
                fleet.table("archive"),
                *source_tables,
            )
        return stack(map(self.tables.read, source_tables))

    @cached_property
    def raw_tables(self) -> dict[Fleet, DataFrame]:
        return dict(zip(FLEETS, concurrently(self.spark, self.raw_table, FLEETS)))

    def raw(self) -> DataFrame:
        """Return all raw rows, with common column names and a `vehicle_type` column."""
        return unify(self.raw_tables)

    def clean(self) -> DataFrame:
        """Return the valid, deduplicated trips."""
        if self.has_stored_trips:
            return self.stored_trips().drop(*FEATURE_COLUMNS)
        return cleaning.clean(self.raw(), self.rules)

    def enriched(self) -> DataFrame:
        """Return the clean trips with CO2, speed and calendar columns."""
        if self.has_stored_trips:
            return self.stored_trips()
        return enrich(*side_by_side(self.spark, self.clean, lambda: self.factors))

    def stored_clean(self) -> DataFrame:
        """Read the stored clean tables without validating them. If a fleet has none, clean its raw rows instead."""
        clean_dfs = {}
        for fleet in FLEETS:
            name = fleet.table("clean")
            exists = self.tables.files.exists(self.tables.path(name))
            clean_dfs[fleet] = (
                self.tables.read(name)
                if exists
                else cleaning.clean(self.raw_tables[fleet], self.rules)
            )
        return unify(clean_dfs).drop(PICKUP_MONTH)

    def stored_trips(self) -> DataFrame:
        """Read the transformed tables for the years covered by the rules, even if they are stale."""
        return read_stage(self.tables, "transformed", self.rules.years)

    def stored_version(self) -> str:
        """Return a hash of the monthly partition versions in `stored_trips`."""
        per_table = [
            TripTable(self.tables, name).versions().items()
            for name in get_stage_table_names("transformed")
        ]
        return digest(
            [
                [entry for entry in versions if entry[0].year in self.rules.years]
                for versions in per_table
            ]
        )

    def certify_stored_trips(self) -> None:
        """Mark `stored_trips` as up to date with the current raw tables, emission factors and rules."""
        current_fingerprint = self._certificate()
        for name in get_stage_table_names("transformed"):
            self.tables.mark(name, current_fingerprint)

    @cached_property
    def has_stored_trips(self) -> bool:
        """Whether the transformed tables exist and were built from the current input files and rules."""
        table_names = get_stage_table_names("transformed")
        if not all(map(self.tables.has, table_names)):
            return False
        current_fingerprint = self._certificate()
        return all(
            self.tables.is_marked(name, current_fingerprint) for name in table_names
        )

    def sources(self, fleet: Fleet) -> list[str]:
        """Return the names of a fleet's raw source tables."""
        archive = fleet.table("archive")
        if self.with_archives and self.tables.files.exists(self.tables.path(archive)):
            return [fleet.table("trips"), archive]
        return [fleet.table("trips")]

    def warn_of_empty_years(self, years_with_trips: Iterable[int]) -> None:
        if empty_years := sorted(set(self.rules.years) - set(years_with_trips)):
            log.warning(
                "No table in %s has a trip of %s",
                self.tables.root,
                ", ".join(map(str, empty_years)),
            )

    def _certificate(self) -> str:
        names = [
            EMISSION_FACTORS_TABLE,
            *(name for fleet in FLEETS for name in self.sources(fleet)),
        ]
        return fingerprint(
            self.spark,
            [self.tables.path(name) for name in names],
            (self.rules, self.stored_version()),
        )
