"""Run the load, clean, transform and analysis stages as one resumable job."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData
from fleetcarbon.fleets import FLEETS, Fleet, get_stage_table_names
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules
from fleetcarbon.operators.frames import stack
from fleetcarbon.plans.analysis import REPORT, analyse
from fleetcarbon.plans.clean import note_cleaned_files
from fleetcarbon.plans.factors import apply_revisions
from fleetcarbon.plans.load import RAW_TABLES, files_of, load_changed_files
from fleetcarbon.plans.months import refresh_fleet
from fleetcarbon.plans.reissues import swap_in_reissues
from fleetcarbon.quality.checks import co2_check, enforce
from fleetcarbon.reports.monthly import SERIES
from fleetcarbon.session import concurrently, side_by_side
from fleetcarbon.sources.deliveries import Landing
from fleetcarbon.sources.files import fingerprint
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY = "refresh_history"


def run(
    landing: Landing,
    warehouse: Warehouse,
    rules: CleaningRules = STANDARD_RULES,
    allow_gaps: bool = False,
) -> DataFrame:
    """Run the pipeline from delivered files to the stored report, and return control totals for all nine tables.

    Only new and changed files are loaded, and only the affected pickup months are cleaned and enriched again.
    A new emission factor reruns the transform for its fleet only. Applied reissues and revisions are preserved.
    """
    _load(landing, warehouse, rules, allow_gaps)
    return refresh(warehouse, rules)


def keep_current(
    landing: Landing,
    warehouse: Warehouse,
    reissues: Mapping[Fleet, DataFrame] | None = None,
    revisions_df: DataFrame | None = None,
    rules: CleaningRules = STANDARD_RULES,
    refresh_no: int | None = None,
) -> DataFrame:
    """Incrementally apply new files, reissues and revisions, and return the history of the monthly totals.

    A snapshot of the totals is saved under `refresh_no`, such as a scheduler's run number. If it is omitted,
    the next number is used, and the snapshot is skipped when nothing has changed.
    """
    _load(landing, warehouse, rules, allow_gaps=True)
    for fleet, reissues_df in (reissues or {}).items():
        swap_in_reissues(warehouse, fleet, reissues_df)
    if revisions_df is not None:
        apply_revisions(warehouse, revisions_df)
    version = _derive(warehouse, rules)

    last_refresh_no, _, last_version = max(
        warehouse.marks(HISTORY), default="0_"
    ).partition("_")
    if refresh_no is not None or version != last_version:
        snapshot_no = int(last_refresh_no) + 1 if refresh_no is None else refresh_no
        totals_df = (
            warehouse.read(SERIES)
            .drop("label")
            .withColumn("refresh_no", F.lit(snapshot_no).cast("bigint"))
        )
        warehouse.replace_partitions(HISTORY, totals_df.coalesce(1), ["refresh_no"])
        warehouse.mark(HISTORY, f"{snapshot_no:012d}_{version}")
    return warehouse.read(HISTORY)


def refresh(warehouse: Warehouse, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Refresh the derived tables from the raw tables, regardless of how the raw tables were loaded."""
    _derive(warehouse, rules)
    return accounts(warehouse)


def accounts(warehouse: Warehouse) -> DataFrame:
    """Return `row_count` for each pipeline table, and `total_co2_kg` for the transformed tables and monthly series."""
    co2_aggs = {
        **dict.fromkeys(get_stage_table_names("transformed"), F.sum("trip_co2_kgs")),
        SERIES: F.sum("total_co2_kg"),
    }
    return stack(
        warehouse.read(table_name).select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            co2_aggs.get(table_name, F.lit(None)).cast("double").alias("total_co2_kg"),
        )
        for table_name in [
            *RAW_TABLES,
            *get_stage_table_names("clean"),
            *get_stage_table_names("transformed"),
            REPORT,
            SERIES,
        ]
    )


def _load(
    landing: Landing, warehouse: Warehouse, rules: CleaningRules, allow_gaps: bool
) -> None:
    spark = warehouse.spark
    files = files_of(landing, rules.years, allow_gaps)
    lookup_df = landing.read_factors()

    def load_lookup() -> None:
        warehouse.recover(EMISSION_FACTORS_TABLE)
        _build(
            warehouse,
            [EMISSION_FACTORS_TABLE],
            fingerprint(spark, [landing.factor_path]),
            lambda: warehouse.write(EMISSION_FACTORS_TABLE, lookup_df),
        )

    side_by_side(
        spark, lambda: load_changed_files(landing, warehouse, files), load_lookup
    )


def _derive(warehouse: Warehouse, rules: CleaningRules) -> str:
    """Refresh the trip tables, report and monthly series, and return the resulting version."""
    data = TripData(warehouse.spark, warehouse.root, rules)
    factors = data.factors
    concurrently(
        data.spark, lambda fleet: refresh_fleet(data, warehouse, fleet, factors), FLEETS
    )
    note_cleaned_files(data, warehouse)

    def verify_and_report() -> None:
        enforce(data.stored_trips(), [co2_check()])
        analyse(warehouse, rules.years)

    version = data.stored_version()
    _build(warehouse, [REPORT, SERIES], version, verify_and_report)
    data.certify_stored_trips()
    return version


def _build(
    warehouse: Warehouse,
    table_names: Sequence[str],
    version: str,
    run_stage: Callable[[], object],
) -> None:
    if all(
        warehouse.has(name) and warehouse.is_marked(name, version)
        for name in table_names
    ):
        log.info("Up to date: %s", ", ".join(table_names))
        return
    run_stage()
    for name in table_names:
        warehouse.mark(name, version)
