"""The load stage: full and incremental ingestion of delivered files into raw tables. Rows are not modified."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData, read_stage
from fleetcarbon.fleets import FLEETS, Fleet, get_stage_table_names
from fleetcarbon.functions.periods import year_of
from fleetcarbon.operators.cleaning import STANDARD_RULES
from fleetcarbon.operators.frames import fit_to_table, local_frame
from fleetcarbon.session import concurrently, side_by_side
from fleetcarbon.sources.deliveries import Landing, months_of
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = [*get_stage_table_names("trips"), EMISSION_FACTORS_TABLE]
LOADED_FILES = "loaded_files"
RECORD_COLUMNS = {
    "vehicle_type": "string",
    "file_month": "date",
    "digest": "string",
    "load_run": "bigint",
}
ISSUE_MARK = "issue_"
ALL_FLEETS = "all_trips"
CARD_PAYMENT = 1

File = tuple[Fleet, date]
Files = Mapping[Fleet, Sequence[date]]


def files_of(landing: Landing, years: range, allow_gaps: bool = False) -> Files:
    """List each fleet's monthly files for `years`. Fails, naming all missing files, unless `allow_gaps` is set."""
    expected_months = months_of(years)
    files = {
        fleet: [month for month in landing.delivered(fleet) if month in expected_months]
        for fleet in FLEETS
    }
    missing = [
        landing.path(fleet, month)
        for fleet in FLEETS
        for month in expected_months
        if month not in files[fleet]
    ]
    if not allow_gaps:
        landing.require(missing)
    for path in missing:
        log.warning("Going on without %s, which was not delivered", path)
    return files


def load_trips(landing: Landing, warehouse: Warehouse, files: Files) -> None:
    """Overwrite the fleets' raw tables, partitioned by `file_month`. Nothing is written if a file lacks a column."""
    spark = warehouse.spark
    raw_dfs = concurrently(
        spark, lambda fleet: landing.read_months(fleet, files[fleet]), FLEETS
    )
    if warehouse.has(LOADED_FILES):
        warehouse.write(
            LOADED_FILES, _record(spark, {}, run=1), partition_by=["load_run"]
        )
    digests, _ = side_by_side(
        spark,
        lambda: landing.fingerprints(files),
        lambda: warehouse.write_all(
            dict(zip(get_stage_table_names("trips"), raw_dfs)),
            partition_by=["file_month"],
        ),
    )
    warehouse.write(
        LOADED_FILES, _record(spark, digests, run=1), partition_by=["load_run"]
    )
    log.info("Loaded %d monthly files", sum(map(len, files.values())))


def load(
    landing: Landing,
    warehouse: Warehouse,
    years: range = STANDARD_RULES.years,
    allow_gaps: bool = False,
) -> DataFrame:
    """Overwrite the three raw tables and return their row counts.

    Nothing is written if a file is missing, unless `allow_gaps` permits it.
    """
    files = files_of(landing, years, allow_gaps)
    lookup_df = landing.read_factors()
    load_trips(landing, warehouse, files)
    warehouse.write(EMISSION_FACTORS_TABLE, lookup_df)
    return warehouse.row_counts(RAW_TABLES)


def load_new_files(landing: Landing, warehouse: Warehouse) -> Files:
    """Load and return the delivered files that are not yet in the load manifest.

    Each file maps to one partition and is added to the manifest only after that partition is written. After an
    interruption, unrecorded files overwrite their partitions again, so no rows are lost or duplicated.
    """
    manifest = _read_record(warehouse)
    warehouse.require({fleet.table("trips") for fleet, _ in manifest})
    new_files = {
        fleet: [
            month
            for month in landing.delivered(fleet)
            if (fleet, month) not in manifest
        ]
        for fleet in FLEETS
    }

    def align_schema(table_name: str, df: DataFrame) -> DataFrame:
        return fit_to_table(df, warehouse.read(table_name))

    return _add_files(
        landing, warehouse, landing.fingerprints(new_files), manifest, align_schema
    )


def load_changed_files(landing: Landing, warehouse: Warehouse, files: Files) -> Files:
    """Load and return the subset of `files` that are new or were redelivered.

    Other partitions, including any reissues, are left unchanged. A table's schema is widened if a file requires it.
    """
    for table_name in get_stage_table_names("trips"):
        warehouse.recover(table_name)
    if any(
        warehouse.partition_columns(table_name) != ["file_month"]
        for table_name in get_stage_table_names("trips")
    ):
        load_trips(landing, warehouse, files)
        return files
    manifest = _read_record(warehouse)
    digests = landing.fingerprints(files)
    changed = {
        file: digest
        for file, digest in digests.items()
        if file not in manifest or manifest[file].digest != digest
    }
    return _add_files(landing, warehouse, changed, manifest, warehouse.widen_for)


def _read_record(warehouse: Warehouse) -> dict[File, Row]:
    """Return the latest manifest entry for each loaded file."""
    fleets = {fleet.vehicle_type: fleet for fleet in FLEETS}
    entries = (
        warehouse.read(LOADED_FILES).collect() if warehouse.has(LOADED_FILES) else []
    )
    return {
        (fleets[row.vehicle_type], row.file_month): row
        for row in sorted(entries, key=lambda row: row.load_run)
    }


def _add_files(
    landing: Landing,
    warehouse: Warehouse,
    digests: Mapping[File, str],
    manifest: Mapping[File, Row],
    align_schema: Callable[[str, DataFrame], DataFrame],
) -> Files:
    files = {
        fleet: [month for file_fleet, month in digests if file_fleet == fleet]
        for fleet, _ in digests
    }

    def load_fleet(fleet: Fleet) -> None:
        table_name = fleet.table("trips")
        # An original that arrives after its reissue is added to the manifest, but must not overwrite the reissue.
        months = [
            month
            for month in files[fleet]
            if (fleet, month) in manifest or not applied_issues(warehouse, fleet, month)
        ]
        if not months:
            return
        df = landing.read_months(fleet, months)
        warehouse.replace_partitions(
            table_name,
            align_schema(table_name, df) if warehouse.has(table_name) else df,
            ["file_month"],
        )
        for month in months:
            if (fleet, month) in manifest and landing.read_months(
                fleet, [month]
            ).isEmpty():
                warehouse.empty_partition(table_name, "file_month", month)

    if files:
        concurrently(warehouse.spark, load_fleet, files)
        run = max((row.load_run for row in manifest.values()), default=0) + 1
        warehouse.replace_partitions(
            LOADED_FILES, _record(warehouse.spark, digests, run), ["load_run"]
        )
    log.info("Loaded %d new or changed files", len(digests))
    return files


def applied_issues(warehouse: Warehouse, fleet: Fleet, month: date) -> list[str]:
    """Return the timestamps of the reissues applied to a file in a fleet's raw table, earliest first."""
    return warehouse.marks(fleet.table("trips"), f"{ISSUE_MARK}{month}_")


def _record(spark: SparkSession, digests: Mapping[File, str], run: int) -> DataFrame:
    rows = [
        (fleet.vehicle_type, month, digest, run)
        for (fleet, month), digest in digests.items()
    ]
    return local_frame(spark, rows, RECORD_COLUMNS).coalesce(1)


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the load run, row count and pickup time range of each file that has rows in the raw tables."""
    file_keys = ["vehicle_type", "file_month"]
    by_file = read_stage(warehouse, "trips").groupBy(*file_keys)
    file_stats_df = by_file.agg(
        F.count("*").alias("row_count"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
    )
    return warehouse.read(LOADED_FILES).drop("digest").join(file_stats_df, file_keys)


def control_totals(raw_df: DataFrame) -> DataFrame:
    """Compute control totals by fleet and file year to verify that files with different schemas loaded intact."""
    measures = {
        "row_count": F.count("*"),
        "passengers": F.sum(F.col("passenger_count").cast("double")),
        "miles": F.sum("trip_distance"),
        "card_rows": F.count_if(F.col("payment_type") == CARD_PAYMENT),
        "surcharge_rows": F.count(
            "congestion_surcharge"
            if "congestion_surcharge" in raw_df.columns
            else F.lit(None)
        ),
    }
    file_totals_df = raw_df.groupBy("vehicle_type", "file_month").agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return file_totals_df.groupBy(
        "vehicle_type", year_of("file_month").alias("file_year")
    ).agg(F.count("*").alias("files"), *[F.sum(name).alias(name) for name in measures])


@query
def unify_fleets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all fleets' raw rows into one stored trip table with common column names and a fleet identifier."""
    raw_df = TripData(spark, data_dir).raw()
    leading_cols = ["vehicle_type", "file_month"]
    warehouse = Warehouse(spark, out_dir)
    warehouse.write(
        ALL_FLEETS, raw_df.select(*leading_cols, *raw_df.drop(*leading_cols).columns)
    )
    return warehouse.read(ALL_FLEETS)
