"""Queries for reading, standardizing, unioning and writing tables."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData
from fleetcarbon.fleets import get_stage_table_names
from fleetcarbon.operators.cleaning import clean
from fleetcarbon.operators.columns import TripColumns, tag_fleet
from fleetcarbon.operators.frames import stack
from fleetcarbon.plans.clean import store_clean
from fleetcarbon.plans.transform import build_models, store_transformed_from_raw
from fleetcarbon.sources.warehouse import Warehouse


@query
def scan_parquet(
    spark: SparkSession, data_dir: str, file_name: str = "yellow_trips.parquet"
) -> DataFrame:
    """Read all rows and columns of a Parquet file."""
    return spark.read.parquet(f"{data_dir}/{file_name}")


@query
def scan_table(
    spark: SparkSession, data_dir: str, name: str = "green_trips"
) -> DataFrame:
    """Read a warehouse table by name."""
    return Warehouse(spark, data_dir).read(name)


@query
def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw trips of all years and fleets by column name, keeping duplicates."""
    return TripData.decade(spark, data_dir).raw()


@query
def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four columns used for cleaning, resolved from their fleet-specific names."""
    return (
        TripData(spark, data_dir).raw().select("vehicle_type", *astuple(TripColumns()))
    )


@query
def tag_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with their raw column names and the `vehicle_type` added by the staging models."""
    return stack(
        tag_fleet(clean(raw_df), fleet)
        for fleet, raw_df in TripData(spark, data_dir).raw_tables.items()
    )


@query
def replace_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw trip tables in the output directory with fresh copies and return their row counts."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    for name in get_stage_table_names("trips"):
        warehouse.copy_from(source, name, ["file_month"])
    return warehouse.row_counts(get_stage_table_names("trips"))


@query
def materialize_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the models and return each model's materialization (view or table) and row count."""
    dataset = TripData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store_clean(dataset, warehouse)
    build_models(warehouse, dataset.factors)
    materializations = (
        ("staging", "view", spark.table),
        ("transformed", "table", warehouse.read),
    )
    return stack(
        read(name).select(
            F.lit(name).alias("model"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
        for stage, kind, read in materializations
        for name in get_stage_table_names(stage)
    )


@query
def stage_row_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transformed tables and return row counts for the raw, lookup and transformed tables."""
    dataset = TripData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store_transformed_from_raw(dataset, warehouse)
    raw_counts = dataset.tables.row_counts(
        [*get_stage_table_names("trips"), EMISSION_FACTORS_TABLE]
    )
    return raw_counts.unionByName(
        warehouse.row_counts(get_stage_table_names("transformed"))
    )
