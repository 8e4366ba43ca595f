"""Validate each version of the emission factor CSV line by line before it is used to compute trip emissions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.fleets import VEHICLE_TYPES
from fleetcarbon.functions.csv_fields import (
    parse_csv_line,
    get_value_by_header,
    parse_unsigned_int,
)
from fleetcarbon.operators.frames import stack
from fleetcarbon.session import materialize
from fleetcarbon.sources.deliveries import FACTOR_COLUMNS
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CSV_LINES = "emission_csv_lines"
EDITIONS = "factor_editions"
QUARANTINE = "factor_quarantine"
GAPS = "factor_gaps"


def judge_lines(lines_df: DataFrame) -> DataFrame:
    """Parse (`file_name`, `line_no`, `line_text`) rows using their file's header and assign a validation `status`.

    Blank lines are skipped, and the first non-blank line of a file is its header. The status is the first
    match among `malformed`, `no_type`, `bad_factor` and `repeated_type`, otherwise `ok`.
    """
    nonblank_df = lines_df.filter(F.trim("line_text") != "")
    headers_df = nonblank_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        parse_csv_line(F.min_by("line_text", "line_no")).alias("header"),
    )
    records_df = (
        nonblank_df.join(headers_df, "file_name")
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("values", parse_csv_line(F.col("line_text")))
    )
    matches_header = (F.array_size("values") == F.array_size("header")).eqNullSafe(True)
    typed_cols = []
    for name, dtype in FACTOR_COLUMNS.items():
        text = get_value_by_header(F.col("values"), F.col("header"), name)
        typed_cols.append(
            F.when(
                matches_header, text if dtype == "string" else parse_unsigned_int(text)
            ).alias(name)
        )
    error_code = (
        F.when(~F.col("fits_header"), "malformed")
        .when(F.col("vehicle_type").isNull(), "no_type")
        .when(F.col("co2_grams_per_mile").isNull(), "bad_factor")
    )
    parsed_df = materialize(
        records_df.select(
            "file_name",
            "line_no",
            "line_text",
            *typed_cols,
            matches_header.alias("fits_header"),
        )
        .withColumn("flaw", error_code)
        .drop("fits_header")
    )
    keys = ["file_name", "vehicle_type"]
    duplicates_df = (
        parsed_df.filter(F.col("flaw").isNull())
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
    )
    status = F.coalesce(
        "flaw", F.when(F.col("count") > 1, "repeated_type").otherwise("ok")
    )
    return parsed_df.join(duplicates_df, keys, "left").select(
        *parsed_df.drop("flaw").columns, status.alias("status")
    )


def missing_fleets(lines_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return a (`file_name`, `vehicle_type`) row for each fleet with no valid line in a file."""
    valid_df = validated_df.filter(
        (F.col("status") == "ok") & F.col("vehicle_type").isin(VEHICLE_TYPES)
    )
    by_file = stack(
        [lines_df.select("file_name"), valid_df.select("file_name", "vehicle_type")]
    ).groupBy("file_name")
    missing_df = by_file.agg(
        F.array_except(F.lit(VEHICLE_TYPES), F.collect_set("vehicle_type")).alias(
            "lacking"
        )
    )
    return missing_df.select("file_name", F.explode("lacking").alias("vehicle_type"))


def vet_editions(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store valid lines as lookup rows, quarantine the rest and record missing fleets. Return each line's status."""
    validated_df = judge_lines(lines_df)
    is_valid = F.col("status") == "ok"
    tables = {
        EDITIONS: validated_df.filter(is_valid).select("file_name", *FACTOR_COLUMNS),
        QUARANTINE: validated_df.filter(~is_valid).select(
            "file_name", "line_no", "line_text", "status"
        ),
        GAPS: missing_fleets(lines_df, validated_df),
    }
    warehouse.write_all(tables)
    if missing_count := warehouse.read(GAPS).count():
        log.warning(
            "%d times a factor file has no good line for a fleet; see %s",
            missing_count,
            warehouse.path(GAPS),
        )
    return validated_df


@query
def validate_factor_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each factor CSV version, quarantining lines that would give a missing, invalid or duplicate factor."""
    validated_df = vet_editions(
        Warehouse(spark, data_dir).read(CSV_LINES), Warehouse(spark, out_dir)
    )
    return validated_df.select(
        "file_name", "line_no", "vehicle_type", "co2_grams_per_mile", "status"
    )
