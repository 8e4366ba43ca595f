"""General helpers for building and combining DataFrames."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.fleets import VEHICLE_TYPES


def fresh_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and widening numeric types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fit_to_table(df: DataFrame, target: DataFrame) -> DataFrame:
    """Align `df` to the target table's schema. Raises ValueError if that needs an extra column or a wider type."""
    aligned = stack([target.limit(0), df])
    if aligned.dtypes != target.dtypes:
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in aligned.dtypes
            if (name, dtype) not in target.dtypes
        ]
        raise ValueError(
            f"The stored table cannot hold {', '.join(mismatches)}; rebuild it to widen it"
        )
    return aligned


def local_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    return spark.createDataFrame(pa.table(columns), ddl)


def fleet_frame(spark: SparkSession) -> DataFrame:
    """Return one row per fleet, so reports can include fleets with no data."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(VEHICLE_TYPES)).alias("vehicle_type")
    )


def each_date(start_date: date, end_date: date) -> Column:
    """Build an expression that generates one row per date from `start_date` to `end_date`, inclusive."""
    return F.explode(F.expr(f"sequence(DATE '{start_date}', DATE '{end_date}')"))


def join_nulls_equal(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 50_000) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    A row with more than `chunk` copies is exploded in chunks that are distributed across the cluster.
    """
    count = F.col(count_col)
    chunks = (
        df.filter(count > 0)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_done"
        )
    )
    copies = F.explode(
        F.sequence(F.lit(1), F.least(count - F.col("_done"), F.lit(chunk)))
    )
    return chunks.withColumn("_copy", copies).drop("_copy", "_done", count_col)
