"""Resolve each fleet's trip column names and union the fleets into one table."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fleetcarbon.fleets import Fleet
from fleetcarbon.operators.frames import stack

# Accepted source names for each required column, in order of preference.
ACCEPTED_NAMES = {
    "pickup": ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup"),
    "dropoff": ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff"),
    "passengers": ("passenger_count",),
    "distance": ("trip_distance",),
}

# Ingestion metadata. These columns are not part of the trip and are ignored when deduplicating.
DELIVERY_COLUMNS = ("file_month", "issued_at")

# Partition column for stored trips: the first day of the pickup month.
PICKUP_MONTH = "pickup_month"

ROUTE = ["pulocationid", "dolocationid"]


@dataclass(frozen=True)
class TripColumns:
    """A table's names for the four columns that cleaning and enrichment read. Defaults are the canonical names."""

    pickup: str = "pickup"
    dropoff: str = "dropoff"
    passengers: str = "passenger_count"
    distance: str = "trip_distance"

    @classmethod
    def of(cls, trips: DataFrame) -> "TripColumns":
        return cls.among(trips.columns, "The trip table")

    @classmethod
    def among(cls, columns: Sequence[str], source: str) -> "TripColumns":
        """Resolve the required columns case-insensitively. Raise a ValueError naming `source` if any is missing."""
        lookup = {name.lower(): name for name in reversed(columns)}
        matches = {
            field: [lookup[name] for name in names if name in lookup]
            for field, names in ACCEPTED_NAMES.items()
        }
        missing = [
            " or ".join(ACCEPTED_NAMES[field])
            for field, names in matches.items()
            if not names
        ]
        if missing:
            raise ValueError(
                f"{source} has required columns missing: {'; '.join(missing)}. It has: {list(columns)}"
            )
        return cls(**{field: names[0] for field, names in matches.items()})


def identity_columns(trips: DataFrame) -> list[str]:
    """Return the deduplication key for trips: every column except the ingestion metadata."""
    return [name for name in trips.columns if name.lower() not in DELIVERY_COLUMNS]


def ride_columns(trips: DataFrame) -> list[str]:
    """Return a narrow, nearly unique trip key: the required columns, or all identity columns if there are none."""
    required = {name for names in ACCEPTED_NAMES.values() for name in names}
    return [
        name for name in trips.columns if name.lower() in required
    ] or identity_columns(trips)


def has_route() -> Column:
    """Return a predicate for trips whose pickup and dropoff zones are both non-null."""
    return F.expr(" AND ".join(f"{zone} IS NOT NULL" for zone in ROUTE))


def as_wall_clock(trips: DataFrame) -> DataFrame:
    """Cast time-zone-aware timestamp columns to `timestamp_ntz`, using the session time zone."""
    ltz_cols = [
        field.name
        for field in trips.schema
        if isinstance(field.dataType, TimestampType)
    ]
    return (
        trips.withColumns(
            {name: trips[name].cast("timestamp_ntz") for name in ltz_cols}
        )
        if ltz_cols
        else trips
    )


def tag_fleet(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Add the fleet's `vehicle_type` as a column."""
    return trips.withColumn("vehicle_type", F.lit(fleet.vehicle_type))


def unify(tables: Mapping[Fleet, DataFrame]) -> DataFrame:
    """Union the fleets' tables: `vehicle_type`, then all columns, with canonical names for the four required ones."""
    return stack(
        _with_common_names(as_wall_clock(trips), fleet)
        for fleet, trips in tables.items()
    )


def _with_common_names(trips: DataFrame, fleet: Fleet) -> DataFrame:
    renames = dict(zip(astuple(TripColumns.of(trips)), astuple(TripColumns())))
    columns = [
        f"`{name}` AS `{renames.get(name, name)}`"
        for name in trips.columns
        if name != "vehicle_type"
    ]
    return trips.selectExpr(f"'{fleet.vehicle_type}' AS vehicle_type", *columns)
