"""Builders for small test tables and landing files. All rows defined here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.fleets import GREEN, YELLOW
from fleetcarbon.operators.cleaning import clean
from fleetcarbon.operators.columns import unify
from fleetcarbon.operators.enrichment import enrich
from fleetcarbon.operators.frames import local_frame
from fleetcarbon.sources.deliveries import FACTOR_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]
LEGACY_COLUMN_TYPES = {
    "passenger_count": "double",
    "ratecodeid": "double",
    "payment_type": "int",
}
GREEN_ONLY_COLUMNS = {"ehail_fee": "double", "trip_type": "bigint"}


def _build_trip_schema(prefix: str, **column_types: str) -> dict[str, str]:
    return {
        "vendorid": "bigint",
        f"{prefix}_pickup_datetime": "timestamp_ntz",
        f"{prefix}_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        **dict.fromkeys(AMOUNT_COLUMNS, "double"),
        **column_types,
        "file_month": "date",
    }


def _reverse_columns(schema: dict[str, str]) -> dict[str, str]:
    return dict(reversed(schema.items()))


YELLOW_SCHEMA = _build_trip_schema(
    "tpep", congestion_surcharge="double", airport_fee="double"
)
TABLE_SCHEMAS = {
    "yellow_trips": YELLOW_SCHEMA,
    "green_trips": _reverse_columns(
        _build_trip_schema("lpep", congestion_surcharge="double", **GREEN_ONLY_COLUMNS)
    ),
    "yellow_archive": _reverse_columns(
        _build_trip_schema("tpep", **LEGACY_COLUMN_TYPES)
    ),
    "green_archive": _build_trip_schema(
        "lpep", **LEGACY_COLUMN_TYPES, **GREEN_ONLY_COLUMNS
    ),
    "yellow_reissues": {**YELLOW_SCHEMA, "issued_at": "timestamp_ntz"},
    "vehicle_emissions": FACTOR_COLUMNS,
    "emission_revisions": {
        "revision_id": "bigint",
        **FACTOR_COLUMNS,
        "effective_from": "date",
    },
    "emission_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "taxi_zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
}

EMISSION_FACTORS = {"yellow_taxi": 380, "green_taxi": 350}
EMISSIONS_LOOKUP = [
    {
        "vehicle_type": "yellow_taxi",
        "fuel_type": "petrol",
        "mpg_city": 24,
        "co2_grams_per_mile": 380,
    },
    {
        "vehicle_type": "green_taxi",
        "fuel_type": 'petrol, "E10"',
        "mpg_city": 0,
        "co2_grams_per_mile": 350,
    },
    {
        "vehicle_type": "Yellow_Taxi",
        "fuel_type": "diesel",
        "mpg_city": -3,
        "co2_grams_per_mile": 380,
    },
    {"vehicle_type": "pedal_cab", "co2_grams_per_mile": 0},
]
ZONES = [
    {"locationid": 1, "borough": "Harbour", "zone_name": "Quay"},
    {"locationid": 2, "borough": "harbour ", "zone_name": "Quay"},
    {"locationid": 3, "borough": None, "zone_name": " Île "},
    {"locationid": 4, "borough": "Unknown", "zone_name": None},
]


def trip(
    pickup: str | datetime = "2024-05-01 10:00:00",
    seconds: float | None = 600,
    **overrides: object,
) -> dict:
    """Build a realistic raw row for any trip table. `file_month` defaults to the pickup's calendar month in 2024."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "vendorid": 1,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "payment_type": 1,
    }
    return {
        **defaults,
        "pickup": pickup_time,
        "dropoff": (
            None if seconds is None else pickup_time + timedelta(seconds=seconds)
        ),
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "file_month": date(2024, pickup_time.month, 1),
        **overrides,
    }


def _get_column_value(row: dict, column: str) -> object:
    return row.get(column.split("_")[1] if column.endswith("_datetime") else column)


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.table(
        {
            column: [_get_column_value(row, column) for row in rows]
            for column in schema.names
        },
        schema,
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "yellow_trips"
) -> DataFrame:
    return local_frame(
        spark,
        [
            [_get_column_value(row, column) for column in TABLE_SCHEMAS[table_name]]
            for row in rows
        ],
        TABLE_SCHEMAS[table_name],
    )


def enriched(
    spark: SparkSession, yellow_rows: Sequence[dict], green_rows: Sequence[dict] = ()
) -> DataFrame:
    return enrich(
        clean(
            unify(
                {
                    YELLOW: make_dataframe(spark, yellow_rows),
                    GREEN: make_dataframe(spark, green_rows, "green_trips"),
                }
            )
        ),
        EMISSION_FACTORS,
    )


def write_tables(folder: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all tables to `folder` as Parquet. Omitted tables are empty, except the emissions and zone lookups."""
    folder.mkdir(exist_ok=True)
    rows_by_table = {
        "vehicle_emissions": EMISSIONS_LOOKUP,
        "taxi_zones": ZONES,
        **rows_by_table,
    }
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_landing_files(
    data_dir: str,
    landing_dir: Path,
    months: Iterable[int] = range(1, 13),
    year: int = 2024,
) -> str:
    """Export the given months of trips and the emissions lookup from `data_dir` as landing files."""
    landing_dir.mkdir(exist_ok=True)
    for month in months:
        for fleet in ("yellow", "green"):
            table_path = (
                f"{data_dir}/{fleet}_{'trips' if year == 2024 else 'archive'}.parquet"
            )
            monthly_trips = pq.read_table(
                table_path, filters=[("file_month", "=", date(year, month, 1))]
            )
            pq.write_table(
                monthly_trips.drop_columns("file_month"),
                landing_dir / f"{fleet}_tripdata_{year}-{month:02d}.parquet",
            )
    pyarrow.csv.write_csv(
        pq.read_table(f"{data_dir}/vehicle_emissions.parquet"),
        landing_dir / "vehicle_emissions.csv",
    )
    return str(landing_dir)


def _generate_edge_case_trips(
    rng: random.Random, min_rows: int, years: Sequence[int]
) -> list[dict]:
    choice = rng.choice
    base_times = [
        "01-01 00:00:00",
        "01-31 23:58:00",
        "02-28 23:50:00",
        "03-10 01:58:00",
        "03-10 02:30:00",
    ]
    base_times += [
        "06-15 12:09:00",
        "07-04 08:00:00",
        "11-03 01:30:00",
        "12-30 10:00:00",
        "12-31 23:58:00",
    ]
    zone_ids = [1, 1, 1, 2, 2, 3, 4, 99, -(2**63), 2**63 - 1, None]
    invalid_distances = [100.01, 0.0, -0.0, -1.0, None]
    near_duplicate_overrides = [
        {"extra": 0.0},
        {"extra": -0.0},
        {"total_amount": -12.0},
        {"tip_amount": 1.0},
    ]
    rows = []
    while len(rows) < min_rows:
        year = choice(years)
        pickup_time = datetime.fromisoformat(
            f"{choice([year] * 20 + [year - 1, year + 1, 1969, 9998]):04d}-{choice(base_times)}"
        )
        pickup_time += timedelta(
            seconds=choice(
                [0, 0, 0.9, 59, 60, 60.5, 61, 120, 121, 3600, rng.randrange(40 * 86400)]
            )
        )
        row = trip(
            pickup_time,
            choice(
                [600] * 5
                + [
                    0,
                    0.2,
                    -60,
                    1,
                    45,
                    3600,
                    7200,
                    10800,
                    86400,
                    86400.5,
                    86401,
                    172800,
                    None,
                ]
            ),
            vendorid=choice([1, 1, 1, 2, None]),
            passenger_count=choice([1] * 7 + [2, 5, 2**40, 0, -1, None]),
            trip_distance=choice(
                [1.0] * 4
                + [2.0, 2.5, 25.0, 100.0, rng.uniform(0, 9), 1e-7, *invalid_distances]
            ),
            pulocationid=choice(zone_ids),
            dolocationid=choice(zone_ids),
            store_and_fwd_flag=choice(["N", "N", "n", "N ", "", None]),
            extra=choice([0.0, -0.0, None]),
            fare_amount=choice([10.0, 10.0, 0.0, -10.0, 1e300, None]),
            total_amount=choice([12.0, 12.0, -12.0, 0.0, None]),
            congestion_surcharge=choice([2.5, None]),
            file_month=date(
                year,
                (
                    choice([pickup_time.month] * 4 + [1, 6, 11])
                    if pickup_time.month != 12
                    else 11
                ),
                1,
            ),
        )
        if rng.random() < 0.02:
            row["pickup"] = None
        rows.append(row)
        while rng.random() < 0.35:
            redelivery = {"file_month": date(year, choice([1, 2, 3, 6, 7, 11]), 1)}
            rows.append(
                {
                    **row,
                    **choice([{}, redelivery, redelivery, *near_duplicate_overrides]),
                }
            )
    return rows


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows per table from low-cardinality values so ties and near-duplicates are common. Some files are empty."""
    rng = random.Random(seed)
    choice = rng.choice
    yellow_rows = _generate_edge_case_trips(rng, 2500, [2024])
    reissues = []
    for month, issued_at in (
        (3, "2024-03-10 02:30:00.5"),
        (3, "2024-08-01"),
        (7, "2024-09-01"),
        (9, "2024-10-01"),
    ):
        sampled_rows = [
            row
            for row in yellow_rows
            if row["file_month"].month == month and rng.random() < 0.8
        ]
        reissue_metadata = {
            "file_month": date(2024, month, 1),
            "issued_at": datetime.fromisoformat(issued_at),
        }
        reissues += [
            {**row, **reissue_metadata}
            for row in sampled_rows + _generate_edge_case_trips(rng, 20, [2024])
        ]
    revisions = [
        {
            "revision_id": revision_id,
            "vehicle_type": choice(
                ["yellow_taxi"] * 4 + ["yellow_taxi ", "pedal_cab", "new_cab", None]
            ),
            "fuel_type": choice(["petrol", None]),
            "co2_grams_per_mile": choice(
                [0, 300 + revision_id, 400 + revision_id, -1, None]
            ),
            "effective_from": choice(
                [
                    date(2020, 3, 10),
                    date(2020, 12, 31),
                    date(2024, 1, 1),
                    date(2030, 1, 1),
                    None,
                ]
            ),
        }
        for revision_id in rng.sample(range(100), 60)
    ]
    csv_files = {
        "plain.csv": [
            "",
            "Vehicle_Type, co2_grams_per_mile ",
            "yellow_taxi,1",
            '"a,""b""",007',
            "c,",
            ",5",
            "d,1,2",
        ],
        "repeats.csv": [
            "vehicle_type,co2_grams_per_mile",
            "e,1",
            "e,2",
            "f,1",
            "f,x",
            None,
        ],
        "broken_header.csv": ['"vehicle_type,co2_grams_per_mile', "yellow_taxi,1"],
        "twice.csv": [
            "co2_grams_per_mile,vehicle_type,vehicle_type",
            "1,green_taxi,x",
            '2,"y" ,x',
            "x,green_taxi,",
        ],
        "no_factor.csv": ["vehicle_type", "yellow_taxi", "   ", '""'],
    }
    return {
        "yellow_trips": yellow_rows,
        "green_trips": _generate_edge_case_trips(rng, 400, [2024]) + yellow_rows[:50],
        "yellow_archive": _generate_edge_case_trips(rng, 600, [2015, 2016, 2020, 2023])
        + [{**row, "file_month": date(2023, 12, 1)} for row in yellow_rows[:200]],
        "green_archive": _generate_edge_case_trips(rng, 100, [2021]),
        "yellow_reissues": reissues,
        "emission_revisions": revisions + revisions[:10],
        "emission_csv_lines": [
            {"file_name": file_name, "line_no": 3 * index - 4, "line_text": text}
            for file_name, lines in csv_files.items()
            for index, text in enumerate(lines)
        ],
    }
