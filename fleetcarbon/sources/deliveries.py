"""Readers for the landing directory: monthly trip files and the emission factor CSV."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.fleets import Fleet
from fleetcarbon.operators.columns import TripColumns, as_wall_clock
from fleetcarbon.operators.frames import stack
from fleetcarbon.sources.files import FileSystem, fingerprints

FACTOR_FILE = "vehicle_emissions.csv"

# Schema of the emission factor lookup.
FACTOR_COLUMNS = {
    "vehicle_type": "string",
    "fuel_type": "string",
    "mpg_city": "bigint",
    "mpg_highway": "bigint",
    "co2_grams_per_mile": "bigint",
    "vehicle_year_avg": "bigint",
}
REQUIRED_FACTOR_COLUMNS = ("vehicle_type", "co2_grams_per_mile")

_MONTH_IN_NAME = r"_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.parquet"


def months_of(years: Iterable[int]) -> list[date]:
    """Return the first day of every month in the given years."""
    return [date(year, month, 1) for year in years for month in range(1, 13)]


def month_of_file() -> Column:
    """Parse `file_month` from the name of each row's source file."""
    month = F.substring(
        F.substring_index("_metadata.file_path", "_tripdata_", -1), 1, len("YYYY-MM")
    )
    return month.cast("date").alias("file_month")


class Landing:
    """A landing directory of `FLEET_tripdata_YYYY-MM.parquet` deliveries, each a file or a directory of part files.

    Deliveries must be published atomically, for example by renaming them into place.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = FileSystem(spark, self.folder)
        self.factor_path = f"{self.folder}/{FACTOR_FILE}"

    def path(self, fleet: Fleet, month: date) -> str:
        return f"{self.folder}/{fleet.name}_tripdata_{month:%Y-%m}.parquet"

    def pattern(self, fleet: Fleet) -> str:
        """Return a glob matching all of a fleet's deliveries."""
        return f"{self.folder}/{fleet.name}_tripdata_????-??.parquet"

    def delivered(self, fleet: Fleet) -> list[date]:
        """List the months for which a fleet has a delivery, in ascending order."""
        filename_regex = re.compile(re.escape(fleet.name) + _MONTH_IN_NAME)
        matches = map(filename_regex.fullmatch, self.files.names_in(self.folder))
        return [date.fromisoformat(f"{match[1]}-01") for match in matches if match]

    def require(self, paths: Iterable[str]) -> None:
        """Raise `FileNotFoundError` listing the missing paths, if any."""
        missing_paths = [path for path in paths if not self.files.exists(path)]
        if missing_paths:
            raise FileNotFoundError(f"Not delivered: {', '.join(missing_paths)}")

    def fingerprints(
        self, deliveries: Mapping[Fleet, Sequence[date]]
    ) -> dict[tuple[Fleet, date], str]:
        """Return a fingerprint for each given delivery, which changes on redelivery."""
        paths = {
            (fleet, month): self.path(fleet, month)
            for fleet, months in deliveries.items()
            for month in months
        }
        digests = (
            fingerprints(self.spark, list(paths.values()), rf".*/(\w+{_MONTH_IN_NAME})")
            if paths
            else {}
        )
        return {
            key: digests.get(path.rpartition("/")[2], "") for key, path in paths.items()
        }

    def read_months(self, fleet: Fleet, months: Sequence[date]) -> DataFrame:
        """Read a fleet's deliveries for the given months, tagging each row with its source `file_month`."""
        if not months:
            raise FileNotFoundError(f"Not delivered: {self.pattern(fleet)}")
        paths = [self.path(fleet, month) for month in months]
        self.require(paths)
        return self.read_files(paths)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read one fleet's deliveries, or individual part files of them.

        Schemas drift over the years, and one Parquet scan cannot read a column as two types, so files are
        grouped by schema and unioned by name. Numeric types are widened and missing columns become null.
        A file missing a required column is rejected, because cleaning would silently drop all its rows.
        """
        paths_by_schema = defaultdict(list)
        for path in reversed(paths):
            paths_by_schema[self.files.parquet_layout(path)].append(path)
        df = stack(map(self._read_alike, paths_by_schema.values()))
        return df.select(*df.drop("file_month").columns, "file_month")

    def read_factors(self) -> DataFrame:
        """Read the factor lookup with an explicit schema, matching columns by header and failing on type mismatches."""
        self.require([self.factor_path])
        options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST"}
        header = [
            name.strip().lower()
            for name in self.spark.read.csv(self.factor_path, **options).columns
        ]
        missing_cols = [name for name in REQUIRED_FACTOR_COLUMNS if name not in header]
        if missing_cols:
            raise ValueError(
                f"{self.factor_path} lacks the columns {', '.join(missing_cols)}"
            )
        schema = ", ".join(
            f"`{name}` {FACTOR_COLUMNS.get(name, 'string')}" for name in header
        )
        return self.spark.read.csv(self.factor_path, schema=schema, **options)

    def _read_alike(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.parquet(*paths)
        TripColumns.among(df.columns, ", ".join(paths))
        return as_wall_clock(df.withColumn("file_month", month_of_file()))
