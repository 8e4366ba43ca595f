"""A directory of named Parquet tables used to pass data between pipeline stages."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcarbon.operators.frames import stack
from fleetcarbon.session import concurrently, scratch_path
from fleetcarbon.sources.files import FileSystem

DESCRIPTION_FILE = "_table.json"
MARK_PREFIX = "_mark_"
DATA_ENTRIES = "[!_.]*"


class Warehouse:
    """Tables stored at `root/NAME.parquet`, each a single Parquet file or a directory of Parquet files.

    Writes create a metadata file last. It marks the table as complete and preserves partition column types
    and the schema of empty tables, which Parquet alone does not retain.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at `root`, or a new empty one in the cluster's shared scratch directory."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark)
        self.files = FileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table is a single file or has the metadata file of a completed write."""
        path = self.path(name)
        return self.files.is_file(path) or self.files.exists(
            f"{path}/{DESCRIPTION_FILE}"
        )

    def require(self, names: Iterable[str]) -> None:
        """Raise FileNotFoundError listing any missing or incomplete tables."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise FileNotFoundError(
                f"No complete table in {self.root} for: {', '.join(missing)}"
            )

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes, or 0 if it does not exist."""
        return self.files.size_of(self.path(name))

    def partition_columns(self, name: str) -> list[str]:
        """Return a table's partition columns, or an empty list if it is unpartitioned or was written externally."""
        return self._description(name).get("partition_by", [])

    def partition_values(self, name: str, column: str) -> list[str]:
        """Return a table's partition values as strings, parsed from its directory names."""
        return self._suffixes(name, f"{column}=")

    def read(self, name: str) -> DataFrame:
        """Read a table, including one written externally. Raise if it is missing or only partially written."""
        metadata = self._description(name)
        if not metadata:
            is_publishing = self.is_marked(
                draft_of(name), "moving"
            ) and not self.is_marked(draft_of(name), "published")
            is_incomplete = is_publishing or self.files.exists(
                f"{self.path(name)}/_temporary"
            )
            if is_incomplete or not self.files.exists(self.path(name)):
                self.require([name])
            return self.spark.read.parquet(self.path(name))
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for entry in self.files.names_in(self.root, "*.parquet"):
            name = entry.removesuffix(".parquet")
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def declare(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table's metadata file if it does not already exist."""
        metadata = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        self.files.create_text(
            f"{self.path(name)}/{DESCRIPTION_FILE}", json.dumps(metadata)
        )

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create or overwrite a table."""
        self._overwrite(name, df, partition_by, "static")

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Create or overwrite several tables concurrently."""
        concurrently(
            self.spark,
            lambda name: self.write(name, tables[name], partition_by),
            tables,
        )

    def copy_from(
        self, source: "Warehouse", name: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Copy a table from another warehouse into this one."""
        if self.files.qualified(self.root) == source.files.qualified(source.root):
            raise ValueError(
                f"A copy of {name} needs a folder other than {source.root}"
            )
        self.write(name, source.read(name), partition_by)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite). Idempotent."""
        if self.has(name) and self.partition_columns(name) != list(partition_by):
            raise ValueError(
                f"{self.path(name)} is not partitioned by {', '.join(partition_by)}"
            )
        self._overwrite(name, df, partition_by, "dynamic")

    def write_partition(
        self,
        name: str,
        column: str,
        value: object,
        df: DataFrame,
        *subpartition_by: str,
    ) -> None:
        """Overwrite one partition with `df`, optionally subpartitioned. `df` must not contain `column`."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*subpartition_by).parquet(
            f"{self.path(name)}/{column}={value}"
        )

    def empty_partition(self, name: str, column: str, value: object) -> None:
        """Truncate one partition."""
        self.write_partition(name, column, value, self.read(name).drop(column).limit(0))

    def update(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a table by applying `transform`, preserving its tags.

        The result is written once to a draft table and then renamed into place, so an interruption cannot lose data.
        """
        self.recover(name)
        self.write(
            draft_of(name), transform(self.read(name)), self.partition_columns(name)
        )
        for tag in self.marks(name):
            self.mark(draft_of(name), f"tag_{tag}")
        self._publish_draft(name)

    def recover(self, name: str) -> None:
        """Complete an update that was interrupted while publishing its draft table."""
        draft_name = draft_of(name)
        if (
            not self.has(name)
            and self.has(draft_name)
            and not self.is_marked(draft_name, "published")
        ):
            self._publish_draft(name)

    def widen_for(self, name: str, df: DataFrame) -> DataFrame:
        """Align `df` with a table's schema, first rewriting the table if it needs new columns or wider types."""
        self.recover(name)
        table_df = self.read(name)
        aligned_df = stack([table_df.limit(0), df])
        if aligned_df.dtypes != table_df.dtypes:
            self.update(name, lambda existing_df: stack([existing_df, df.limit(0)]))
        return aligned_df

    def mark(self, name: str, tag: str) -> None:
        """Tag a table with a marker file, which persists until the whole table is overwritten."""
        self.files.create_text(f"{self.path(name)}/{MARK_PREFIX}{tag}")

    def is_marked(self, name: str, tag: str) -> bool:
        return self.files.exists(f"{self.path(name)}/{MARK_PREFIX}{tag}")

    def marks(self, name: str, prefix: str = "") -> list[str]:
        """Return a table's tags that start with `prefix`, sorted and with the prefix removed."""
        return self._suffixes(name, MARK_PREFIX + prefix)

    def mark_partition(self, name: str, column: str, value: object, tag: str) -> None:
        """Tag a partition with a marker file, which persists until that partition is overwritten."""
        self.files.create_text(f"{self.path(name)}/{column}={value}/{MARK_PREFIX}{tag}")

    def partition_marks(self, name: str, column: str) -> dict[str, list[str]]:
        """Return a table's partition tags, keyed by partition value as a string."""
        tags_by_partition: dict[str, list[str]] = {}
        for partition_dir, entry in self.files.nested_names(
            self.path(name), f"{column}=*/{MARK_PREFIX}*"
        ):
            tags_by_partition.setdefault(partition_dir.partition("=")[2], []).append(
                entry.removeprefix(MARK_PREFIX)
            )
        return tags_by_partition

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each table. Counting only needs the Parquet footers."""
        return stack(
            self.read(name).select(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        )

    def _description(self, name: str) -> dict:
        path = f"{self.path(name)}/{DESCRIPTION_FILE}"
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def _suffixes(self, name: str, prefix: str) -> list[str]:
        entries = self.files.names_in(self.path(name), f"{prefix}*")
        return [entry.removeprefix(prefix) for entry in entries]

    def _overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        self.declare(name, df.schema, partition_by)

    def _publish_draft(self, name: str) -> None:
        draft_name = draft_of(name)
        if not self.is_marked(draft_name, "moving"):
            empty_writer = (
                self.spark.range(0)
                .withColumn("part", F.lit(0))
                .write.partitionBy("part")
            )
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(self.path(name))
            self.mark(draft_name, "moving")
        for entry in self.files.names_in(self.path(draft_name), DATA_ENTRIES):
            self.files.rename(
                f"{self.path(draft_name)}/{entry}", f"{self.path(name)}/{entry}"
            )
        for tag in self.marks(draft_name, "tag_"):
            self.mark(name, tag)
        self.declare(
            name,
            StructType.fromJson(self._description(draft_name)["schema"]),
            self.partition_columns(draft_name),
        )
        self.mark(draft_name, "published")


def draft_of(name: str) -> str:
    """Return the name of the draft table that stages updates to `name` before they are published."""
    return f"drafts/{name}"
