"""Helpers for file listings, Parquet footers and marker files on any file system configured in Spark."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """Wrapper around the Hadoop file system for `root`. Table data is only ever written through Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names_in(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory does not exist."""
        return sorted(
            status.getPath().getName()
            for status in self._matches(f"{directory}/{pattern}")
        )

    def nested_names(self, directory: str, pattern: str) -> list[tuple[str, str]]:
        """Return sorted (subdirectory, name) pairs for the entries matching a two-level glob."""
        paths = (
            status.getPath().toString()
            for status in self._matches(f"{directory}/{pattern}")
        )
        return sorted(tuple(path.split("/")[-2:]) for path in paths)

    def size_of(self, pattern: str) -> int:
        """Return the total size in bytes of everything matching a path or glob, including subdirectories."""
        return sum(
            self._hadoop.getContentSummary(status.getPath()).getLength()
            for status in self._matches(pattern)
        )

    def parquet_layout(self, path: str) -> str:
        """Return the schema string from the footer of a Parquet file, or of a directory's first part file.

        Reads the footer directly because Spark's schema inference would launch a job for every file.
        """
        file = (
            self._path(path)
            if self.is_file(path)
            else self._matches(f"{path}/[!_.]*")[0].getPath()
        )
        source = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(file, self._settings)
        with closing(
            getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                source
            )
        ) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str = "") -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Do nothing if it already exists."""
        if self.exists(path):
            return
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        with closing(self._hadoop.create(self._path(temp_path))) as stream:
            stream.write(bytearray(content))
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it on exit."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def _matches(self, pattern: str) -> Sequence:
        return self._hadoop.globStatus(self._path(pattern)) or []


def digest(*values: object) -> str:
    """Return a truncated SHA-256 hash of the values' `repr`."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def fingerprints(
    spark: SparkSession, paths: Sequence[str], group_regex: str
) -> dict[str, str]:
    """Hash the paths, sizes and modification times of the data files under `paths`, grouped by regex capture.

    No files are opened, and the aggregation runs in Spark so that it scales to large listings.
    """
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    groups = listing_df.groupBy(F.regexp_extract("path", group_regex, 1))
    summaries = groups.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).collect()
    return {group_key: digest(*summary) for group_key, *summary in summaries}


def fingerprint(
    spark: SparkSession, paths: Sequence[str], settings: object = None
) -> str:
    """Return a single hash of the job settings and the metadata of all data files under `paths`."""
    return digest(fingerprints(spark, paths, "()"), settings)
