"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports (local, HDFS, S3, GCS)."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.session import SHUFFLE_PARTITIONS
from fleetcarbon.sources.files import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def get_qualified_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, including the URI scheme that tasks require."""
    return FileSystem(spark, folder).qualified(folder)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified path. Raise if it is not empty, to avoid mixing runs."""
    filesystem = FileSystem(spark, folder)
    if filesystem.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_text(f"{folder}/_STARTED")
    return filesystem.qualified(folder)


def mark_complete(spark: SparkSession, folder: str) -> None:
    FileSystem(spark, folder).create_text(f"{folder}/_SUCCESS")


def require_complete(spark: SparkSession, folder: str) -> None:
    if not FileSystem(spark, folder).exists(f"{folder}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} was not written to the end")


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the `name` of each matching file in a folder, repartitioned for parallelism. No files are opened."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return repartition_work(
        listing.select(F.substring_index("path", "/", -1).alias("name"))
    )


def repartition_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, which Spark would otherwise pack into a few tasks."""
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` on success. A retried task overwrites its earlier output."""
    filesystem, file_path = _resolve_filesystem(path)
    temp_path = f"{file_path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def read_ranges(folder: str, ranges: Iterable[tuple]) -> Iterator[tuple[tuple, bytes]]:
    """Yield each `(file_name, offset, length, ...)` row together with the bytes in that range."""
    for file_name, rows in groupby(ranges, itemgetter(0)):
        with open_file(f"{folder}/{file_name}") as file:
            for row in rows:
                yield row, file.read_at(row[2], row[1])
