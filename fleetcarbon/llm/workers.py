"""Run this package's NumPy kernels in Spark's Python workers, on inputs of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import fleetcarbon
from fleetcarbon.session import scratch_path
from fleetcarbon.sources.files import FileSystem

Batches = Iterator[pa.RecordBatch]

# The kernels' intermediate arrays are tens of times larger than their input; at this size they roughly fit in CPU cache.
SLICE_BYTES = 2**19

_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on every executor, unless it was already submitted as an archive."""
    root = Path(fleetcarbon.__file__).parent
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        path = f"{scratch_path(spark)}.zip"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.qualified(path))
        _SHIPPED.add(sc.applicationId)


def runs_of_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices by total size. A slice may exceed `limit` by less than its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Chunk non-null texts into slices of about `max_bytes`, without splitting any text."""
    return runs_of_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def map_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column,
) -> Column:
    """Apply `kernel` to a non-null text column as an Arrow UDF. The kernel must return one value per text."""
    ship_package(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(batch[chunk]) for chunk in text_slices(batch)])

    # Mark the UDF as nondeterministic so Spark does not copy it into a filter, which would run the kernel twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(texts)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Transform each partition as a stream of Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def plain_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting 1,000 rows at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, 1000):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, 1000).columns)
            )


def record_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
