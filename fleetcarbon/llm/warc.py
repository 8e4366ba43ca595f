"""Write pages as WARC files, make whole-file gzip archives splittable, and read records by index.

An archive compressed as a single gzip stream can only be read sequentially, by one task. `normalise_archives` does
that once: it rewrites each record as a separate gzip member and stores the members' offsets in a sidecar index.
Any number of tasks can then read the archive in parallel, with one seek per record.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetcarbon.llm import files
from fleetcarbon.llm.columns import content_key, text_or_empty, join_sparse_lookup
from fleetcarbon.llm.scratch import Store, working_tables
from fleetcarbon.llm.warc_records import page_record, parse_records
from fleetcarbon.llm.workers import Batches, map_batches, plain_rows

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 1
GZIP_FRAMING = 16 + zlib.MAX_WBITS
ARCHIVE_BYTES_PER_SPLIT = 2**21
PAYLOAD_BYTES_PER_BATCH = 2**23

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "digest_matches": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of `page_id`, `url` and `html`, as one gzip stream per task. Return the record count.

    Among identical payloads of at least `min_revisit_bytes`, the highest `page_id` becomes the response record and the
    rest become revisit records. Rows tied for highest are all responses, and null ids sort lowest. Null html becomes an
    empty payload, and html is never truncated. Spaces and control characters in a URL are percent-encoded, and an empty
    URL reads back as null. Other columns are ignored. Empty input gives a folder marked complete, with no archives.
    """
    spark = pages.sparkSession
    folder = files.create_output_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = plain_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_FRAMING)
        n_records = 0
        with files.create_file(path) as archive:
            for row in chain([first_row], rows):
                archive.write(compressor.compress(page_record(*row, warc_date)))
                n_records += 1
            archive.write(compressor.flush())
        yield pa.record_batch({"n_records": [n_records]})

    with working_tables(spark) as store:
        return _finish(
            map_batches(
                _with_originals(pages, min_revisit_bytes, store),
                write_partition,
                "n_records bigint",
            ),
            folder,
        )


def _with_originals(pages: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payload_key = content_key(F.col("payload"))
    by_payload = df.where(F.length("payload") >= min_bytes).groupBy(
        payload_key.alias("key")
    )
    originals = by_payload.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    joined = join_sparse_lookup(
        df, payload_key, store(originals.where(F.col("n") > 1)), "group"
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("group.original.page_id"))
    return joined.select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("group.original")).alias("original"),
    )


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite each `*.warc.gz` in `source` with one gzip member per record, and index it. Return the record count.

    Each archive is decompressed in one streaming pass, with one record in memory at a time. Record bytes and order
    are preserved, so an already normalised archive is unchanged. A corrupt archive fails the job with an error that
    names it. Task retries are idempotent.
    """
    source_path, target = files.get_qualified_path(
        spark, source
    ), files.create_output_folder(spark, target)

    def rewrite_archives(batches: Batches) -> Batches:
        for (name,) in plain_rows(batches):
            try:
                yield pa.record_batch(
                    {"n_records": [_normalise(source_path, target, name)]}
                )
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{source_path}/{name} is damaged: {error}") from error

    archives = files.list_files(spark, source, f"*{ARCHIVE_SUFFIX}")
    return _finish(map_batches(archives, rewrite_archives, "n_records bigint"), target)


def _normalise(source: str, target: str, name: str) -> int:
    offset = n_records = 0
    with (
        files.open_file(f"{source}/{name}") as compressed,
        files.create_file(f"{target}/{name}{INDEX_SUFFIX}") as index,
        files.create_file(f"{target}/{name}") as archive,
    ):
        for record in parse_records(
            io.BufferedReader(gzip.GzipFile(fileobj=compressed, mode="rb"), 2**20)
        ):
            member = zlib.compress(bytes(record), COMPRESSION_LEVEL, GZIP_FRAMING)
            entry = {
                "archive": name,
                "offset": offset,
                "length": len(member),
                "record_id": record.fields.get("warc-record-id"),
                "record_type": record.fields.get("warc-type"),
                "url": record.fields.get("warc-target-uri"),
            }
            archive.write(member)
            index.write(f"{json.dumps(entry)}\n".encode())
            offset, n_records = offset + len(member), n_records + 1
    return n_records


def _finish(record_counts: DataFrame, folder: str) -> int:
    n_records = record_counts.agg(F.sum("n_records")).first()[0] or 0
    files.mark_complete(record_counts.sparkSession, folder)
    return n_records


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's `archive`, `offset`, `length`, id, type and URL."""
    files.require_complete(spark, folder)
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records of a normalised folder, or only the given index entries, with the schema `RECORD_SCHEMA`.

    Each gzip member is fetched by offset and verified against its checksum.
    """
    entries = read_index(spark, folder) if entries is None else entries
    folder = files.get_qualified_path(spark, folder)

    def read_rows(batches: Batches) -> Iterator[dict]:
        for _, member in files.read_ranges(folder, plain_rows(batches)):
            yield next(
                parse_records(io.BytesIO(zlib.decompress(member, GZIP_FRAMING)))
            ).describe()

    def read_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for row in read_rows(batches):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"") + 1000
            if batch_bytes >= PAYLOAD_BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    split = F.expr(f"offset div {ARCHIVE_BYTES_PER_SPLIT}").alias("split")
    ranges = files.repartition_work(
        entries.select("archive", "offset", "length", split), "archive", "split"
    )
    return map_batches(
        ranges.sortWithinPartitions("archive", "offset"),
        read_batches,
        from_arrow_schema(RECORD_SCHEMA),
    )
