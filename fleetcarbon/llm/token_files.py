"""Read and write compressed token id files.

A folder contains `part-N.tokens` files whose names sort in document order. Each file is a sequence of blocks of
whole documents. The `range_coder` model is reset for each block, so blocks can be decoded in parallel and
corruption is confined to one block. All numbers are little-endian:

    header       "TOK1"; document count (4 bytes); token count (8); byte sizes of the table (4) and encoded ids (8);
                 CRC-32 of the ids as 32-bit integers (4); CRC-32 of the table and encoded ids (4)
    checksum     CRC-32 of the header (4)
    table        zlib-compressed document ids (8 each), token counts (8 each) and document id null flags (1 each)
    encoded ids  see `range_coder.encode`
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.llm import files, range_coder
from fleetcarbon.llm.columns import text_or_empty
from fleetcarbon.llm.ordering import compute_exclusive_prefix_sums
from fleetcarbon.llm.scratch import keep
from fleetcarbon.llm.tokenization import TextEncoder, read_tokenizer, worker_encoder
from fleetcarbon.llm.workers import Batches, map_batches, plain_rows, text_slices

SUFFIX = ".tokens"
MAGIC = b"TOK1"
HEADER = struct.Struct("<4sIQIQII")
CHECKSUM = struct.Struct("<I")
HEADER_BYTES = HEADER.size + CHECKSUM.size
EOS_TOKEN_ID = 2
IDS_PER_BLOCK = 2**22


class Header(NamedTuple):
    magic: bytes
    n_docs: int
    n_ids: int
    table_bytes: int
    coded_bytes: int
    ids_crc: int
    body_crc: int

    @classmethod
    def read(cls, block: bytes) -> "Header":
        fields = block[: HEADER.size]
        checksum = block[HEADER.size : HEADER_BYTES]
        if not fields.startswith(MAGIC) or checksum != CHECKSUM.pack(
            zlib.crc32(fields)
        ):
            raise ValueError("The header of a token block fails its checksum")
        return cls(*HEADER.unpack(fields))

    @property
    def block_bytes(self) -> int:
        return HEADER_BYTES + self.table_bytes + self.coded_bytes


class TokenizedDocuments(NamedTuple):
    """Document ids, per-document token counts and concatenated token ids for a batch of documents."""

    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray


def pack_block(documents: TokenizedDocuments, vocab_size: int) -> bytes:
    doc_ids, sizes, ids = documents
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    table = zlib.compress(
        b"".join(
            [
                doc_ids.fill_null(0).to_numpy().astype("<i8"),
                sizes.astype("<i8"),
                is_null,
            ]
        ),
        1,
    )
    encoded = range_coder.encode(ids, vocab_size)
    checksums = zlib.crc32(ids.astype("<u4")), zlib.crc32(encoded, zlib.crc32(table))
    header = HEADER.pack(
        MAGIC, len(sizes), len(ids), len(table), len(encoded), *checksums
    )
    return b"".join([header, CHECKSUM.pack(zlib.crc32(header)), table, encoded])


def unpack_block(block: bytes) -> TokenizedDocuments:
    """Decode a block, raising ValueError on a checksum mismatch before or after decoding."""
    header = Header.read(block)
    body = block[HEADER_BYTES:]
    if zlib.crc32(body) != header.body_crc:
        raise ValueError("A token block fails its checksum")
    ids = range_coder.decode(body[header.table_bytes :]).astype("<i4", copy=False)
    if zlib.crc32(ids) != header.ids_crc:
        raise ValueError("The decoded ids of a token block fail their checksum")
    table = zlib.decompress(body[: header.table_bytes])
    doc_ids, sizes = np.frombuffer(table, "<i8", 2 * header.n_docs).reshape(2, -1)
    return TokenizedDocuments(
        pa.array(
            doc_ids, mask=np.frombuffer(table, np.bool_, offset=16 * header.n_docs)
        ),
        sizes,
        ids,
    )


def _tokenize_into_blocks(
    batches: Batches, encoder: TextEncoder, eos_id: int, ids_per_block: int
) -> Iterator[TokenizedDocuments]:
    def concat_documents(parts: list[TokenizedDocuments]) -> TokenizedDocuments:
        doc_ids, sizes, ids = zip(*parts)
        return TokenizedDocuments(
            pa.concat_arrays(doc_ids), np.concatenate(sizes), np.concatenate(ids)
        )

    pending = []
    for batch in batches:
        for row_slice in text_slices(batch["text"], max(1, ids_per_block // 16)):
            ids, sizes = encoder.encode(batch["text"][row_slice])
            ids_with_eos = np.insert(ids.astype(np.int32), np.cumsum(sizes), eos_id)
            pending.append(
                TokenizedDocuments(batch["doc_id"][row_slice], sizes + 1, ids_with_eos)
            )
            if sum(len(documents.ids) for documents in pending) >= ids_per_block:
                yield concat_documents(pending)
                pending = []
    if pending:
        yield concat_documents(pending)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
    ids_per_block: int = IDS_PER_BLOCK,
) -> int:
    """Write each row's `text` as token ids followed by `eos_id`, sorted by `doc_id`. Return the total token count.

    The tokenizer file is only needed on the driver. Null or empty text produces only the EOS token, and long texts
    are never truncated. All rows are written, including duplicates. Null document ids sort first, and ties are
    broken by a hash of the text. Other columns are ignored. Empty input writes no token files but still marks the
    folder complete.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    folder = files.create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = worker_encoder(definition.value)
        n_ids = 0
        with files.create_file(
            f"{folder}/part-{TaskContext.get().partitionId():07d}{SUFFIX}"
        ) as file:
            for documents in _tokenize_into_blocks(
                chain([first_batch], batches), encoder, eos_id, ids_per_block
            ):
                file.write(pack_block(documents, max(encoder.vocabulary, eos_id + 1)))
                n_ids += len(documents.ids)
        yield pa.record_batch({"n_ids": [n_ids]})

    # Break ties by input partition id so that large groups of identical rows can be split across partitions.
    tiebreakers = {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    rows = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).withColumns(tiebreakers)
    ordered = rows.orderBy("doc_id", *tiebreakers).select("doc_id", "text")
    n_ids = (
        map_batches(ordered, write_partition, "n_ids bigint")
        .agg(F.sum("n_ids"))
        .first()[0]
        or 0
    )
    files.mark_complete(spark, folder)
    return n_ids


def read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each block's file `name`, `offset`, `length` and `start` (global token offset), reading only headers."""
    files.require_complete(spark, folder)
    base_path = files.get_qualified_path(spark, folder)

    def scan_headers(batches: Batches) -> Batches:
        for (name,) in plain_rows(batches):
            with files.open_file(f"{base_path}/{name}") as file:
                blocks, offset = [], 0
                while offset < file.size():
                    header = Header.read(file.read_at(HEADER_BYTES, offset))
                    blocks.append(
                        {
                            "name": name,
                            "offset": offset,
                            "length": header.block_bytes,
                            "n_ids": header.n_ids,
                        }
                    )
                    offset += header.block_bytes
            yield pa.RecordBatch.from_pylist(blocks)

    listing = files.list_files(spark, folder, f"*{SUFFIX}")
    blocks = map_batches(
        listing, scan_headers, "name string, offset bigint, length bigint, n_ids bigint"
    )
    return compute_exclusive_prefix_sums(
        blocks,
        ["name", "offset"],
        ["name", "offset", "length"],
        {"start": F.col("n_ids")},
        keep,
    )[0]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers, ready for `np.frombuffer`. A corrupt block fails the job.
    """
    base_path = files.get_qualified_path(spark, folder)

    def decode_blocks(batches: Batches) -> Batches:
        for (*_, start), block in files.read_ranges(base_path, plain_rows(batches)):
            doc_ids, sizes, ids = unpack_block(block)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            offsets = pa.array(ids.itemsize * bounds, pa.int32()).buffers()[1]
            packed = pa.Array.from_buffers(
                pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + bounds[:-1],
                    "n_tokens": sizes,
                    "ids": packed,
                }
            )

    blocks = files.repartition_work(
        read_block_index(spark, folder)
    ).sortWithinPartitions("name", "offset")
    return map_batches(
        blocks,
        decode_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
