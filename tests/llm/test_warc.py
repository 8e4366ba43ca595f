"""Tests that pages round-trip through whole-file gzipped WARC archives and their normalised, indexed form."""

import gzip
import io
import zlib

import pytest

from fleetcarbon.llm.warc import (
    GZIP_FRAMING,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from fleetcarbon.llm.warc_records import parse_records
from tests.llm.corpus import to_multiset, pages, prose

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic third-party record with a folded header line and a content block that resembles another record.
THIRD_PARTY_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: 14\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\n\r\n"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(GZIP_FRAMING)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    cases = [
        (1, LARGE, 3),
        (3, LARGE, None),
        (3, LARGE, None),
        (None, LARGE, 3),
        (4, SMALL, None),
        (5, SMALL, None),
    ]
    cases += [
        (6, None, None),
        (7, "", None),
        (8, THIRD_PARTY_RECORD.decode(), None),
        (-9, prose("long", 400_000), None),
    ]
    rows = [
        (page_id, None if page_id == 6 else "http://example.org/a b\r\né", html)
        for page_id, html, _ in cases
    ]
    source_dir = tmp_path / "whole files"
    indexed_dir = tmp_path / "indexed"
    assert write_archives(pages(spark, rows), str(source_dir)) == len(rows)
    assert normalise_archives(spark, str(source_dir), str(indexed_dir)) == len(rows)

    records = read_records(spark, str(indexed_dir)).collect()
    payloads = {
        row.record_id: bytes(row.payload)
        for row in records
        if row.record_type == "response"
    }
    restored = [
        (row.page_id, payloads[row.refers_to_record or row.record_id], row.refers_to)
        for row in records
    ]
    assert to_multiset(restored) == to_multiset(
        (page_id, (html or "").encode(), refers_to)
        for page_id, html, refers_to in cases
    )
    assert [row.payload_bytes for row in records] == [
        len(payload) for _, payload, _ in restored
    ]
    assert all(row.digest_matches for row in records)
    assert {row.url for row in records} == {None, "http://example.org/a%20b%0D%0Aé"}

    index_df = read_index(spark, str(indexed_dir))
    for path in source_dir.glob("*.warc.gz"):
        (warc_bytes,), normalised_bytes = (
            iter_gzip_members(path.read_bytes()),
            (indexed_dir / path.name).read_bytes(),
        )
        entries = (
            index_df.filter(index_df.archive == path.name).orderBy("offset").collect()
        )
        assert [
            gzip.decompress(normalised_bytes[row.offset :][: row.length])
            for row in entries
        ] == list(iter_gzip_members(normalised_bytes))
        assert list(iter_gzip_members(normalised_bytes)) == [
            bytes(record) for record in parse_records(io.BytesIO(warc_bytes))
        ]
    assert (
        read_records(
            spark, str(indexed_dir), index_df.filter("record_type = 'revisit'")
        ).count()
        == 2
    )


def test_preserves_third_party_records_and_reports_corrupt_archives(spark, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "a crawl.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_RECORD * 2) + gzip.compress(THIRD_PARTY_RECORD)
    )
    assert normalise_archives(spark, str(source_dir), str(tmp_path / "first")) == 3
    assert (
        list(iter_gzip_members((tmp_path / "first" / "a crawl.warc.gz").read_bytes()))
        == [THIRD_PARTY_RECORD] * 3
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source_dir), str(tmp_path / "first"))

    # Truncate the record to simulate a corrupt archive.
    (source_dir / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_RECORD[:-9]))
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        normalise_archives(spark, str(source_dir), str(tmp_path / "second"))
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "second"))
