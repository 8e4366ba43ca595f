"""Serialise pages as WARC 1.1 records (ISO 28500) and parse records from byte streams."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_LINE = 2**24
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
HTTP_LENGTH = re.compile(rb"\ncontent-length: *(\d+)", re.IGNORECASE)


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw header bytes (`head`), header `fields` keyed by lowercase name, and content `block`."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return self.head + self.block + BLANK_LINE

    def describe(self) -> dict:
        """Convert the record to a row. A revisit has no payload and reports the original payload's size and digest."""
        warc_type = self.fields.get("warc-type")
        header_digest = _sha1_hex(self.fields.get("warc-payload-digest", ""))
        http_headers, payload = b"", self.block
        if self.fields.get("content-type", "").startswith("application/http"):
            http_headers, _, payload = self.block.partition(BLANK_LINE)
        if warc_type == "revisit":
            length_match = HTTP_LENGTH.search(http_headers)
            payload = None
            size = length_match and int(length_match[1])
            digest = header_digest
        else:
            size = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
        return {
            "record_id": self.fields.get("warc-record-id"),
            "record_type": warc_type,
            "url": self.fields.get("warc-target-uri") or None,
            "page_id": self._number("page-id"),
            "refers_to": self._number("refers-to-page-id"),
            "refers_to_record": self.fields.get("warc-refers-to"),
            "payload": payload,
            "payload_bytes": size,
            "payload_digest": digest,
            "digest_matches": header_digest == digest if header_digest else None,
        }

    def _number(self, name: str) -> int | None:
        return int(self.fields[name]) if name in self.fields else None


def _sha1_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}')}>"


def _uri(url: str | None) -> str:
    return UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "")


def page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> bytes:
    """Build a response record, or a revisit if `original` has the `page_id` and `url` of a page with this payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _uri(original["url"])
        fields["Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed stream. Raise ValueError if it is malformed or truncated."""
    while version := stream.readline(MAX_HEADER_LINE):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        header_lines, fields, name = [version], {}, ""
        while (line := stream.readline(MAX_HEADER_LINE)).rstrip(b"\r\n"):
            header_lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] = f"{fields[name]} {text.strip()}".lstrip()
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.strip(" \t\r\n")
        size = fields.get("content-length", "")
        if (
            not line
            or not size.isdecimal()
            or len(block := stream.read(int(size))) < int(size)
        ):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short or has no length"
            )
        yield Record(b"".join([*header_lines, line]), fields, block)
