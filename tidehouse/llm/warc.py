"""Read and write WARC archives of web pages, with support for revisit and segmented records.

A large response is stored as a first segment plus *continuation* records, which may be in any file. The reader
groups segments by origin id, sorts them by segment number and checks completeness before decoding the chunked
transfer encoding, since a chunk may span segments. Unsegmented records are never shuffled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidehouse.llm.tasks import SLICE_BYTES, Batches, map_partitions, store, storing
from tidehouse.llm.warc_records import (
    FramingError,
    format_record,
    extract_http_payload,
    build_http_response,
    parse_records,
)
from tidehouse.operators.skew import Lookup
from tidehouse.warehouse.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_ERRORS = (FramingError, EOFError, gzip.BadGzipFile, zlib.error)
# Map each column name to the WARC header field it is read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_SCHEMA = ", ".join(
    ["file string", *(f"{name} string" for name in _TEXT_FIELDS), "page_id long"]
)
_SEGMENT_SCHEMA = (
    f"{_HEADER_SCHEMA}, origin string, segment long, total_length long, block binary"
)
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, payload binary, error string"


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages as gzip-compressed WARC records, with one gzip member per record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id``
    is written as a response and the rest as revisits. Responses are encoded in chunks of ``chunk_bytes`` and split
    into segments of ``segment_bytes``. Each file contains at most ``records_per_file`` records.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = 4096
    segment_bytes: int = 16 * 2**10
    records_per_file: int = 8192

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or not 0 < self.segment_bytes <= 8 * 2**20:
            raise ValueError(
                "chunks need at least a byte, and segments between a byte and 8 MiB"
            )

    def write(
        self, pages: DataFrame, path: str, captured_at: datetime | None = None
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The output folder must not exist.

        Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort lowest. Ties on
        id go to the greatest URL, and only one of its duplicate rows becomes the response. Other columns are ignored.
        """
        payload = coalesce(col("html").cast("binary"), lit(b""))
        url = make_valid_utf8("url")
        pages = pages.select(
            col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        pages = pages.withColumn("digest", unhex(sha1("payload")))
        can_dedup = (
            octet_length("payload") >= self.min_revisit_bytes
            if self.min_revisit_bytes > 0
            else lit(True)
        )
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        folder = Folder(pages.sparkSession, path)
        with storing(pages.sparkSession) as materialize:
            candidates = materialize(
                pages.where(can_dedup).select("digest", "page_id", "url")
            )
            revisits = candidates.exceptAll(_max_page_per_digest(candidates))
            responses = _max_page_per_digest(pages.where(can_dedup)).unionByName(
                pages.where(~can_dedup)
            )
            captures = responses.unionByName(revisits, allowMissingColumns=True)
            members = _map_rows(
                captures, partial(self._members, warc_date), "member binary"
            )
            # Spark's text writer commits files safely on any file system but ends each row with a separator.
            # A gzip member of less than 16 MiB ends with a zero byte, so that byte serves as the separator.
            writer = members.select(col("member").cast("string")).write
            writer.option("maxRecordsPerFile", self.records_per_file).text(
                path, compression="none", lineSep="\0"
            )
        for name in folder.children():
            if name.startswith("part-"):
                (folder / name).rename(folder / f"{name.removesuffix('.txt')}.warc.gz")

    def _members(self, warc_date: str, captures: Iterable[dict]) -> Iterator[dict]:
        for capture in captures:
            for record in self._records(warc_date, **capture):
                member = zlib.compress(record, 1, 16 + zlib.MAX_WBITS)
                if member[-1]:
                    raise ValueError(
                        f"the header of page {capture['page_id']} is too long"
                    )
                yield {"member": member[:-1]}

    def _records(
        self,
        warc_date: str,
        digest: bytes,
        page_id: int | None,
        url: str | None,
        payload: bytes | None,
    ) -> Iterator[bytes]:
        # Use a deterministic response id so that revisits can derive it from the digest.
        response_id = uuid.uuid5(uuid.NAMESPACE_OID, warc_date.encode() + digest)
        common = {
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        }
        page_fields = {
            "Page-ID": page_id,
            "WARC-Payload-Digest": _format_digest(digest),
        }

        def build_record(
            kind: str, record_id: uuid.UUID, fields: dict, block: bytes
        ) -> bytes:
            return format_record(
                {
                    "WARC-Type": kind,
                    "WARC-Record-ID": f"<{record_id.urn}>",
                    **common,
                    **fields,
                },
                block,
            )

        if payload is None:
            revisit_fields = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": f"<{response_id.urn}>",
            }
            yield build_record(
                "revisit", uuid.uuid4(), page_fields | revisit_fields, b""
            )
            return
        if len(payload) < self.min_revisit_bytes:
            response_id = uuid.uuid4()
        block = build_http_response(payload, self.chunk_bytes)
        first, *rest = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        response_fields = {
            "Content-Type": _HTTP_RESPONSE,
            "WARC-Segment-Number": 1 if rest else None,
        }
        yield build_record(
            "response", response_id, page_fields | response_fields, first
        )
        for segment_number, segment in enumerate(rest, 2):
            fields = {
                "WARC-Segment-Origin-ID": f"<{response_id.urn}>",
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number > len(rest) else None
                ),
            }
            yield build_record("continuation", uuid.uuid4(), fields, segment)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip-compressed WARC archives into one row per record, reassembling segmented records.

    Each row has ``file``, ``record_id``, ``record_type``, ``url``, ``captured_at``, ``content_type``,
    ``payload_digest``, ``refers_to``, ``page_id`` and ``payload`` (null for revisits). SHA-1 digests
    are verified. Incomplete or corrupt records have an ``error`` instead of a payload, and a file that cannot
    be fully read produces an additional error row. Duplicate segments are dropped.
    Each task holds one compressed file in memory at a time, and files are limited to 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    # Most records are unsegmented, so scanning the files twice is cheaper than shuffling or materializing them.
    unsegmented = _map_rows(files, _read_unsegmented_records, _RECORD_SCHEMA)
    segments = _map_rows(files, _read_segments, _SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "segment", "file"
    )
    return unsegmented.union(
        _map_rows(sorted_segments, _reassemble_segments, _RECORD_SCHEMA)
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Build an index of responses, revisits and error rows, with ``payload_bytes`` in place of the payload.

    Each revisit gets the payload size of the response it references, and that response's page id as
    ``refers_to_page``. Both are null if the response is missing.
    """
    captures = records.where(
        col("record_type").isin("response", "revisit") | col("error").isNotNull()
    )
    index = store(
        captures.withColumn("payload_bytes", octet_length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = index.where(~is_revisit).groupBy(col("record_id").alias("refers_to"))
    originals = originals.agg(
        F.max("page_id").alias("refers_to_page"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = index.where(is_revisit).drop("payload_bytes")
    referenced_originals = store(
        originals.join(revisits.select("refers_to").distinct(), "refers_to")
    )
    revisits = Lookup(referenced_originals, "refers_to").attach(
        revisits, spread_by=["record_id"]
    )
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _max_page_per_digest(pages: DataFrame) -> DataFrame:
    page = struct(*pages.drop("digest").columns)
    return (
        pages.groupBy("digest")
        .agg(F.max(page).alias("page"))
        .select("digest", "page.*")
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts, buffering the output into size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, bytes | str)
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_partitions(df, process_partition, schema)


def _parse_file(file: dict, segmented: bool) -> Iterator[dict]:
    """Yield a file's segments if ``segmented`` is true, otherwise its unsegmented records."""
    archive = io.BytesIO(file["content"])
    if file["content"].startswith(_GZIP_MAGIC):
        archive = gzip.GzipFile(fileobj=archive)
    for fields, block in parse_records(archive):
        if ("warc-segment-number" in fields) == segmented:
            record = {column: fields.get(name) for column, name in _TEXT_FIELDS.items()}
            record |= {
                column: _parse_int64(fields.get(name))
                for column, name in _NUMBER_FIELDS.items()
            }
            origin_id = fields.get("warc-segment-origin-id", record["record_id"])
            yield record | {"file": file["path"], "origin": origin_id, "block": block}


def _parse_int64(text: str | None) -> int | None:
    is_integer = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _read_unsegmented_records(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        try:
            yield from map(_decode_record, _parse_file(file, segmented=False))
        except _READ_ERRORS as error:
            yield {
                "file": file["path"],
                "error": f"the rest of the file is unreadable: {error}",
            }


def _read_segments(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        try:
            yield from _parse_file(file, segmented=True)
        except _READ_ERRORS:
            continue  # _read_unsegmented_records reports the error for this file.


def _reassemble_segments(segments: Iterable[dict]) -> Iterator[dict]:
    """Reassemble records from segments, which must be sorted by origin id and segment number."""
    for _, group in groupby(segments, itemgetter("origin")):
        parts = [
            next(duplicates) for _, duplicates in groupby(group, itemgetter("segment"))
        ]
        block = b"".join(part.pop("block") for part in parts)
        if [part["segment"] for part in parts] != list(
            range(1, len(parts) + 1)
        ) or parts[-1]["total_length"] is None:
            yield parts[0] | {"error": "a segment is missing"}
        elif parts[-1]["total_length"] != len(block):
            yield parts[0] | {
                "error": "the segments do not have the stated total length"
            }
        else:
            yield _decode_record(parts[0] | {"block": block})


def _decode_record(record: dict) -> dict:
    """Replace a record's ``block`` with the verified ``payload``, or with an ``error`` on failure."""
    block = record.pop("block")
    expected = (record["payload_digest"] or "").lower()
    if record["record_type"] == "revisit":
        return record
    try:
        payload = (
            extract_http_payload(block)
            if (record["content_type"] or "").startswith("application/http")
            else block
        )
    except FramingError as error:
        return record | {"error": str(error)}
    digest = hashlib.sha1(payload, usedforsecurity=False).digest()
    if expected.startswith("sha1:") and expected not in (
        _format_digest(digest).lower(),
        f"sha1:{digest.hex()}",
    ):
        return record | {"error": "the payload does not have the stated digest"}
    return record | {"payload": payload}
