"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member, indexed on write by its offset, length, URL and digest.
Readers filter that index like any table, and only the byte ranges of the selected records are
fetched. Archives can be stored on any file system accessible to both Spark and PyArrow.
"""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerscope.llm.support.batches import slice_batches
from ledgerscope.llm.support.frames import one_row_per_key, stage, text_or_empty
from ledgerscope.operators.skew import salted_join
from ledgerscope.sources.files import qualify_uri

FILE_BYTES = 1 << 30
TASK_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMMON_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("payload_bytes", pa.int64()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_INDEX_ROWS_PER_BATCH = 10_000


class WarcArchive:
    """A folder of compressed WARC files and the Parquet index of their records."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._index = f"{location}/index"
        self._files = qualify_uri(spark, f"{location}/records")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new archive with one record per row of `page_id`, `url` and `html`.

        The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
        `min_revisit_bytes` are deduplicated: the row with the largest `page_id` (nulls sort lowest)
        is stored as a response, and the rest, including exact duplicates of that row, as revisits
        that refer to it. A null URL is recorded as `about:blank`, and URL characters that are
        invalid in a header are percent-encoded.

        Each task attempt writes its own files, and only indexed files belong to the archive, so
        partial output from a lost executor is ignored.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(
            _write_files, folder=self._files, date=date, namespace=uuid.uuid4()
        )
        index = _build_captures(pages, min_revisit_bytes).mapInArrow(
            write, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return each record's `page_id`, `url`, `payload_digest`, `record_type` and location."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(
        self,
        selected: DataFrame | None = None,
        max_gap: int = 64 << 10,
        max_read: int = 2 << 20,
    ) -> DataFrame:
        """Read and parse the records for the `selected` index rows, or all records by default.

        Returns `page_id`, `url`, `payload_digest` and `payload_bytes` (of the full payload),
        `record_type`, and either a response's `payload` or the page a revisit `refers_to`. Records
        at most `max_gap` bytes apart are fetched together, in reads of up to `max_read` bytes.
        A record that does not match its digest fails the job.
        """
        entries = self.index() if selected is None else selected
        read = partial(
            _read_files, folder=self._files, max_gap=max_gap, max_read=max_read
        )
        return (
            entries.select("file", "offset", "length", "payload_digest")
            .repartition("file", floor(col("offset") / TASK_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
        )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group nearby byte ranges (`offset`, `length`) into reads. Input must be sorted by offset."""
    group, end = [], 0
    for entry in entries:
        entry_end = entry["offset"] + entry["length"]
        if group and (
            entry["offset"] - end > max_gap or entry_end - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
        end = entry_end
    if group:
        yield group


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response rows with payloads, and revisit rows, which are shuffled without one."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        unhex(sha1(payload)).alias("sha1"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    ).withColumn("shareable", col("size") >= min_revisit_bytes)
    metadata = stage(
        pages.where("shareable")
        .drop("payload")
        .withColumn("row", monotonically_increasing_id())
    )
    key = struct("page_id", "url", "sha1")
    originals = metadata.groupBy("sha1").agg(
        F.max(struct(key.alias("key"), "row")).alias("first")
    )
    revisits = (
        salted_join(metadata, originals, ["sha1"], spread_by=["row"])
        .where(col("row") != col("first.row"))
        .withColumn("refers_to", col("first.key.page_id"))
        .drop("row", "first")
    )
    responses = one_row_per_key(
        pages.where("shareable"), key, originals.select("first.key")
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(pages.where(~col("shareable")))
    return responses.unionByName(revisits, allowMissingColumns=True)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, namespace: uuid.UUID
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    captures = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    entries = []
    for first_capture in captures:
        file_system.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{path}/{name}", None, buffer_size=1 << 20
        ) as file:
            offset = file.write(_encode_file_header(name, date))
            for capture in chain([first_capture], captures):
                entry, record = _encode_capture(capture, date, namespace)
                entries.append(
                    {**entry, "file": name, "offset": offset, "length": len(record)}
                )
                offset += file.write(record)
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
                if offset >= FILE_BYTES:
                    break
    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _encode_file_header(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: ledgerscope\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_capture(
    capture: dict, date: str, namespace: uuid.UUID
) -> tuple[dict, bytes]:
    """Return the index entry and the compressed WARC record for a capture."""
    is_revisit = capture["payload"] is None
    digest = base64.b32encode(capture["sha1"]).decode()
    # Derive a shared response's ID from its digest so revisits can refer to it without a lookup.
    shared_id = uuid.uuid5(namespace, digest)
    record_id = shared_id if capture["shareable"] and not is_revisit else uuid.uuid4()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            capture["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{shared_id.urn}>" if is_revisit else None,
        "Page-ID": capture["page_id"],
        "Refers-To-Page-ID": capture["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["size"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        capture["payload"] or b""
    )
    entry = {
        "page_id": capture["page_id"],
        "url": capture["url"],
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
    }
    return entry, _encode_record(fields, block)


def _encode_record(fields: dict, block: bytes) -> bytes:
    header = _encode_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{name}") as file:
            for group in coalesce_ranges(file_entries, max_gap, max_read):
                start = group[0]["offset"]
                data = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                records = [
                    _parse_record(data, entry["offset"] - start, entry)
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(data: bytes, start: int, entry: dict) -> dict:
    error_message = f"the record at {entry['offset']} of {entry['file']} is damaged"
    try:
        member = zlib.decompress(
            data[start : start + entry["length"]], 16 + zlib.MAX_WBITS
        )
    except zlib.error as error:
        raise ValueError(error_message) from error
    fields, body = _split_headers(member)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    is_response = fields["WARC-Type"] == "response"
    digests = {
        entry["payload_digest"],
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if is_response:
        digests.add(base64.b32encode(hashlib.sha1(payload).digest()).decode())
    if len(digests) > 1:
        raise ValueError(error_message)
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_digest": digests.pop(),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
