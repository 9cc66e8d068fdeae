"""Read and write WARC 1.1 web archives with Zstandard dictionary compression.

A ``.warc.zst`` file starts with a skippable frame containing the dictionary, followed by one frame per record.
This allows random access to records while storing common markup and headers only once.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from epispark.functions.columns import alias_columns, row_count
from epispark.llm.arrays import Batches
from epispark.llm.files import INDEX_FILENAME, create_output_dir, open_file, write_file
from epispark.llm.frames import text_or_empty
from epispark.operators.skew import lookup_join
from epispark.session import shuffle_parallelism
from epispark.sources.filesystem import qualify_path
from epispark.sources.workspace import checkpoint, write_and_read

DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_BLANK_LINE = b"\r\n\r\n"
_URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "file": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    archive_bytes: int = 128 << 20,
    level: int = 6,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the record index.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response
    record and the others become revisit records that reference it. Files roll over on reaching ``archive_bytes``.
    The index contains each record's ``file``, ``offset`` and ``n_bytes``. ``output_dir`` must be new or empty.

    Null ``html`` and ``url`` values are written as empty, and payloads are never truncated. URL characters that
    are invalid in a header are percent-encoded. Rows tied for the smallest ID are all written as responses;
    null IDs sort last. Empty input produces no archives and an empty index. Other columns are ignored.
    """
    output_dir = create_output_dir(pages.sparkSession, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        *alias_columns(
            url=text_or_empty("url"),
            payload=payload,
            size=length(payload),
            digest=sha2(payload, 256),
        ),
    )
    dictionary = train_dictionary(captures, warc_date)

    def write_partition(batches: Batches) -> Batches:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dict_data=compression_dict, write_checksum=True
        )
        rows = _iter_rows(batches)

        def iter_frames(first_row: dict, index_entries: list[dict]) -> Iterator[bytes]:
            dictionary_frame = (
                struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary))
                + dictionary
            )
            yield dictionary_frame
            offset = len(dictionary_frame)
            for capture in chain([first_row], rows):
                frame = compressor.compress(format_record(capture, warc_date))
                index_entries.append(
                    {
                        "page_id": capture["page_id"],
                        "offset": offset,
                        "n_bytes": len(frame),
                    }
                )
                yield frame
                offset += len(frame)
                if offset >= archive_bytes:
                    return

        for file_number, first_row in enumerate(rows):
            stem, index_entries = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_number:03d}",
                [],
            )
            filename = write_file(
                output_dir, stem, ".warc.zst", iter_frames(first_row, index_entries)
            )
            yield pa.RecordBatch.from_pylist(
                [entry | {"file": filename} for entry in index_entries], _INDEX_SCHEMA
            )

    index_df = _with_originals(captures, revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    return write_and_read(index_df, f"{output_dir}/{INDEX_FILENAME}")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse the records of every archive listed in the directory's index.

    Response records include the ``payload``, with its size recomputed and its SHA-256 digest verified. Revisit
    records have a null payload, the size and digest from their headers, and the original page ID in ``refers_to``.
    """
    input_dir = qualify_path(spark, input_dir)

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for archive in _iter_rows(batches):
            with open_file(input_dir, archive["file"]) as file:
                for record in iter_records(file):
                    records.append(parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    files = (
        spark.read.parquet(f"{input_dir}/{INDEX_FILENAME}").select("file").distinct()
    )
    return files.repartition(shuffle_parallelism(spark)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def train_dictionary(
    captures: DataFrame,
    warc_date: str,
    dict_size: int = 112_640,
    max_samples: int = 2_000,
    max_payload: int = 32 << 10,
) -> bytes:
    """Train a Zstandard dictionary of at most ``dict_size`` bytes.

    Up to ``max_samples`` records are sampled from across the table. Payloads larger than ``max_payload`` benefit
    little from a dictionary, so only their headers are used. This also bounds the sample size in bytes.
    """
    small_payload = when(col("size") <= max_payload, col("payload")).otherwise(lit(b""))
    sample = captures.sample(min(1.0, max_samples / max(captures.count(), 1)), seed=0)
    rows = sample.withColumn("payload", small_payload).take(max_samples)
    records = [format_record(row.asDict(), warc_date) for row in rows]
    if not records:
        return b""
    # Repeat the records if needed, since training fails with too few samples.
    records *= 1 + 16 // len(records)
    dict_size = min(dict_size, max(sum(map(len, records)) // 16, 1024))
    return zstandard.train_dictionary(dict_size, records, k=1024, d=8).as_bytes()


def format_record(capture: Mapping, warc_date: str) -> bytes:
    """Serialize a capture as a response record, or as a revisit record if it has an ``original``."""
    original = capture.get("original")
    digest = capture["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["size"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else capture["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(capture["url"], _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_CHARACTERS),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into a dict. Raise ``ValueError`` if a response payload does not match its digest."""
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["content-length"])]
    )
    is_response = headers["warc-type"] == "response"
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "url": headers["warc-target-uri"],
        "payload": payload if is_response else None,
    }


def iter_records(file: BinaryIO, offset: int | None = None) -> Iterator[bytes]:
    """Yield decompressed records from an open archive, starting at ``offset`` if given."""
    magic, dict_size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(dict_size))
    )
    if offset is not None:
        file.seek(offset)
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        yield b"".join(parts)


def _with_originals(captures: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add an ``original`` reference to duplicate captures. The lookup table holds only duplicated digests."""
    page = when(col("page_id").isNotNull(), F.struct("page_id", "url"))
    by_digest = captures.where(col("size") >= revisit_bytes).groupBy("digest")
    originals = checkpoint(
        by_digest.agg(F.min(page).alias("original"), row_count("n"))
        .where("n > 1")
        .drop("n")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return lookup_join(
        captures, originals, "digest", "left", spread_by="page_id"
    ).withColumn("original", when(is_revisit, col("original")))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(start_line: str, headers: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header_block.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
