"""Tests for WARC reading and writing. All pages and archive corruption are synthetic."""

import hashlib
import io
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from epispark.llm.warc import (
    format_record,
    parse_record,
    read_archives,
    iter_records,
    write_archives,
)
from tests.llm.corpora import as_tuples, sort_rows, random_text, with_clashing_columns

TEMPLATE = f"<html><head><style>{random_text('style', 150)}</style></head><body>{{}}</body></html>"
PAGES = [
    (
        page_id,
        f"https://site.example/{page_id}",
        TEMPLATE.format(random_text(page_id, 10)),
    )
    for page_id in range(100, 300)
]
EDGE_CASE_PAGES = [
    *(
        (page_id, f"https://copy.example/{page_id}", "é" * 50)
        for page_id in (9, 3, 3, None, *range(20, 60))
    ),
    *((page_id, "https://small.example/", "x" * 99) for page_id in (10, 11)),
    (12, None, None),
    (13, "http://é.example/a b\r\nWARC-Type: metadata", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (14, "https://long.example/", random_text("long", 40_000)),
    (None, "https://anonymous.example/", random_text("anonymous", 40)),
]


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def test_pages_round_trip_as_response_or_revisit_records(spark, at_scale, tmp_path):
    archive_dir = str(tmp_path / "odd name")
    write_archives(
        with_clashing_columns(create_pages_df(spark, PAGES + EDGE_CASE_PAGES)),
        archive_dir,
        archive_bytes=40_000,
    )
    expected = []
    for page_id, _, html in PAGES + EDGE_CASE_PAGES:
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 3, None)
            if html == "é" * 50 and page_id != 3
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields)
        )
    records_df = read_archives(spark, archive_dir)
    assert as_tuples(records_df, *records_df.drop("url").columns) == sort_rows(expected)
    urls = dict(as_tuples(records_df, "page_id", "url"))
    assert (urls[12], urls[13]) == (
        "",
        "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20metadata",
    )


def test_archive_has_dictionary_frame_then_one_frame_per_record(spark, out):
    index_df = write_archives(
        create_pages_df(spark, PAGES).coalesce(1),
        out,
        captured_at=datetime(2024, 5, 6, tzinfo=timezone.utc),
    )
    (content,) = (path.read_bytes() for path in Path(out).glob("*.warc.zst"))
    assert content[:4] == bytes.fromhex("5d2a4d18")
    offset = 8 + int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(content[8:offset])
    size_with_dict = len(content)
    size_without_dict = 0
    for entry in index_df.orderBy("offset").collect():
        frame = content[offset : offset + entry.n_bytes]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert (
            record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"2024-05-06T00:00:00Z" in record
        )
        assert (
            parse_record(next(iter_records(io.BytesIO(content), entry.offset)))[
                "page_id"
            ]
            == entry.page_id
        )
        offset = offset + entry.n_bytes
        size_without_dict = size_without_dict + len(zstandard.compress(record, 6))
    assert offset == size_with_dict < size_without_dict / 2
    with pytest.raises(ValueError, match="ends inside a record"):
        list(iter_records(io.BytesIO(content[:-5])))


def test_corrupted_payload_fails_digest_check():
    capture = {
        "page_id": 0,
        "url": "",
        "payload": b"sound",
        "size": 5,
        "digest": hashlib.sha256(b"sound").hexdigest(),
    }
    record = format_record(capture, "2024-05-06T00:00:00Z")
    assert parse_record(record)["page_id"] == 0
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"sound", b"found"))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_round_trips_input_too_small_for_dictionary_training(spark, out, rows):
    write_archives(create_pages_df(spark, rows), out)
    assert as_tuples(read_archives(spark, out), "page_id") == [row[:1] for row in rows]
