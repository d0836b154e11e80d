"""Tests for WARC archive round trips and corruption detection."""

import io
import struct
from pathlib import Path

import pytest
import zstandard

from tallyrun.llm import queries, warc_format
from tallyrun.llm.warc import list_archives, read_archives, write_archives
from tallyrun.llm.warc_format import (
    Record,
    WarcError,
    format_record,
    read_archive,
    sha1_digest,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    create_dataframe,
    generate_text,
    read_table_rows,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01",
}
RECORD = format_record(FIELDS, b"hello")
PAGES = [
    (1, "http://a.example/", "same"),
    (7, "http://b.example/x y\r\nWARC-Type: request", "same"),
    (7, "http://b.example/", "same"),
    (None, None, "same"),
    (2, "", None),
    (3, "http://c.example/é", ""),
    (None, None, "only without an id"),
    (-(2**63), "u", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (5, "u", "z" * 600_000),
]


def generate_expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    payloads_with_ids = sorted(page for page in payloads if page[0] is not None)
    max_id_by_payload = {payload: page_id for page_id, payload in payloads_with_ids}
    for page_id, payload in payloads:
        original_id = max_id_by_payload.get(payload)
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha1_digest(payload), *type_and_ref


def test_query_round_trips_every_page(spark, sample_dir, tmp_path):
    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html") + PAGES
    result_df = queries.archived_pages(spark, write_data_dir(tmp_path, pages=pages))
    assert_same_rows(result_df, generate_expected_records(pages))
    assert sha1_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert queries.archived_pages(spark, write_data_dir(tmp_path)).isEmpty()


def test_payloads_round_trip_and_frames_support_random_access(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", generate_text(i)) for i in range(600)]
    output_dir = tmp_path / "a folder%20"
    archives_df = write_archives(
        create_dataframe(spark, pages, "pages").coalesce(1), str(output_dir), 0, 80_000
    )
    assert (
        archives_df.count() > 1
        and sum(row.n_records for row in archives_df.collect()) == 600
    )
    records = read_archives(list_archives(spark, str(output_dir))).collect()
    assert sorted((r.page_id, r.url, r.payload.decode()) for r in records) == pages

    record = next(record for record in records if record.page_id == 5)
    data = (output_dir / Path(record.archive).name).read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    content = zstandard.ZstdDecompressor(dictionary).decompress(data[record.offset :])
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        record.payload + b"\r\n\r\n"
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(data[record.offset :])


def test_revisit_records_require_minimum_payload_size(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(1, "a", "s"), (2, "b", "s"), (3, "c", "xl"), (4, "d", "xl")], "pages"
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    )
    expected = [(1, None, b"s"), (2, None, b"s"), (3, 4, b""), (4, None, b"xl")]
    assert_same_rows(records_df.select("page_id", "refers_to", "payload"), expected)


# Each of these records is corrupted on purpose.
@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"WARC/9.9", "not a WARC"),
        (b"WARC-Date", b"WARC-Data", "missing warc-date"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: +5", "content-length"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"hello\r\n\r\n", b"hello", "two line breaks"),
        (b"WARC-Type:", b"WARC-Type", "no colon"),
        (
            b"WARC-Type",
            b"WARC-Payload-Digest: sha1:00\r\nWARC-Type",
            "warc-payload-digest",
        ),
        (RECORD, RECORD * 2, "content-length"),
    ],
)
def test_corrupt_record_does_not_affect_next_record(old, new, complaint):
    frames = map(zstandard.compress, [RECORD.replace(old, new), RECORD])
    (_, error), (_, record) = read_archive(io.BytesIO(b"".join(frames)))
    assert complaint in str(error) and record.payload == b"hello"


def test_reads_archives_from_other_writers():
    dictionary = zstandard.ZstdCompressionDict(RECORD)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    folded_header_record = RECORD.replace(b"WARC/1.1", b"WARC/1.0\r\nnote: one\r\n two")
    raw_dict_frame = struct.pack("<II", 0x184D2A5D, len(RECORD)) + RECORD
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    archive = (
        raw_dict_frame + extension_frame + compressor.compress(folded_header_record)
    )
    ((offset, record),) = read_archive(io.BytesIO(archive))
    assert (offset, record.fields["note"]) == (
        len(raw_dict_frame + extension_frame),
        "one two",
    )
    assert not list(read_archive(io.BytesIO(b"")))


def test_detects_truncation_and_flipped_bytes():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    for offset in range(1, len(frame)):
        flipped = frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        for corrupted in (frame[:offset], flipped):
            first, *rest = (
                item for _, item in read_archive(io.BytesIO(frame + corrupted))
            )
            assert isinstance(first, Record) and rest
            assert all(isinstance(item, WarcError) for item in rest)


def test_rejects_frame_exceeding_max_record_bytes(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1000)
    ((_, error),) = read_archive(
        io.BytesIO(zstandard.compress(format_record(FIELDS, bytes(2000))))
    )
    assert "more than 1000 bytes" in str(error)


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    # The second frame is truncated on purpose.
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(RECORD) * 2)[:-3])
    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_archives(archives_df, strict=False).select("payload", "error")
    expected_error = "unreadable from here on: the archive is cut off"
    assert_same_rows(records_df, [(b"hello", None), (None, expected_error)])
    with pytest.raises(Exception, match=expected_error):
        read_archives(archives_df).collect()
