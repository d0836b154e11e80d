"""Read and write Zstandard-compressed web archives (``*.warc.zst``).

Tasks stream files through PyArrow, which supports local, HDFS, S3, GCS and Azure storage. Each
archive is read by one task, a record at a time, so it can be any size. See ``warc_format``.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from io import BufferedReader
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrun.llm import warc_format
from tallyrun.llm.texts import encode_utf8
from tallyrun.llm.warc_format import Record, WarcError
from tallyrun.operators.joins import lookup_join
from tallyrun.session import TARGET_TASK_BYTES, MIB
from tallyrun.sources import files
from tallyrun.sources.workspace import materialize

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 256 * MIB

RECORD_SCHEMA = (
    "archive string, offset long, error string, record_type string, record_id string, "
    "date string, url string, page_id long, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)

_BATCH_BYTES, _BATCH_ROWS = 8 * MIB, 1024
_DICTIONARY_BYTES = 32 * 1024
_SAMPLE_RECORDS, _SAMPLE_BYTES = 128, 8 * 1024
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return a manifest.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response,
    and the others as revisit records that reference it and have no payload. Null ids sort lowest,
    and rows tied for the largest id are all responses. Spaces and control characters in URLs are
    percent-encoded, and the URL header is omitted for a null URL. Other columns are ignored.

    Returns the ``path``, ``length`` and ``n_records`` of each archive. Only these archives are
    valid output: failed or re-executed tasks may leave orphan files in the directory.
    """
    file_system, location = files.resolve_hadoop_path(pages.sparkSession, directory)
    file_system.mkdirs(location)
    directory = file_system.makeQualified(location).toUri().toString()
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page(date, **page) for page in _rows(batches))
        while sample := list(islice(records, _SAMPLE_RECORDS)):
            path = f"{directory}/{uuid.uuid4().hex}{SUFFIX}"
            length, n_records = _write_archive(path, sample, records, archive_bytes)
            yield pa.record_batch(
                {"path": [path], "length": [length], "n_records": [n_records]}
            )

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    manifest = marked_pages.mapInArrow(
        write_partition, "path string, length long, n_records long"
    )
    return materialize(manifest, "archives")


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of all archives in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(directory).select(
        F.col("_metadata.file_path").alias("path"), "length"
    )


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed by ``path`` and ``length`` into rows of ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisits, whose
    ``payload`` is empty. ``page_id`` and ``refers_to`` are null in archives from other writers.
    Corrupt data fails the job or, with ``strict=False``, produces a row with only ``archive``,
    ``offset`` and ``error`` set. Empty files produce no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            _read_rows(row["path"], strict) for row in _rows(batches)
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    n_archives, total_bytes = archives.agg(F.count("*"), F.sum("length")).first()
    cores = archives.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_archives, max(cores, (total_bytes or 0) // TARGET_TASK_BYTES))
    return (
        archives.select("path")
        .repartition(max(1, n_tasks))
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for revisits, the id and URL of the ``original``."""
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    pages = pages.select(
        F.col("page_id").cast("long"), url, encode_utf8("html").alias("payload")
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .where(F.col("n") > 1)
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return lookup_join(
        pages, materialize(duplicates, "shared-payloads"), ["content"]
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _format_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = warc_format.sha1_digest(payload)

    def build_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"

    def escape_uri(url: str | None) -> str | None:
        return url and _INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(**original),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    return warc_format.format_record(fields, block)


def _write_archive(
    path: str, sample: list[bytes], remaining: Iterator[bytes], archive_bytes: int
) -> tuple[int, int]:
    """Write the whole sample, then remaining records until the file reaches ``archive_bytes``.

    Returns the number of bytes and records written.
    """
    dictionary = _train_dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    file_system, location = _resolve_filesystem(path)
    n_records = 0
    with file_system.open_output_stream(
        location, compression=None, buffer_size=MIB
    ) as stream:
        if dictionary:
            stream.write(warc_format.build_dictionary_frame(dictionary))
        for n_records, record in enumerate(chain(sample, remaining), 1):
            stream.write(compressor.compress(record))
            if n_records >= len(sample) and stream.tell() >= archive_bytes:
                break
        return stream.tell(), n_records


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    try:
        sample = [record[:_SAMPLE_BYTES] for record in records]
        return zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=256, d=8, f=16)
    except zstandard.ZstdError:
        return None


def _read_rows(path: str, strict: bool) -> Iterator[dict]:
    file_system, location = _resolve_filesystem(path)
    with BufferedReader(
        file_system.open_input_stream(location, compression=None), MIB
    ) as stream:
        for offset, record in warc_format.read_archive(stream):
            if isinstance(record, Record):
                yield {"archive": path, "offset": offset, **_record_to_row(record)}
            elif strict:
                raise WarcError(f"{path}, byte {offset}: {record}")
            else:
                yield {"archive": path, "offset": offset, "error": str(record)}


def _record_to_row(record: Record) -> dict:
    fields, http, payload = record
    is_revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload_bytes": (
            _parse_long(http.get("content-length")) if is_revisit else len(payload)
        ),
        "payload_digest": digest
        or (None if is_revisit else warc_format.sha1_digest(payload)),
        "payload": payload,
    }


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text and _INTEGER_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a PyArrow filesystem and path, mapping Hadoop's ``s3a`` and ``s3n`` to ``s3``."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(uri, safe="%/:@=&+,;~!$'()*"))
    )
