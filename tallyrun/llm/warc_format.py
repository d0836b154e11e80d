"""WARC 1.1 records and their Zstandard container format, as specified by the IIPC.

An archive may begin with a skippable frame containing a compression dictionary. Each subsequent
frame contains one record, so records can be read independently and corruption stays isolated.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

from tallyrun.session import MIB

MAX_RECORD_BYTES = 1024 * MIB

# Magic numbers for standard, dictionary and skippable frames.
_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_MAX_DICTIONARY_BYTES = 8 * MIB
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """An archive or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record.

    Field names are lowercase. ``http`` is empty unless the block is an HTTP message.
    """

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in uppercase base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join([_VERSIONS[-1], *lines]).encode(), block, b""])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the leading frame that stores an archive's compression dictionary."""
    content = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(content)) + content


def parse_record(data: bytes) -> Record:
    """Parse a complete record, validating its version, mandatory fields, length and digests."""
    version, fields, body = _split_message(data)
    if version not in _VERSIONS:
        raise WarcError("not a WARC 1.0 or 1.1 record")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise WarcError("the record does not end with two line breaks")
    block = body[: -len(_BLANK_LINE)]
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(f"content-length is not {len(block)}, the length of the block")
    _check_digest(fields, "warc-block-digest", block)
    http, payload = {}, block
    if block and fields.get("content-type", "").startswith("application/http"):
        _, http, payload = _split_message(block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http, payload)


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield the offset of each record frame with its parsed record or error.

    A corrupt record does not affect other records. If corrupt framing or a corrupt dictionary
    makes the rest unreadable, that error is the last item. Only one record is in memory at a time.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                frame = _read_frame(magic_bytes, stream)
                yield offset, _decode_frame(frame, decompressor)
                offset += len(frame)
            elif magic in _SKIPPABLE_FRAME_MAGICS:
                content = _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 4), "little")
                )
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(_load_dictionary(content))
                offset += 8 + len(content)
            else:
                raise WarcError("not a Zstandard frame")
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"unreadable from here on: {error}")


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    if size > MAX_RECORD_BYTES or len(data := stream.read(size)) < size:
        raise WarcError("the archive is cut off")
    return data


def _read_frame(magic: bytes, stream: BinaryIO) -> bytes:
    """Read the frame starting with ``magic``, finding its end from block headers (RFC 8878)."""
    header = magic + _read_exact(stream, 1)
    header += _read_exact(stream, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exact(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exact(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        )
    if zstandard.get_frame_parameters(header).has_checksum:
        parts.append(_read_exact(stream, 4))
    return b"".join(parts)


def _decode_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Record | WarcError:
    try:
        return parse_record(_decompress(frame, decompressor, MAX_RECORD_BYTES))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(str(error))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise WarcError(f"the frame holds more than {limit} bytes")
    return decompressor.decompress(frame, max_output_size=limit)


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if int.from_bytes(content[:4], "little") == _FRAME_MAGIC:
        content = _decompress(
            content, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _split_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, header fields and body."""
    header, blank_line, body = data.partition(_BLANK_LINE)
    if not blank_line:
        raise WarcError("the header has no end")
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError("a header line has no colon")
        fields[name.lower()] = value.strip(" \t")
    return first_line, fields, body


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    """Validate a base32 or hex digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = fields.get(name, "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        expected = expected.upper().rstrip("=")
        if expected not in (
            digest.hex().upper(),
            base64.b32encode(digest).decode().rstrip("="),
        ):
            raise WarcError(f"{name} does not match")
