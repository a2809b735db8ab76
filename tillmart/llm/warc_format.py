"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
READ_CHUNK_BYTES = 2**14
BLANK_LINE = b"\r\n\r\n"

# Headers that are extracted into top-level columns.
HEADER_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-refers-to": "refers_to_id",
    "warc-target-uri": "url",
}


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding its length and block digest and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
        )
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an archive in order, holding only one in memory at a time.

    Each record includes the ``offset`` and ``length`` of its gzip member. A record that fails decompression,
    parsing or verification has an ``error`` and no payload, and reading continues with the next member.
    """
    for offset, length, member in _iter_gzip_members(stream):
        record = {"offset": offset, "length": length}
        try:
            if member is None:
                raise ValueError("broken gzip member")
            header_bytes, _, body = member.partition(BLANK_LINE)
            record["headers"] = headers = _parse_headers(header_bytes)
            record |= {
                column: headers.get(name) for name, column in HEADER_COLUMNS.items()
            }
            record["payload"] = _extract_verified_payload(headers, body)
        except ValueError as error:
            record["error"] = str(error)
        yield record


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield the offset, compressed length and content of each gzip member. Content is None for a corrupt range."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        bytes_read = 0
        try:
            while buffer:
                chunks.append(decompressor.decompress(buffer))
                bytes_read += len(buffer)
                buffer = b"" if decompressor.eof else stream.read(READ_CHUNK_BYTES)
        except zlib.error:
            chunks.clear()
        if decompressor.eof:
            buffer = decompressor.unused_data
            length = bytes_read - len(buffer)
            content = b"".join(chunks)
        else:
            buffer = b""
            length = _seek_member(stream, offset + 1) - offset
            content = None
        yield offset, length, content
        offset += length


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the next gzip magic bytes, or to the end of the stream, and return the new offset."""
    while True:
        stream.seek(position)
        chunk = stream.read(READ_CHUNK_BYTES)
        magic_index = chunk.find(GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < READ_CHUNK_BYTES:
            return stream.seek(
                position + (magic_index if magic_index >= 0 else len(chunk))
            )
        position += len(chunk) - len(GZIP_MAGIC) + 1


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse WARC headers into a dict keyed by lowercase header name."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_verified_payload(headers: Mapping[str, str], body: bytes) -> bytes | None:
    """Verify the length and digests, and return the block without any HTTP headers, or None for a revisit record."""
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or body[int(content_length) :] != BLANK_LINE:
        raise ValueError("wrong Content-Length")
    block = body[: int(content_length)]
    _verify_digest(headers.get("warc-block-digest"), block, "block")
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify_digest(headers.get("warc-payload-digest"), payload, "payload")
    return payload


def _verify_digest(
    labelled_digest: str | None, content: bytes, digest_type: str
) -> None:
    """Verify ``content`` against an optional digest, which may be base32- or hex-encoded."""
    if labelled_digest is None:
        return
    algorithm, _, expected = labelled_digest.partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        raise ValueError(f"unknown {digest_type} digest")
    digest = hashlib.new(algorithm.lower(), content).digest()
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise ValueError(f"wrong {digest_type} digest")
