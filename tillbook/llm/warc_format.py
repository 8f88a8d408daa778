"""Encode and decode WARC records: one gzip member each, validated by Content-Length and digest."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Member(NamedTuple):
    """A decompressed gzip member, or an unreadable region of the file with its error."""

    offset: int
    content: bytes
    error: str | None = None


class Record(NamedTuple):
    """A validated WARC record. Header names are lowercase."""

    headers: dict[str, str]
    payload: bytes


def labelled_digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, level, GZIP_WINDOW_BITS
    )


def _decompress_member(stream: BinaryIO, max_bytes: int) -> bytes:
    """Decompress the current member in chunks, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := stream.read(CHUNK_BYTES)):
            raise ValueError("the file ends inside a record")
        content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
        if len(content) > max_bytes:
            raise ValueError(f"the record is larger than {max_bytes} bytes")
    stream.seek(-len(decompressor.unused_data), 1)
    return bytes(content)


def _find_next_member(stream: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset of the first gzip magic number from `offset` on, or `file_size` if none."""
    while offset < file_size:
        stream.seek(offset)
        if (index := stream.read(CHUNK_BYTES + len(GZIP_MAGIC)).find(GZIP_MAGIC)) >= 0:
            return offset + index
        offset += CHUNK_BYTES
    return file_size


def read_members(stream: BinaryIO, file_size: int, max_bytes: int) -> Iterator[Member]:
    """Stream a file's gzip members in order, one at a time, resuming after corrupt regions."""
    offset, recovering = 0, False
    while offset < file_size:
        try:
            member = Member(offset, _decompress_member(stream, max_bytes))
        except (ValueError, zlib.error) as error:
            if not recovering:
                yield Member(offset, b"", str(error))
            offset, recovering = (
                stream.seek(_find_next_member(stream, offset + 1, file_size)),
                True,
            )
        else:
            yield member
            offset, recovering = stream.tell(), False


def _parse_headers(lines: list[str]) -> dict[str, str]:
    headers, name = {}, None
    for line in lines:
        if line.startswith((" ", "\t")) and name:
            headers[name] += " " + line.strip(" \t")
        elif ":" in line:
            name, value = line.split(":", 1)
            headers[name := name.lower()] = value.strip(" \t")
        else:
            raise ValueError("a header line has no colon")
    return headers


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    if name not in headers:
        return
    algorithm, _, expected = headers[name].lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        raise ValueError(f"{name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected.rstrip("=") not in (
        b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise ValueError(f"{name} does not match")


def decode_record(content: bytes) -> Record:
    """Parse and validate the record in a decompressed member. Raise ValueError if it is invalid."""
    header_bytes, _, body = content.partition(BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the member is not a WARC record")
    headers = _parse_headers(lines)
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
        raise ValueError("content-length does not frame exactly one record")
    payload = block = body[: int(length)]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    # Revisit and truncated records declare the digest of a payload they do not fully contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)
