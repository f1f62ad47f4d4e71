"""Executor-side parsing, serialisation and file I/O for WARC records (ISO 28500)."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

HEADER_TERMINATOR = b"\r\n\r\n"
CHUNK_BYTES = 2**20
MAX_HEADER_BYTES = 2**24
GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when the decompressed stream contains a malformed or truncated record."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields that are None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into fields keyed by lower-case name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def split_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield the raw header, fields and content block chunks of each record in a decompressed stream.

    Record boundaries come from declared lengths rather than delimiter scanning, so a block may
    contain a nested archive. Callers must fully consume a block before requesting the next record.
    """

    def read_chunks(remaining: int) -> Iterator[bytes]:
        while remaining:
            if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
                raise CorruptArchiveError("a block is shorter than its declared length")
            remaining -= len(chunk)
            yield chunk

    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with its version")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if (
                not (line := stream.readline(MAX_HEADER_BYTES))
                or len(header) > MAX_HEADER_BYTES
            ):
                raise CorruptArchiveError("a record's head does not end")
            header += line
        fields = parse_fields(header)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise CorruptArchiveError("a record has no valid length")
        yield bytes(header), fields, read_chunks(int(fields["content-length"]))


def gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress the chunks into a single gzip member. The output is deterministic."""
    compressor = zlib.compressobj(level, zlib.DEFLATED, GZIP_WBITS)
    yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``location`` is a path including its URI scheme."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success.

    This prevents failed or retried tasks from leaving a partial file at the final path.
    """
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
