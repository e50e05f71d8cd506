"""Read and write WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

HEADER_TERMINATOR = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20

_RECORD_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAX_MAGIC_BYTES = 10
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 13


def format_record(headers: dict[str, str], block: bytes, compressed: bool) -> bytes:
    """Serialize a complete WARC record. Header values must not contain line breaks."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR])
    return zlib.compress(record, wbits=_GZIP_WBITS) if compressed else record


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


class FileBuffer:
    """An in-memory buffer of a file from offset ``start``. Reads past it fall back to the file."""

    def __init__(self, data: bytes, start: int = 0, file: pa.NativeFile | None = None):
        self.data = data
        self.start = start
        self._file = file
        self.file_size = start + len(data) if file is None else file.size()

    def read(self, offset: int, length: int) -> bytes:
        length = max(min(length, self.file_size - offset), 0)
        buffer_offset = offset - self.start
        if buffer_offset + length <= len(self.data) or not length:
            return self.data[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def frame(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Parse an uncompressed record into (headers, block offset, block length), or None."""
        head = self.read(offset, _CHUNK_BYTES)
        if HEADER_TERMINATOR not in head:
            head = self.read(offset, MAX_HEADER_BYTES)
        end = head.find(HEADER_TERMINATOR)
        if end < 0 or not _RECORD_MAGIC.match(head):
            return None
        lines = re.sub(r"\r\n[ \t]+", " ", head[:end].decode(errors="replace")).split(
            "\r\n"
        )
        fields = (line.partition(":") for line in lines[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            return None
        start = offset + end + len(HEADER_TERMINATOR)
        length = int(headers["content-length"])
        is_terminated = (
            self.read(start + length, len(HEADER_TERMINATOR)) == HEADER_TERMINATOR
        )
        return (headers, start, length) if is_terminated else None

    def plain_record(self, offset: int) -> tuple[dict[str, str], bytes, int] | None:
        if (frame := self.frame(offset)) is None:
            return None
        headers, start, length = frame
        return (
            headers,
            self.read(start, length),
            start + length + len(HEADER_TERMINATOR),
        )

    def member(self, offset: int, keep: bool) -> tuple[bytes, int] | None:
        """Return a gzip member's content (empty unless ``keep``) and end offset, or None."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof and (
            compressed_chunk := self.read(offset, _CHUNK_BYTES)
        ):
            try:
                chunk = decompressor.decompress(compressed_chunk)
            except zlib.error:
                return None
            offset += len(compressed_chunk) - len(decompressor.unused_data)
            if keep:
                chunks.append(chunk)
        return (b"".join(chunks), offset) if decompressor.eof else None


class ArchiveBlock:
    """The byte range ``[start, end)`` of an archive. Its records may extend past ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, compressed: bool):
        self._bytes = FileBuffer(
            file.read_at(end - start + _MAX_MAGIC_BYTES, start), start, file
        )
        self._end = end
        self._compressed = compressed

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record, in file order."""
        magic = _GZIP_MAGIC if self._compressed else _RECORD_MAGIC
        for match in magic.finditer(self._bytes.data):
            offset = self._bytes.start + match.start()
            if offset < self._end and (next_offset := self._successor(offset)):
                yield offset, next_offset

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int] | None:
        """Return (headers by lowercase name, content block, next offset), or None if corrupt."""
        if not self._compressed:
            return self._bytes.plain_record(offset)
        if (member := self._bytes.member(offset, keep=True)) is None:
            return None
        content, next_offset = member
        record = FileBuffer(content).plain_record(0)
        return (
            (*record[:2], next_offset) if record and record[2] == len(content) else None
        )

    def _successor(self, offset: int) -> int | None:
        if self._compressed:
            member = self._bytes.member(offset, keep=False)
            return member and member[1]
        frame = self._bytes.frame(offset)
        return frame and frame[1] + frame[2] + len(HEADER_TERMINATOR)


@contextmanager
def open_block(uri: str, start: int, end: int) -> Iterator[ArchiveBlock]:
    fs, path = resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        yield ArchiveBlock(file, start, end, compressed=uri.endswith(".gz"))
