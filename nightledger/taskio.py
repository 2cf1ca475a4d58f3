"""File operations that Spark lacks, such as writing to an exact file name, listing empty and hidden
files, and checking gzip integrity. They run inside tasks, against any file system that Arrow
supports.
"""

import csv
import gzip
import io
import posixpath
import re
import string
import sys
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_SIGNATURE = b"\x1f\x8b"
_TEMP_FILE_PATTERN = r"\.[0-9a-f]{32}\.draft"
_BLOCK_BYTES = 2**20


class GzipCheckResult(NamedTuple):
    """A file's status (``empty``, ``not_gzip``, ``damaged`` or ``ok``) and content stats if ok."""

    status: str
    unpacked_bytes: int | None = None
    has_quoted_cr: bool = False


class Folder:
    """A folder on the shared file system, identified by its fully qualified URI."""

    def __init__(self, uri: str):
        arrow_uri = re.sub(r"^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
        self._file_system, self._root = FileSystem.from_uri(arrow_uri)

    @contextmanager
    def create(self, path: str, compress: bool = False) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it to ``path`` on success.

        The temporary name is hidden and unique, so failed or retried tasks are safe.
        """
        target = self._locate(path)
        parent = posixpath.dirname(target)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.draft")
        self._file_system.create_dir(parent)
        with ExitStack() as stack:
            stream = stack.enter_context(
                self._file_system.open_output_stream(
                    temp_path, compression=None, buffer_size=1 << 16
                )
            )
            if compress:
                stream = stack.enter_context(
                    gzip.GzipFile("", "wb", 4, stream, mtime=0)
                )
            yield stream
        self._file_system.move(temp_path, target)

    def open(self, path: str) -> BinaryIO:
        """Open a file for reading raw bytes, without decompression."""
        return self._file_system.open_input_stream(self._locate(path), compression=None)

    def files(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (path, size, mtime in microseconds), skipping temporary files."""
        entries = [base := self._file_system.get_file_info(self._locate(path))]
        if base.type == FileType.Directory:
            entries = self._file_system.get_file_info(
                FileSelector(base.path, recursive=True)
            )
        for file in entries:
            if file.is_file and not re.fullmatch(_TEMP_FILE_PATTERN, file.base_name):
                yield path + file.path.removeprefix(
                    base.path
                ), file.size, file.mtime_ns // 1000

    def move(self, path: str, destination: "Folder") -> None:
        """Move a file to the same relative path in ``destination``, unless it already exists.

        Both folders must be on the same file system.
        """
        target = destination._locate(path)
        if self._file_system.get_file_info(target).type == FileType.NotFound:
            self._file_system.create_dir(posixpath.dirname(target))
            self._file_system.move(self._locate(path), target)

    def test_gzip(self, path: str) -> GzipCheckResult:
        """Fully decompress a file to verify the checksum and length in its gzip trailer."""
        with self.open(path) as raw:
            if (signature := raw.read(len(_GZIP_SIGNATURE))) != _GZIP_SIGNATURE:
                return GzipCheckResult("not_gzip" if signature else "empty")
        size, has_quoted_cr, last_byte = 0, False, b""
        with self.open(path) as raw, gzip.open(raw) as content:
            try:
                while block := content.read(_BLOCK_BYTES):
                    has_quoted_cr |= b'\r"' in last_byte + block
                    size, last_byte = size + len(block), block[-1:]
            except (gzip.BadGzipFile, zlib.error, EOFError):
                return GzipCheckResult("damaged")
        return GzipCheckResult("ok", size, has_quoted_cr)

    def csv_records(self, path: str) -> Iterator[list[str]]:
        """Yield the records of a valid gzipped CSV file, starting with the header."""
        csv.field_size_limit(2**31 - 1)
        with self.open(path) as raw:
            lines = io.TextIOWrapper(
                gzip.open(raw), "utf-8-sig", errors="replace", newline=""
            )
            yield from filter(None, csv.reader(lines))

    def _locate(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a plain path inside the folder")
        return posixpath.join(self._root, path)
