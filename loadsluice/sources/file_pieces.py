"""Executor-side helpers to list and open landed files and stream text files in chunks."""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

from loadsluice.operators.flat_map import batched_by_size
from loadsluice.sources.json_text import iter_array_elements
from loadsluice.sources.xlsx import StorageFailure

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST = "manifest"

# A CSV record ends at the first unquoted line break. Before EOF, an unclosed quote extends the
# record to the end of the buffer.
_RECORD = r'(?:[^"\r\n]++|(?<![^,\n])"(?:[^"]++|"")*+{}|"|\r(?!\n))++'
_WHOLE_RECORD = re.compile(_RECORD.format('"'))
_OPEN_RECORD = re.compile(_RECORD.format('"?'))


class _StoredFile(io.RawIOBase):
    """A seekable file that raises `StorageFailure` to distinguish I/O errors from corrupt data."""

    def __init__(self, fs: arrow_fs.FileSystem, path: str):
        self.path, self.place = path, 0
        with self._fetching():
            self.file = fs.open_input_file(path)
            self.size = self.file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        pos = offset + (0, self.place, self.size)[whence]
        if pos < 0:
            raise OSError("a place before the start of the file")
        self.place = pos
        return pos

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self.size - self.place)
        with self._fetching():
            content = (
                self.file.read_at(bytes_to_read, self.place)
                if bytes_to_read > 0
                else b""
            )
        buffer[: len(content)] = content
        self.place += len(content)
        return len(content)

    @contextmanager
    def _fetching(self) -> Iterator[None]:
        try:
            yield
        except OSError as error:
            raise StorageFailure(self.path) from error


def list_entry(fs: arrow_fs.FileSystem, recursive: bool, entry: dict) -> Iterator[dict]:
    """Yield a file entry unchanged, or list a directory. Directories have a null `n_bytes`."""
    if entry.get("n_bytes") is not None:
        yield entry
        return
    for info in fs.get_file_info(
        arrow_fs.FileSelector(entry["path"], recursive=recursive)
    ):
        yield {"path": info.path, "n_bytes": info.size if info.is_file else None}


def open_file(fs: arrow_fs.FileSystem, file: dict) -> BinaryIO:
    return io.BufferedReader(_StoredFile(fs, file["path"]), buffer_size=2**18)


def read_pieces(fs: arrow_fs.FileSystem, size: int, file: dict) -> Iterator[dict]:
    """Read a task's input split (`share`) of a text file as rows with `start` and `file_text`.

    If decoding or parsing fails, yield a final row with `error`.
    """
    with open_file(fs, file) as stream:
        read = io.TextIOWrapper(stream, "utf-8-sig", newline="").read
        try:
            if file["source_name"] == MANIFEST:
                chunks = [(0, read())]
            elif file["format"] == "csv":
                chunks = _split_csv(read, size)
            elif file["format"] == "json":
                chunks = _paginate_json_array(read, size)
            else:
                chunks = _read_line_range(stream, file["share"] * size, size)
            for start, text in chunks:
                yield file | {"start": start, "file_text": text}
        except UnicodeError:
            yield file | {"error": "the file is not UTF-8"}
        except ValueError as error:
            yield file | {"error": str(error)}


def iter_csv_records(read: Callable[[int], str], size: int) -> Iterator[str]:
    """Yield the raw text of each record in a CSV stream, reading `size` characters at a time."""
    remainder = ""
    while chunk := read(max(size, len(remainder))):
        buffer, remainder = remainder + chunk, ""
        for match in _OPEN_RECORD.finditer(buffer):
            if match.end() == len(buffer):
                remainder = match[0]
            else:
                yield match[0]
    yield from _WHOLE_RECORD.findall(remainder)


def _read_line_range(
    stream: BinaryIO, start: int, size: int
) -> Iterator[tuple[int, str]]:
    """Read the complete lines that begin in the byte range [`start`, `start + size`)."""
    if start:
        stream.seek(start - 1)
        stream.readline()
    content = stream.read(max(min(start + size, stream.raw.size) - stream.tell(), 0))
    if content and not content.endswith(b"\n"):
        content += stream.readline()
    yield start, content.decode()


def _split_csv(read: Callable[[int], str], size: int) -> Iterator[tuple[int, str]]:
    """Split a CSV stream into `(first_row_no, text)` chunks, repeating the header in each."""
    records = iter_csv_records(read, size)
    first_row_no = 0
    # Prepend a BOM: the downstream reader strips one per chunk, and the file's is already stripped.
    header = "\ufeff" + next(records, "")
    for batch in batched_by_size(records, len, size):
        yield first_row_no, "\r\n".join([header, *batch])
        first_row_no += len(batch)
    if not first_row_no:
        yield 0, header


def _paginate_json_array(
    read: Callable[[int], str], size: int
) -> Iterator[tuple[int, str]]:
    """Split a JSON array into `(cursor, body)` pages in the paginated API's response format."""
    cursor = 0
    for batch in batched_by_size(iter_array_elements(read, size), len, size // 256):
        yield cursor, f'{{"records": [{",".join(batch)}], "next_cursor": {cursor + 1}}}'
        cursor += 1
    yield cursor, '{"records": []}'
