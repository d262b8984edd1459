"""Executor-side functions that list, read and write files by exact path.

Spark's writers generate their own file names, and its readers skip empty files and names that start
with ``_`` or ``.``. Staging needs exact names and every file, so these steps use Arrow's file systems. The
module is pickled by value for the executors and must not import anything else from this package.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

# Maximum size of an unsplittable column value: a JSON document or a single CSV record.
MAX_VALUE_BYTES = 1 << 30
# Target batch size for transfers between the JVM and Python; a worker holds several copies of each batch.
BATCH_BYTES = 1 << 20

_TEMP_FOLDER = "_landing"
# File systems that expose partially written files. Object stores only expose a file once it is complete.
_NON_ATOMIC_FILESYSTEMS = ("local", "hdfs")

# Regexes for a CSV field, a record with its line break, zero or more records, and everything through the header.
_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD = rb"%b(?:,%b)*+\n" % (_FIELD, _FIELD)
_RECORDS = re.compile(rb"(?:%b)*+" % _RECORD)
_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?+(?:[ \t]*+\r?\n)*+" + _RECORD)


class Store(NamedTuple):
    """A root URI and any additional Arrow file system options needed to connect to it."""

    uri: str
    options: Mapping[str, object]

    def connect(self) -> tuple[fs.FileSystem, str]:
        url = urlsplit(self.uri)
        if url.scheme in ("s3", "s3a"):
            filesystem = fs.S3FileSystem(**self.options)
            base_path = url.netloc + unquote(url.path)
        elif url.scheme in ("abfs", "abfss"):
            account = url.hostname.partition(".")[0]
            filesystem = fs.AzureFileSystem(account, **self.options)
            base_path = url.username + unquote(url.path)
        else:
            filesystem, base_path = fs.FileSystem.from_uri(self.uri)
        return filesystem, base_path.rstrip("/") + "/"


class FileChunk(NamedTuple):
    """A byte range of a CSV file. With ``header`` prepended, it is valid CSV as long as the source file is."""

    header: bytes
    start: int
    end: int


def split_export(stream: BinaryIO, size: int, piece_bytes: int) -> Iterator[FileChunk]:
    """Split a CSV file at record boundaries. Scans sequentially, since quote state depends on all earlier bytes."""
    header, buffer, start = b"", b"", 0
    while size - start > piece_bytes and len(buffer) <= MAX_VALUE_BYTES:
        if not (block := stream.read(max(piece_bytes, len(buffer)))):
            break
        buffer += block
        if not start and not (header_match := _HEADER.match(buffer)):
            continue
        if length := _RECORDS.match(buffer, 0 if start else header_match.end()).end():
            yield FileChunk(header, start, start + length)
            header = header or header_match[0]
            buffer = buffer[length:]
            start = start + length
    yield FileChunk(header, start, size)


def list_folders(store: Store, recursive: bool, entries: Batches) -> Batches:
    """Expand each folder in ``entries`` (``path``, ``size``, ``modified``); a null size identifies a folder."""
    filesystem, base_path = store.connect()
    for batch in entries:
        yield batch.filter(batch["size"].is_valid())
        for folder in batch.filter(batch["size"].is_null())["path"].to_pylist():
            selector = fs.FileSelector(
                base_path + folder, allow_not_found=True, recursive=recursive
            )
            file_infos = [
                info
                for info in filesystem.get_file_info(selector)
                if info.is_file or not recursive
            ]
            paths = [info.path.removeprefix(base_path) for info in file_infos]
            sizes = [info.size if info.is_file else None for info in file_infos]
            mtimes_ms = [
                info.mtime_ns // 1_000_000 if info.is_file else None
                for info in file_infos
            ]
            yield pa.record_batch([paths, sizes, mtimes_ms], schema=batch.schema)


def plan_pieces(store: Store, piece_bytes: int, entries: Batches) -> Batches:
    """Expand each entry flagged ``cut`` into one entry per ``FileChunk`` of its file."""
    filesystem, base_path = store.connect()
    for batch in entries:
        planned = []
        for entry in batch.to_pylist():
            if not entry["cut"]:
                planned.append(entry)
                continue
            try:
                with filesystem.open_input_file(base_path + entry["path"]) as file:
                    planned += [
                        entry | chunk._asdict()
                        for chunk in split_export(file, file.size(), piece_bytes)
                    ]
            except OSError as error:
                planned.append(entry | {"fault": f"could not be read: {error}"})
        yield pa.RecordBatch.from_pylist(planned, batch.schema)


def read_pieces(store: Store, entries: Batches) -> Batches:
    """Read the ``content`` of each entry flagged ``wanted``, recording any read error in ``fault``."""
    filesystem, base_path = store.connect()

    def read_entry(entry: dict) -> dict:
        if not entry["wanted"] or entry["fault"]:
            return entry
        try:
            with filesystem.open_input_file(base_path + entry["path"]) as file:
                start, end = (
                    (entry["start"], entry["end"]) if entry["cut"] else (0, file.size())
                )
                if end - start > MAX_VALUE_BYTES:
                    return entry | {
                        "fault": f"a single document or record of over {MAX_VALUE_BYTES} bytes"
                    }
                return entry | {
                    "content": (entry["header"] or b"")
                    + file.read_at(end - start, start)
                }
        except OSError as error:
            return entry | {"fault": f"could not be read: {error}"}

    for batch in entries:
        yield from _to_record_batches(map(read_entry, batch.to_pylist()), batch.schema)


def cut_contents(piece_bytes: int, files: Batches) -> Batches:
    """Split each export's in-memory ``content`` into chunks, deserializing one file at a time."""

    def split_file(file: dict) -> Iterator[dict]:
        content = file["content"]
        for header, start, end in split_export(
            pa.BufferReader(content), len(content), piece_bytes
        ):
            yield file | {"content": header + content[start:end]}

    for batch in files:
        chunks = (
            chunk
            for i in range(batch.num_rows)
            for chunk in split_file(batch.slice(i, 1).to_pylist()[0])
        )
        yield from _to_record_batches(chunks, batch.schema)


def _to_record_batches(entries: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry["content"] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def write_files(store: Store, entries: Batches) -> Batches:
    """Write each entry's ``content`` to its ``path`` and yield the entries without ``content``.

    Each file is written atomically, so task retries are safe.
    """
    filesystem, base_path = store.connect()
    temp_path = None
    if filesystem.type_name in _NON_ATOMIC_FILESYSTEMS:
        filesystem.create_dir(base_path + _TEMP_FOLDER)
        temp_path = f"{base_path}{_TEMP_FOLDER}/{uuid.uuid4().hex}"
    for batch in entries:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            filesystem.create_dir(posixpath.dirname(base_path + path))
            with filesystem.open_output_stream(
                temp_path or base_path + path, compression=None
            ) as stream:
                stream.write(content.as_buffer())
            if temp_path:
                filesystem.move(temp_path, base_path + path)
        yield batch.drop_columns("content")
