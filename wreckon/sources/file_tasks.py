"""Executor-side file I/O in Python, needed because Spark has no reader for ZIP archives.

Data is streamed in fixed-size chunks, so task memory does not grow with file size.
This module is pickled by value with the tasks, so it must not import the rest of the package.
"""

import hashlib
import io
import lzma
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MAX_NAME_LENGTH = 200

# Exceptions that zipfile and its decompressors raise on corrupt data. RuntimeError covers
# encrypted members and unknown compression methods.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage I/O failure. It does not imply corruption, so the task must fail and be retried."""


class _StoredFile(io.BufferedReader):
    """A reader that wraps I/O errors in `StorageError` so they are not mistaken for corruption."""

    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(error) from error


def row_task(
    flat_map_fn: Callable[..., Iterable[tuple]], schema: pa.Schema
) -> Callable:
    """Wrap a row-level flat-map function for ``mapInArrow``, emitting batches of bounded size."""

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in flat_map_fn(*(value.as_py() for value in values)):
                    rows.append(row)
                    size += sum(
                        len(value) for value in row if isinstance(value, str | bytes)
                    )
                    if size >= BATCH_BYTES:
                        yield to_batch(rows)
                        rows, size = [], 0
        if rows:
            yield to_batch(rows)

    return map_batches


def inspect_archive(members: Mapping[str, str], path, content, location, delivered_at):
    """Yield the archive's path, delivery time, SHA-256, status and missing or corrupt members."""
    with _open_file(content, location) as file:
        _, digest = _compute_size_and_sha256(_read_blocks(file))
        with _open_zip(file) as archive:
            yield path, delivered_at, digest, *_validate_archive(
                archive, members.values()
            )


def cut_archive(
    members: Mapping[str, str],
    tables: Iterable[str],
    path,
    content,
    location,
    check_first=False,
):
    """Yield ``(path, table, header, text, reason)`` for each chunk of the requested tables.

    For an invalid archive, the last row holds the rejection reason. With `check_first` it is the
    only row, at the cost of decompressing every member twice; otherwise the caller must discard
    the chunks already yielded.
    """
    requested = {members[table] for table in tables}
    with _open_file(content, location) as file, _open_zip(file) as archive:
        status, bad_members = _validate_archive(
            archive, members.values(), () if check_first else requested
        )
        if status == "ok":
            try:
                for table in tables:
                    with archive.open(_entries(archive)[members[table]]) as member:
                        header = _decode_utf8(member.readline())
                        while block := member.read(PIECE_BYTES):
                            yield path, table, header, _decode_utf8(
                                block + member.readline()
                            ), None
                return
            except _DAMAGE:
                status = "corrupt_member"
        if status == "corrupt_member":
            _, bad_members = _validate_archive(archive, members.values())
        yield path, None, None, None, (
            f"{status}: {bad_members}" if bad_members else status
        )


def extract_archive(target: str, path, content, location):
    """Extract each file in an archive and yield ``(path, name, size, sha256, stored_at, reason)``.

    For a corrupt archive, nothing is written and only the rejection reason is yielded.
    """
    with _open_file(content, location) as file, _open_zip(file) as archive:
        if archive is None:
            yield path, None, None, None, None, "unreadable"
            return
        corrupt = {
            e.orig_filename
            for e in _list_file_entries(archive)
            if not _is_intact(archive, e)
        }
        if corrupt:
            yield path, None, None, None, None, "corrupt_member: " + ",".join(
                sorted(corrupt)
            )
            return
        entries = _entries(archive)
        directories = {
            name[:i] for name in entries for i, char in enumerate(name) if char == "/"
        }
        for name, entry in entries.items():
            output_path = (
                f"{target}/{safe_name(path)}/{_safe_member_path(name, directories)}"
            )
            with archive.open(entry) as member:
                size, digest = _compute_size_and_sha256(
                    _copy_blocks(member, output_path)
                )
            yield path, name, size, digest, output_path, None


def read_range(range_bytes: int, path, location, piece):
    """Yield ``(path, piece, header, text)`` for the lines starting in one byte range of a file."""
    with _open_file(None, location) as file:
        header = _decode_utf8(file.readline())
        start = piece * range_bytes
        end = (piece + 1) * range_bytes
        if start > file.tell():
            file.seek(start - 1)
            file.readline()
        block = (
            file.read(end - file.tell() - 1) + file.readline()
            if file.tell() < end
            else b""
        )
        yield path, piece, header, _decode_utf8(block)


def safe_name(name: str) -> str:
    """Encode any string as a safe file name. Distinct inputs produce distinct names."""
    encoded = quote(name, safe="")
    if encoded.strip(".") and len(encoded) <= MAX_NAME_LENGTH:
        return encoded
    return "%-" + hashlib.sha256(name.encode()).hexdigest()


def _safe_member_path(name: str, directories: set[str]) -> str:
    """Return a member's sanitized path, relative to the archive's extraction directory.

    A name is flattened if it allows path traversal, is too long, or collides with a directory
    that other members need.
    """
    parts = name.split("/")
    if (
        name in directories
        or len(name) > MAX_NAME_LENGTH
        or not all(p.strip(".") for p in parts)
    ):
        return "%_" + safe_name(name)
    return "/".join(map(safe_name, parts))


def _validate_archive(
    archive: zipfile.ZipFile | None,
    required: Iterable[str],
    skip_crc: Container[str] = (),
) -> tuple[str, str | None]:
    if archive is None:
        return "unreadable", None
    entries = _entries(archive)
    names = sorted(required)
    if missing := [name for name in names if name not in entries]:
        return "missing_member", ",".join(missing)
    names_to_check = (name for name in names if name not in skip_crc)
    if corrupt := [
        name for name in names_to_check if not _is_intact(archive, entries[name])
    ]:
        return "corrupt_member", ",".join(corrupt)
    return "ok", None


def _list_file_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        entry for entry in archive.infolist() if not entry.orig_filename.endswith("/")
    ]


def _entries(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Index file entries by original name, keeping the last entry for duplicate names."""
    return {entry.orig_filename: entry for entry in _list_file_entries(archive)}


def _is_intact(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> bool:
    try:
        with archive.open(entry) as member:
            while member.read(PIECE_BYTES):
                pass
    except _DAMAGE:
        return False
    return True


@contextmanager
def _open_zip(file: BinaryIO) -> Iterator[zipfile.ZipFile | None]:
    try:
        archive = zipfile.ZipFile(file)
    except _DAMAGE:
        yield None
    else:
        with archive:
            yield archive


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    scheme, rest = location.split(":", 1)
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _open_file(content: bytes | None, location: str | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, path = resolve_filesystem(location)
    return _StoredFile(filesystem.open_input_file(path), PIECE_BYTES)


def _read_blocks(file: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: file.read(PIECE_BYTES), b"")


@contextmanager
def new_file(location: str) -> Iterator[BinaryIO]:
    """Open a temp file and rename it on success, so a failed task never leaves a partial target."""
    filesystem, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _copy_blocks(file: BinaryIO, location: str) -> Iterator[bytes]:
    """Copy a file to `location`, yielding each block as it is written."""
    with new_file(location) as output:
        for block in _read_blocks(file):
            output.write(block)
            yield block


def _compute_size_and_sha256(blocks: Iterable[bytes]) -> tuple[int, str]:
    """Return the total size in bytes and the SHA-256 hex digest of the blocks."""
    size, digest = 0, hashlib.sha256()
    for block in blocks:
        size += len(block)
        digest.update(block)
    return size, digest.hexdigest()


def _decode_utf8(lines: bytes) -> str:
    return lines.decode("utf-8", "replace")
