"""Executor-side functions for listing folders and reading delivered files.

On a corrupt file, Spark's text reader either fails the job or silently drops the rest of the file.
This reader instead emits a single error row for an unreadable file, and none of its lines.
"""

import sys
from collections.abc import Iterator
from io import BufferedReader

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle

COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"
LINES_SCHEMA = "file_path string, header_fields int, failure string, is_header boolean, line binary"
_CHUNK_BYTES = 2**20
_BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_folders(
    entries: Batches, system: arrow_fs.FileSystem, recursive: bool
) -> Batches:
    """Replace each folder (a ``path`` with null ``bytes``) with the entries it contains."""
    for batch in entries:
        yield batch.drop_null()
        for folder in batch["path"].filter(batch["bytes"].is_null()).to_pylist():
            listing = system.get_file_info(
                arrow_fs.FileSelector(folder, recursive=recursive)
            )
            for start in range(0, len(listing), _BATCH_ROWS):
                infos = listing[start : start + _BATCH_ROWS]
                sizes = [info.size if info.is_file else None for info in infos]
                yield pa.record_batch(
                    [[info.path for info in infos], sizes], batch.schema
                )


def read_splits(splits: Batches, system: arrow_fs.FileSystem) -> Batches:
    """Yield the lines starting in each split as ``LINES_SCHEMA`` batches, merging small batches."""
    buffer, row_count = [], 0
    for split in (split for batch in splits for split in batch.to_pylist()):
        for lines in _read_split(system, **split):
            buffer.append(lines)
            if (row_count := row_count + len(lines)) >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_split(
    system, file_path: str, path: str, start: int, length: int | None
) -> Batches:
    """Yield the lines of one split, or a single error row if the file is unreadable.

    A compressed file is a single split with ``length=None``. It is read to EOF first to detect
    corruption before any lines are emitted.
    """
    try:
        with BufferedReader(system.open_input_stream(path)) as stream:
            header = stream.readline()
            while length is None and stream.read(_CHUNK_BYTES):
                pass
    except OSError as error:
        yield _build_lines_batch(
            file_path, None, f"the file cannot be read: {error}", b"", True
        )
        return
    field_count = header.count(b",") + 1 if header else None
    yield _build_lines_batch(file_path, field_count, None, b"", True)
    open_file = system.open_input_stream if length is None else system.open_input_file
    with BufferedReader(open_file(path)) as stream:
        if start:
            stream.seek(start)
        # Skip the first line: it is either the header or part of the previous split.
        remaining = (sys.maxsize if length is None else length) - len(stream.readline())
        while remaining >= 0 and (
            chunk := stream.read(min(remaining, _CHUNK_BYTES)) + stream.readline()
        ):
            remaining -= len(chunk)
            yield _build_lines_batch(file_path, field_count, None, chunk, False)


def _build_lines_batch(
    file_path: str,
    field_count: int | None,
    failure: str | None,
    text: bytes,
    is_header: bool,
):
    lines = pc.split_pattern(pa.array([text], pa.binary()), b"\n").flatten()
    return pa.record_batch(
        {
            "file_path": pa.repeat(pa.scalar(file_path, pa.string()), len(lines)),
            "header_fields": pa.repeat(pa.scalar(field_count, pa.int32()), len(lines)),
            "failure": pa.repeat(pa.scalar(failure, pa.string()), len(lines)),
            "is_header": np.full(len(lines), is_header),
            "line": lines,
        }
    )
