"""Byte-level file I/O from Spark tasks, for operations that Spark's readers and writers do not support."""

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tallyfit.sources.folders import Folder

CHUNK_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class TaskFolder:
    """A serializable handle to a folder, for use on executors.

    Mount tables are resolved up front. Non-local file systems are opened through Hadoop's native client
    with the session's configuration, so tasks use the same connectors and credentials as Spark does.
    """

    store: str
    root: str
    settings: dict[str, str]

    @classmethod
    def of(cls, folder: Folder) -> "TaskFolder":
        """Create a handle to ``folder``, which must already exist."""
        store, root = folder.resolve()
        return cls(store, root, {} if store == "file://" else folder.settings())

    @cached_property
    def _files(self) -> fs.FileSystem:
        if self.store == "file://":
            return fs.LocalFileSystem()
        return fs.HadoopFileSystem(self.store, port=0, extra_conf=self.settings)

    def walk(self, name: str) -> Iterator[tuple[str, int]]:
        """Yield the relative path and size of every file at or under ``name``, including hidden and empty files."""
        entry = self._files.get_file_info(f"{self.root}/{name}")
        selector = fs.FileSelector(entry.path, recursive=True)
        for file in [entry] if entry.is_file else self._files.get_file_info(selector):
            # On the local file system, Hadoop stores checksums in sidecar files that it omits from listings.
            is_checksum = (
                self.store == "file://"
                and file.base_name.startswith(".")
                and file.extension == "crc"
            )
            if file.is_file and not is_checksum:
                yield file.path.partition(f"{self.root}/")[2], file.size

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading raw bytes, without decompression."""
        return self._files.open_input_file(f"{self.root}/{path}")

    def write(self, path: str, sources: Iterable[pa.NativeFile]) -> None:
        """Concatenate ``sources`` into a temporary file next to the folder, then move it to ``path``."""
        with self._draft(path) as temp_path, self._files.open_output_stream(
            temp_path, compression=None
        ) as writer:
            _copy_streams(sources, writer)

    def can_write_ranges(self) -> bool:
        """Return whether tasks can write byte ranges of one file concurrently, as on a local or mounted disk."""
        return self.store == "file://"

    @contextmanager
    def drafts(self, paths: Iterable[str]) -> Iterator[dict[str, str]]:
        """Map each path to an empty temporary file for ``write_range``, and move the files into place on success."""
        with ExitStack() as stack:
            temp_paths = {
                path: stack.enter_context(self._draft(path)) for path in paths
            }
            for temp_path in temp_paths.values():
                open(temp_path, "xb").close()
            yield temp_paths

    @contextmanager
    def _draft(self, path: str) -> Iterator[str]:
        """Yield a temporary path next to the folder. Move the file to ``path`` on success; delete it on failure."""
        temp_path = f"{posixpath.dirname(self.root)}/_unfinished-{uuid.uuid4().hex}"
        dest_path = f"{self.root}/{path}"
        try:
            yield temp_path
        except Exception:
            with suppress(OSError):
                self._files.delete_file(temp_path)
            raise
        self._files.create_dir(posixpath.dirname(dest_path))
        self._files.move(temp_path, dest_path)


def write_range(
    temp_path: str, start: int, length: int, sources: Iterable[pa.NativeFile]
) -> None:
    """Write ``length`` bytes from ``sources`` at offset ``start``. Idempotent, so task retries are safe."""
    with open(temp_path, "r+b") as writer:
        writer.seek(start)
        _copy_streams(sources, writer)
        if writer.tell() != start + length:
            raise OSError(
                f"got {writer.tell() - start} bytes instead of {length} for offset {start} of {temp_path}"
            )


def run_as_tasks(df: DataFrame, n_tasks: int, action: Callable[..., None]) -> None:
    """Call ``action`` on each row in the partition given by ``task``, passing the other columns by keyword."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(**row)
            yield batch

    partitioned_df = df.repartitionById(n_tasks, "task").drop("task")
    partitioned_df.mapInArrow(process_partition, partitioned_df.schema).write.format(
        "noop"
    ).mode("append").save()


def _copy_streams(
    sources: Iterable[pa.NativeFile], writer: pa.NativeFile | BinaryIO
) -> None:
    for source in sources:
        with source:
            shutil.copyfileobj(source, writer, CHUNK_BYTES)
