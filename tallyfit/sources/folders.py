"""Directory operations on cluster storage, using the same Hadoop FileSystem API as Spark."""

import copy
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyfit.errors import OutputExistsError

STAGING_PREFIX = "_staging-"


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(self.path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = hadoop_path.getFileSystem(self._settings)
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._hadoop.Path(
            f"{self.uri}/{name}"
        )
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    def resolve(self) -> tuple[str, str]:
        """Resolve mount points and symlinks, and return ``(scheme://authority, path)``."""
        resolved_uri = self._files.resolvePath(self._path).toUri()
        return (
            f"{resolved_uri.getScheme()}://{resolved_uri.getAuthority() or ''}",
            resolved_uri.getPath(),
        )

    def settings(self) -> dict[str, str]:
        """Return the session's Hadoop file system and security settings."""
        return dict(self._settings.getValByRegex(r"^(fs|dfs|hadoop\.security)\."))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the directory matches the glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop.FileUtil.stat2Paths(self._files.listStatus(self._path))
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def require_empty(self) -> None:
        """Raise ``OutputExistsError`` if the directory is not empty, so a job fails before processing its input."""
        if self.names():
            raise OutputExistsError(
                f"{self.path} is not empty; choose a new output folder"
            )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic even on object stores."""
        self._files.create(self._hadoop.Path(self._path, name), False).close()

    def can_concatenate(self) -> bool:
        """Return whether the file system can concatenate files without copying data, as HDFS does."""
        return self._files.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate_staged(self, subdirs: Sequence[str], target: str) -> None:
        """Concatenate the files in ``subdirs``, in order, into the file ``target`` in this staging directory."""
        parts = [
            self / subdir / name
            for subdir in subdirs
            for name in (self / subdir).names()
        ]
        # Concatenation requires all files to be in the same directory.
        concat_name, *part_names = (uuid.uuid4().hex for _ in range(len(parts) + 1))
        paths = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Path, len(parts)
        )
        for i, (part, name) in enumerate(zip(parts, part_names)):
            part._move_to(self / name)
            paths[i] = (self / name)._path
        self.mark(concat_name)
        self._files.concat((self / concat_name)._path, paths)
        (self / concat_name)._move_to(self / target)
        self.discard_staged(part_names)

    def move_staged(self, targets: Mapping[str, str]) -> None:
        """Move entries within a staging directory from ``publish``. Raises ``ValueError`` for other directories."""
        self._require_staging()
        for name, target in targets.items():
            (self / name)._move_to(self / target)

    def release_staged(self, name: str, target: "Folder") -> None:
        """Move a completed entry out of a staging directory. Raises ``ValueError`` for other directories."""
        self._require_staging()
        (self / name)._move_to(target)

    def discard_staged(self, names: Iterable[str]) -> None:
        """Delete intermediate entries from a staging directory. Raises ``ValueError`` for other directories."""
        self._require_staging()
        for name in names:
            self._files.delete((self / name)._path, True)

    def _require_staging(self) -> None:
        if not self._path.getName().startswith(STAGING_PREFIX):
            raise ValueError(f"{self.path} is not a staging folder")

    def _move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def new_temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        child._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def staging_sibling(self) -> Iterator["Folder"]:
        """Yield a unique, hidden sibling directory for intermediate files. Only that directory is deleted on exit."""
        staging = Folder(
            self.spark,
            f"{self.uri.rpartition('/')[0]}/{STAGING_PREFIX}{uuid.uuid4().hex}",
        )
        staging.create()
        try:
            yield staging
        finally:
            staging._files.delete(staging._path, True)

    def publish(self, write_fn: Callable[[str], None]) -> bool:
        """Call ``write_fn`` with a hidden sibling staging path, then rename the completed output to this path.

        Readers never see partial output. An existing directory is left unchanged, so an interrupted
        job can safely be rerun. Returns whether anything was written.
        """
        if self.exists():
            return False
        staging = self._hadoop.Path(
            self._path.getParent(), f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        )
        write_fn(staging.toString())
        if not self._files.rename(staging, self._path):
            raise OSError(f"could not publish {staging.toString()} as {self.path}")
        return True
