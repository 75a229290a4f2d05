"""A Parquet table with exactly-once writes, tracked by batch ID."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.sources.folders import Folder
from tallyfit.sources.tables import create_local_dataframe

CombineFn = Callable[[DataFrame], DataFrame]

SNAPSHOT = "snapshot"
CHANGES = "changes"
MAX_PENDING_CHANGES = 32
# Maximum number of lookup keys pushed down as an IN filter. Sorted tables use small pages for data skipping.
MAX_PUSHDOWN_KEYS = 10_000
SORTED_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return "-".join(self)


class BatchTable:
    """A single-writer table with atomic, idempotent batch commits.

    Each write creates a new directory under ``data/``, followed by an empty commit marker of the same name
    under ``commits/``. Partial writes have no marker and are ignored, and committed batches are never
    reapplied. Nothing is overwritten or deleted.

    If ``combine`` is set to a function that aggregates to one row per key, merging a batch is an upsert.
    A batch normally writes only its own rows, which are merged with the latest snapshot on read. Changes
    are compacted into a new snapshot once they reach half its size or ``MAX_PENDING_CHANGES`` commits.

    If ``ordered_by`` names a BIGINT column, rows are stored sorted by it, so lookups on that column skip
    files and pages that cannot match.

    Every write records its commit number under ``started/``. This allows the marker listing to be cached
    and refreshed only after another instance has written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn | None = None,
        ordered_by: str = "",
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._combine = combine
        self._ordered_by = ordered_by
        self._data = Folder(spark, f"{path}/data")
        self._markers = Folder(spark, f"{path}/commits")
        self._started = Folder(spark, f"{path}/started")
        self._known: list[_Commit] | None = None

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return any(commit.batch == batch_id for commit in self._commits())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys`` is given, read and combine only the matching rows."""
        active_commits = self._current()
        df = self._scan(active_commits)
        if keys is not None:
            df = df.filter(self._may_hold(keys))
            df = df.join(
                keys,
                [df[name].eqNullSafe(keys[name]) for name in keys.columns],
                "left_semi",
            )
        return self._combine(df) if self._combine and len(active_commits) > 1 else df

    def merge(self, df: DataFrame, batch_id: str) -> None:
        """Upsert a batch, or append it if ``combine`` is not set. Already committed batches are skipped."""
        if self.has(batch_id):
            return
        active_commits = self._current()
        if self._combine and self._snapshot_is_due(active_commits):
            self._commit(
                self._combine(self._scan(active_commits).unionByName(self._typed(df))),
                SNAPSHOT,
                batch_id,
            )
        else:
            self._commit(df, CHANGES, batch_id)

    def replace(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table contents with ``df``. Without a batch ID, every call commits a new snapshot."""
        if batch_id is None or not self.has(batch_id):
            self._commit(df, SNAPSHOT, batch_id or "", partition_by)

    def current_folders(self) -> list[str]:
        """Return the data directories of the current table version."""
        return [f"{self._data.path}/{commit.name}" for commit in self._current()]

    def superseded_folders(self) -> list[str]:
        """Return directories older than the latest snapshot, for a retention job to expire once no reader uses them."""
        active_commits = self._current()
        superseded = [
            name
            for name in self._data.names()
            if active_commits and name < active_commits[0].number
        ]
        return [f"{self._data.path}/{name}" for name in superseded]

    def _commits(self) -> list[_Commit]:
        if self._known is None or (self._started / f"{len(self._known):010d}").exists():
            self._known = [
                _Commit(*name.split("-", 3)) for name in self._markers.names()
            ]
        return self._known

    def _may_hold(self, keys: DataFrame) -> Column:
        """Build a pushdown predicate that matches at least all rows with the given keys."""
        if self._ordered_by not in keys.columns:
            return F.lit(True)
        sort_key = F.col(self._ordered_by)
        values = [
            value
            for (value,) in keys.select(sort_key).dropna().take(MAX_PUSHDOWN_KEYS + 1)
        ]
        if 0 < len(values) <= MAX_PUSHDOWN_KEYS:
            return sort_key.isNull() | F.expr(
                f"{self._ordered_by} IN ({', '.join(f'{value}L' for value in values)})"
            )
        return sort_key.isNull() | sort_key.between(
            *keys.agg(F.min(sort_key), F.max(sort_key)).first()
        )

    def _current(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [f"{self._data.path}/{commit.name}" for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _snapshot_is_due(self, active_commits: list[_Commit]) -> bool:
        if not active_commits or len(active_commits) > MAX_PENDING_CHANGES:
            return True
        snapshot_size, *change_sizes = (
            (self._data / commit.name).size() for commit in active_commits
        )
        return 2 * sum(change_sizes) >= snapshot_size

    def _commit(
        self, df: DataFrame, kind: str, batch_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        if not re.fullmatch(r"[\w.-]*", batch_id):
            raise ValueError(
                f"batch name {batch_id!r} may hold only letters, digits, '_', '.' and '-'"
            )
        commit = _Commit(
            f"{len(self._commits()):010d}", kind, uuid.uuid4().hex[:12], batch_id
        )
        df, options = self._typed(df), {}
        if self._ordered_by:
            sort_fn = df.orderBy if kind == SNAPSHOT else df.sortWithinPartitions
            df = sort_fn(self._ordered_by)
            options = SORTED_PARQUET_OPTIONS
        df.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self._data.path}/{commit.name}"
        )
        (self._started / commit.number).create()
        self._markers.mark(commit.name)
        self._known = [*self._known[: int(commit.number)], commit]
