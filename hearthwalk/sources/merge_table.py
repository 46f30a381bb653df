"""Parquet tables that are updated incrementally through atomic commits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthwalk.operators.joins import lookup, parallelism
from hearthwalk.operators.ordering import latest_per_key
from hearthwalk.sources import files
from hearthwalk.sources.scratch import stage_and_measure

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class _Commit(NamedTuple):
    """The identifier shared by a data folder and its commit marker."""

    number: str
    kind: str
    token: str
    label: str

    @property
    def name(self) -> str:
        return ".".join(self)

    @classmethod
    def new(cls, version: int, kind: str, label: str) -> _Commit:
        return cls(
            f"{version:010d}", kind, uuid.uuid4().hex[:12], label or "unlabelled"
        )

    @classmethod
    def parse(cls, name: str) -> _Commit:
        return cls(*name.split(".", 3))


class _Partition(NamedTuple):
    """Partition ``number`` of commit ``home``, or the whole commit if ``number`` is None."""

    home: str
    number: int | None

    @property
    def folder(self) -> str:
        return self.home if self.number is None else f"{self.home}/part={self.number}"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table made of a snapshot and later deltas. Supports one writer at a time.

    Each write goes to a new folder and becomes visible once its commit marker exists, so a failed
    job leaves the previous version readable. The cost of a merge is proportional to its batch;
    the table is compacted into a new snapshot only after ``max_deltas`` deltas. Compaction
    rewrites the affected partitions and references the rest in place. Writes never modify or
    delete a folder; ``obsolete_folders`` lists those that a retention job may remove.

    Attributes:
        schema: The table schema as a DDL string.
        combine: Reduces the rows of several batches to the table's content. Applying it
            incrementally must give the same result as applying it once. Defaults to appending.
        max_deltas: Maximum number of deltas before compaction; 0 compacts on every merge.
        partition_by: The lookup column to partition on. ``combine`` must group by it.
        bucketed: Whether to partition by hash bucket of that column instead of its integer value.
            The first write fixes the bucket count at the session's ``parallelism``.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Transform = _identity
    max_deltas: int = 16
    partition_by: str | None = None
    bucketed: bool = True
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching a key in ``keys_df``.

        Only matching partitions are scanned. ``keys_df`` is read twice, so pass a staged table.
        """
        active = self._live()
        partitions = self._parts(active)
        if partitions and keys_df is not None and self.partition_by in keys_df.columns:
            partition_ids = self._partitions_of(keys_df)
            partitions = [part for part in partitions if part.number in partition_ids]
        rows = self._rows(partitions)
        if keys_df is not None:
            rows = lookup(rows, keys_df, keys_df.columns, "left_semi")
        return self.combine(rows).select(*rows.columns) if len(active) > 1 else rows

    def version(self) -> int:
        """Return the number of committed writes."""
        return next((int(commit.number) + 1 for commit in self._newest_first()), 0)

    def merge(self, batch: DataFrame, label: str = "") -> None:
        """Merge ``batch``, which must already be combined. A ``label`` is applied at most once."""
        if not label or all(
            commit.label != label for commit in self._newest_first(f".{label}")
        ):
            self._merge(batch, label, self._live())

    def merge_each(self, batches: Iterable[DataFrame]) -> None:
        """Merge each batch before fetching the next, listing the commits only once."""
        active = self._live()
        for batch in batches:
            active = self._merge(batch, "", active)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._write(rows, _Commit.new(self.version(), "snapshot", ""))

    def rewrite(self, keys_df: DataFrame, transform: Transform) -> None:
        """Write a snapshot with ``transform`` applied to the partitions matching ``keys_df``.

        ``transform`` also receives rows with other keys and must return them unchanged.
        """
        partitions, unchanged = self._split(self._live(), self._partitions_of(keys_df))
        commit = _Commit.new(self.version(), "snapshot", "")
        self._write(transform(self.combine(self._rows(partitions))), commit, unchanged)

    def drop_own_obsolete(self) -> None:
        """Delete only the ``obsolete_folders`` written by this instance."""
        for folder in self.obsolete_folders():
            if self._made & {folder, folder.rpartition("/")[0]}:
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
                file_system.delete(hadoop_path, True)

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by the current snapshot or left by earlier uncommitted writes."""
        active = self._live()
        if not active:
            return []
        snapshot_version, in_use, obsolete = active[-1].number, self._parts(active), []
        for name in files.iter_names_descending(self.spark, f"{self.path}/data"):
            if name.partition(".")[0] <= snapshot_version and name != active[-1].name:
                partitions = {
                    part
                    for part in self._parts([_Commit.parse(name)])
                    if part.home == name
                }
                all_unused = partitions.isdisjoint(in_use)
                obsolete += (
                    [name]
                    if all_unused
                    else [part.folder for part in partitions - set(in_use)]
                )
        return [f"{self.path}/data/{folder}" for folder in obsolete]

    def _merge(
        self, batch: DataFrame, label: str, active: list[_Commit]
    ) -> list[_Commit]:
        """Commit ``batch`` on top of the ``active`` commits and return the new active commits."""
        version = int(active[0].number) + 1 if active else 0
        if len(active) <= self.max_deltas:
            commit = _Commit.new(version, "delta" if active else "snapshot", label)
            self._write(batch, commit)
            return [commit, *active]

        partition_ids = {None}
        if self.partition_by:
            batch, metrics = stage_and_measure(
                batch, numbers=collect_set(self._partition())
            )
            partition_ids = set(metrics["numbers"])
        partitions, unchanged = self._split(active, partition_ids)
        commit = _Commit.new(version, "snapshot", label)
        self._write(
            self.combine(self._rows(partitions).unionByName(batch)), commit, unchanged
        )
        return [commit]

    def _split(
        self, active: list[_Commit], partition_ids: set
    ) -> tuple[list[_Partition], list[_Partition]]:
        """Return the partitions to rewrite (``partition_ids`` and any with deltas) and the rest."""
        affected_ids = partition_ids | {
            part.number for part in self._parts(active[:-1])
        }
        partitions = self._parts(active)
        unchanged = [part for part in partitions if part.number not in affected_ids]
        return [part for part in partitions if part.number in affected_ids], unchanged

    def _partitions_of(self, keys_df: DataFrame) -> set:
        if not self.partition_by:
            return {None}
        return {
            row[0] for row in keys_df.select(self._partition()).distinct().collect()
        }

    def _newest_first(self, suffix: str = "") -> Iterator[_Commit]:
        names = files.iter_names_descending(self.spark, f"{self.path}/commits", suffix)
        return map(_Commit.parse, names)

    def _live(self) -> list[_Commit]:
        """Return the active commits (the latest snapshot and later deltas), newest first."""
        active = []
        for commit in self._newest_first():
            active.append(commit)
            if commit.kind == "snapshot":
                break
        return active

    def _parts(self, commits: list[_Commit]) -> list[_Partition]:
        """List the partitions ``commits`` store (``part=N``) or reference (``part=N@FOLDER``)."""
        if not self.partition_by:
            return [_Partition(commit.name, None) for commit in commits]
        return [
            _Partition(match[2] or commit.name, int(match[1]))
            for commit in commits
            for name in files.iter_names_descending(
                self.spark, f"{self.path}/data/{commit.name}"
            )
            if (match := re.fullmatch(r"part=(-?\d+)(?:@(.+))?", name))
        ]

    def _partition(self) -> Column:
        if not self.bucketed:
            return coalesce(self.partition_by, lit(0))
        num_buckets = next(
            files.iter_names_descending(self.spark, f"{self.path}/buckets"), None
        )
        if num_buckets is None:
            num_buckets = parallelism(self.spark)
            files.touch(self.spark, f"{self.path}/buckets/{num_buckets}")
        return pmod(
            xxhash64(col(self.partition_by).cast("string")), lit(int(num_buckets))
        )

    def _rows(self, partitions: list[_Partition]) -> DataFrame:
        paths = [f"{self.path}/data/{part.folder}" for part in partitions]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self, rows: DataFrame, commit: _Commit, inherited: Sequence[_Partition] = ()
    ) -> None:
        folder = f"{self.path}/data/{commit.name}"
        schema = StructType.fromDDL(self.schema)
        rows = rows.select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )
        if self.partition_by:
            partitioned = rows.withColumn("part", self._partition()).hint(
                "rebalance", "part"
            )
            partitioned.write.partitionBy("part").parquet(folder)
        else:
            rows.write.parquet(folder)
        self._made.add(folder)
        for part in inherited:
            files.touch(self.spark, f"{folder}/part={part.number}@{part.home}")
        files.touch(self.spark, f"{self.path}/commits/{commit.name}")


class KeyedTable:
    """A ``MergeTable`` with last-write-wins upserts and deletes by key.

    The table is partitioned by the first column in ``keys``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        schema = f"{schema}, _version bigint, _deleted boolean"
        self._table = MergeTable(
            spark, path, schema, self._surviving, partition_by=keys[0]
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching a key in ``keys_df``."""
        return self._table.read(keys_df).drop("_version", "_deleted")

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or replace ``rows``, whose keys must be distinct."""
        self._merge(rows.withColumn("_deleted", lit(False)), label)

    def sync(self, keys_df: DataFrame, rows: DataFrame, label: str = "") -> None:
        """Replace all rows matching ``keys_df`` with ``rows``, writing only changes and deletes."""
        value_columns = [name for name in rows.columns if name not in self._keys]
        old = self.read(keys_df).select(
            *self._keys, struct(*value_columns).alias("old")
        )
        new = rows.select(*self._keys, struct(*value_columns).alias("new"))
        changes = new.join(old, self._keys, "full").filter("new IS DISTINCT FROM old")
        self._merge(
            changes.selectExpr(*self._keys, "new.*", "new IS NULL AS _deleted"), label
        )

    def _merge(self, changes: DataFrame, label: str) -> None:
        self._table.merge(
            changes.withColumn("_version", lit(self._table.version())), label
        )

    def _surviving(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, ["_version"]).filter("NOT _deleted")
