"""Versioned table store with atomic commits.

Spark writes every change to a new folder, ``<root>/<table>/<version>-<id>``. A small JSON commit file,
``<root>/_versions/<version>.json``, then lists the folders that make up each table. Readers use the
latest commit, so an interrupted run leaves no partial output visible and a rerun creates no duplicates.
Files are never deleted or overwritten. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NotRequired, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.plans.sieve import split_by_bloom_filter
from gramsieve.plans.sizing import (
    Pinned,
    create_literal_df,
    materialize_with_stats,
    filter_by_keys,
)
from gramsieve.sources.hadoop import HadoopPath

MergeFunction = Callable[[DataFrame], DataFrame]

BUCKET_SETTING = "spark.gramsieve.storeBucketBytes"
DEFAULT_BUCKET_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    Attributes:
        name: the table's folder name.
        schema: DDL schema used while the table is empty.
        merge: merges the rows of multiple appends.
        key: the lookup column. Files are sorted by it, and compaction hash-partitions them into fixed-size
            buckets, so that a lookup scans only the recent appends and the buckets containing its keys.
    """

    name: str
    schema: str
    merge: MergeFunction = lambda df: df
    key: str | None = None


def latest_by(key: str, order_col: str) -> MergeFunction:
    """Return a merge function for upserts that keeps the row with the highest ``order_col`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(name, order_col).alias(name) for name in df.columns if name != key
        ]
        return df.groupBy(key).agg(*agg_exprs)

    return merge


def summed_by(*keys: str, drop_zero: str | None = None) -> MergeFunction:
    """Return a merge function for counters that sums non-key columns and drops rows where ``drop_zero`` is 0."""

    def merge(df: DataFrame) -> DataFrame:
        sums = df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )
        return sums.filter(F.col(drop_zero) != 0) if drop_zero else sums

    return merge


def _bucket_id(table: Table, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(table.key).cast("string")), F.lit(n_buckets))


class _PartMetadata(TypedDict):
    folder: str
    n_bytes: int
    n_buckets: NotRequired[int]


@dataclass
class _CommitMetadata:
    number: int = 0
    parts: dict[str, list[_PartMetadata]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


class Version:
    """A snapshot of a store's tables. Version 0 is the empty store."""

    def __init__(self, spark: SparkSession, root: str, metadata: _CommitMetadata):
        self._spark = spark
        self._root = root
        self._record = metadata
        self.number = metadata.number
        self.properties = metadata.properties

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain the named table or output."""
        return self._paths(self._record.parts.get(name, []))

    def changes(self, table: Table) -> DataFrame:
        """Return the table's unmerged rows, so that callers can filter before merging."""
        folders = self.folders(table.name)
        if not folders:
            return create_literal_df(self._spark, [], table.schema)
        return self._scan(table, folders)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current, merged rows."""
        return self._merged(table, self.changes(table))

    def look_up(self, table: Table, wanted: Pinned) -> DataFrame:
        """Return the current rows whose key is in ``wanted``, filtering before the merge."""
        return self._merged(table, self.changes_of(table, wanted))

    def changes_of(self, table: Table, wanted: Pinned) -> DataFrame:
        """Like :meth:`look_up` but without merging, for callers that aggregate the rows anyway."""
        df = self._scan_for(table, wanted)
        return filter_by_keys(
            df if wanted.is_small else split_by_bloom_filter(df, wanted, table.key)[0],
            wanted,
            table.key,
        )

    def stored_keys(self, table: Table, wanted: Pinned) -> DataFrame:
        """Return the distinct keys in ``wanted`` that exist in the table."""
        return filter_by_keys(
            self._scan_for(table, wanted).select(table.key).distinct(),
            wanted,
            table.key,
        )

    def _scan_for(self, table: Table, wanted: Pinned) -> DataFrame:
        folders = self._folders_with(table, wanted)
        return self._scan(table, folders) if folders else self.changes(table).limit(0)

    def _folders_with(self, table: Table, wanted: Pinned) -> list[str]:
        parts = self._record.parts.get(table.name, [])
        max_buckets = max((part.get("n_buckets", 1) for part in parts), default=1)
        if max_buckets == 1:
            return self._paths(parts)
        # Bucket counts are powers of two, so a key's bucket ID at the largest count determines it at all smaller ones.
        bucket_ids = [
            row[0]
            for row in wanted.frame.select(_bucket_id(table, max_buckets))
            .distinct()
            .collect()
        ]
        folders = {
            (
                f"{path}/bucket={bucket % part['n_buckets']}"
                if part.get("n_buckets", 1) > 1
                else path
            )
            for part, path in zip(parts, self._paths(parts))
            for bucket in bucket_ids
        }
        return [
            folder
            for folder in sorted(folders)
            if HadoopPath(self._spark, folder).exists()
        ]

    def _merged(self, table: Table, df: DataFrame) -> DataFrame:
        return table.merge(df) if len(self.folders(table.name)) > 1 else df

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._record.schemas[table.name]).parquet(
            *folders, recursiveFileLookup=True
        )

    def _paths(self, parts: Sequence[_PartMetadata]) -> list[str]:
        return [f"{self._root}/{part['folder']}" for part in parts]


class Transaction(Version):
    """The next, uncommitted version of a store. Reads see the transaction's own writes."""

    def append(
        self, table: Table, df: DataFrame, n_buckets: int = 1, in_order: bool = False
    ) -> Pinned:
        """Append ``df``, whose rows must already be merged among themselves, and return the written data.

        Set ``in_order`` if each partition of ``df`` is already sorted by the table's key.
        """
        folder = self._unused_folder(table.name)
        schema = df.schema
        path = f"{self._root}/{folder}"
        partition_cols = ["bucket"] if n_buckets > 1 else []

        def write_and_reload(observed_df: DataFrame) -> DataFrame:
            observed_df.write.parquet(path, partitionBy=partition_cols)
            return self._spark.read.schema(schema).parquet(
                path, recursiveFileLookup=True
            )

        if partition_cols:
            df = df.withColumn("bucket", _bucket_id(table, n_buckets)).hint(
                "rebalance", "bucket"
            )
        if table.key and (partition_cols or not in_order):
            df = df.sortWithinPartitions(*partition_cols, table.key)
        written = materialize_with_stats(df, keep=write_and_reload)
        if written.n_rows:
            part = _PartMetadata(
                folder=folder, n_bytes=written.n_bytes, n_buckets=n_buckets
            )
            self._record.parts.setdefault(table.name, []).append(part)
            self._record.schemas[table.name] = written.frame.schema.toDDL()
        return written

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        df.write.parquet(self.new_folder(table.name))
        self._record.schemas[table.name] = df.schema.toDDL()

    def new_folder(self, name: str) -> str:
        """Return a new path whose contents, in any format, replace the named output."""
        self._record.parts[name] = [{"folder": self._unused_folder(name), "n_bytes": 0}]
        return self.folders(name)[0]

    def drop(self, name: str) -> None:
        """Remove the named table or output from this version."""
        self._record.parts.pop(name, None)

    def clear(self) -> None:
        """Remove all tables, outputs and properties from this version."""
        self._record.parts.clear()
        self.properties.clear()

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Merge a table's newest folders if it has more than ``max_folders``.

        A folder larger than all later ones combined is left as is, which limits write amplification.
        """
        parts = self._record.parts.get(table.name, [])
        if len(parts) <= max_folders:
            return
        sizes = [part["n_bytes"] for part in parts]
        n_retained = next(
            (i for i in range(max_folders - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            max_folders - 1,
        )
        self._record.parts[table.name] = parts[:n_retained]
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        n_buckets = (
            2 ** (sum(sizes[n_retained:]) // bucket_bytes).bit_length()
            if table.key
            else 1
        )
        self.append(
            table,
            table.merge(self._scan(table, self._paths(parts[n_retained:]))),
            n_buckets,
        )

    def _unused_folder(self, name: str) -> str:
        return f"{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class VersionedStore:
    """A versioned store under ``root``, created on first commit."""

    spark: SparkSession
    root: str

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.at(self._newest_number())

    def at(self, number: int) -> Version:
        """Return the version with the given number."""
        return Version(self.spark, self.root, self._read_record(number))

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Atomically commit all writes in the block as one new version, unless nothing changed."""
        metadata = self._read_record(self._newest_number())
        metadata.number += 1
        initial_state = asdict(metadata)
        yield Transaction(self.spark, self.root, metadata)
        if asdict(metadata) != initial_state:
            self._record_path(metadata.number).create(
                json.dumps(asdict(metadata), indent=1).encode()
            )

    def _newest_number(self) -> int:
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        latest, step = 0, 1
        while step:
            if self._record_path(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _read_record(self, number: int) -> _CommitMetadata:
        return (
            _CommitMetadata(**json.loads(self._record_path(number).read()))
            if number
            else _CommitMetadata()
        )

    def _record_path(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{number:08d}.json")
