"""The user's copy of fetched objects, stored as Parquet rows so that millions of files scan as one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.functions.text import path_stem
from gramsieve.plans.copies import deduplicate, adaptive_semi_join
from gramsieve.plans.sizing import Pinned, materialize_with_stats
from gramsieve.sources.files import decode, write_files_to_new_folder
from gramsieve.sources.store import (
    Transaction,
    VersionedStore,
    Table,
    Version,
    latest_by,
)

OBJECTS = Table(
    "objects",
    "object_key string, file_name string, modified_at timestamp, content binary",
    latest_by("object_key", "modified_at"),
)
STORED_TIMES = Table(
    "stored_times",
    "object_key string, stored_at timestamp",
    latest_by("object_key", "stored_at"),
    key="object_key",
)

_OBJECT_VERSION_COLUMNS = ["object_key", "modified_at"]


def upsert_latest_objects(
    txn: Transaction, versions_df: DataFrame, wanted: Pinned
) -> None:
    """Upsert the latest version of each key in ``wanted``, if it is readable and newer than the stored version.

    ``versions_df`` has ``object_key, modified_at, content``. Versions are selected by comparing keys and timestamps
    with the store's timestamp index, so the selected content goes directly from the scan to the store.
    """
    latest_df = versions_df.groupBy("object_key").agg(
        F.max("modified_at").alias("modified_at")
    )
    to_upsert = materialize_with_stats(
        latest_df.join(wanted.side(), "object_key", "left_semi")
    )
    if txn.folders(STORED_TIMES.name):
        joined_df = to_upsert.frame.join(
            txn.look_up(STORED_TIMES, to_upsert), "object_key", "left"
        )
        to_upsert = materialize_with_stats(
            joined_df.filter(
                F.col("stored_at").isNull()
                | (F.col("modified_at") > F.col("stored_at"))
            )
        )
    objects_df = adaptive_semi_join(
        deduplicate(versions_df, _OBJECT_VERSION_COLUMNS),
        to_upsert,
        _OBJECT_VERSION_COLUMNS,
    ).dropna(subset="content")
    file_name = F.regexp_replace("object_key", r"\A[^/]*/", "").alias("file_name")
    appended = txn.append(
        OBJECTS, objects_df.select("object_key", file_name, "modified_at", "content")
    )
    txn.append(
        STORED_TIMES,
        appended.frame.select("object_key", F.col("modified_at").alias("stored_at")),
    )


def stored_times(version: Version) -> DataFrame:
    """Return ``object_key, stored_at``, the modification time of each stored object, without reading content."""
    return version.read(STORED_TIMES)


def read_current_objects(version: Version) -> DataFrame:
    """Return the latest stored version of each object."""
    objects_df = version.changes(OBJECTS)
    if len(version.folders(OBJECTS.name)) < 2:
        return objects_df
    return adaptive_semi_join(
        objects_df,
        materialize_with_stats(stored_times(version).toDF(*_OBJECT_VERSION_COLUMNS)),
        _OBJECT_VERSION_COLUMNS,
    )


def build_inventory(version: Version) -> DataFrame:
    """Return ``object_key, modified_at, n_bytes, sha256`` for each stored object."""
    metadata_df = version.changes(OBJECTS).select(
        "object_key",
        "modified_at",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    return OBJECTS.merge(metadata_df)


def diff_inventories(before: Version, after: Version) -> DataFrame:
    """Return the inventory of ``after`` with each object's ``outcome``: ``added``, ``replaced`` or ``kept``."""
    outcome = (
        F.when(F.col("stored_at").isNull(), "added")
        .when(F.col("modified_at") > F.col("stored_at"), "replaced")
        .otherwise("kept")
    )
    joined_df = build_inventory(after).join(stored_times(before), "object_key", "left")
    return joined_df.withColumn("outcome", outcome).drop("stored_at")


def read_stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the store as a corpus whose ``path`` is the object key, such as ``bytes/NAME.bytes``."""
    objects_df = read_current_objects(VersionedStore(spark, path).current())
    return objects_df.select(
        F.col("object_key").alias("path"),
        path_stem("object_key").alias("doc_id"),
        decode("content").alias("text"),
    )


def export_files(spark: SparkSession, path: str, output_dir: str) -> str:
    """Export each stored object as a ``NAME.TYPE`` file in a new directory under ``output_dir``; return its path."""
    objects_df = read_current_objects(VersionedStore(spark, path).current())
    return write_files_to_new_folder(
        objects_df.select(F.col("file_name").alias("path"), "content"), output_dir
    )


def compact(spark: SparkSession, path: str) -> None:
    """Rewrite the store without superseded versions. This copies all content, so run it infrequently."""
    with VersionedStore(spark, path).commit() as txn:
        txn.compact(OBJECTS)
        txn.compact(STORED_TIMES)
