"""Copy the programs listed in a manifest from a bucket into a corpus store or a plain folder.

The bucket stores each program as ``bytes/NAME.bytes`` and ``asm/NAME.asm``. The source is either a
location (a filesystem path or HTTP URL) or a DataFrame of object versions with the columns
``object_key, modified_at, content``.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.manifests import parse_manifest_lines
from gramsieve.plans.sieve import prefilter_by_keys
from gramsieve.plans.sizing import Pinned, materialize_with_stats
from gramsieve.plans.staging import materialize
from gramsieve.reporting import Reporter
from gramsieve.sources.corpus_store import (
    build_inventory,
    diff_inventories,
    upsert_latest_objects,
    stored_times,
)
from gramsieve.sources.files import (
    inspect_files,
    is_safe_relative_path,
    write_files_to_folder,
    qualify_path,
    read_files,
    content_or_fail,
)
from gramsieve.sources.store import VersionedStore, Version

FILE_TYPES = ("bytes", "asm")


def build_requested_objects(manifest: DataFrame, file_types: Sequence[str]) -> Pinned:
    """Return ``name, file_type, file_name, object_key`` for each distinct name and file type."""
    if not file_types or not set(file_types) <= set(FILE_TYPES):
        raise ValueError(
            f"file_types must be a list out of {', '.join(FILE_TYPES)}, not {file_types!r}"
        )
    return materialize_with_stats(
        parse_manifest_lines(manifest)
        .select("name")
        .distinct()
        .withColumn("file_type", F.explode(F.lit(sorted(set(file_types)))))
        .withColumn("file_name", F.concat_ws(".", "name", "file_type"))
        .withColumn("object_key", F.concat_ws("/", "file_type", "file_name"))
    )


def fetch(
    manifest: DataFrame,
    source: DataFrame | str,
    file_types: Sequence[str],
    output: str,
    reporter: Reporter | None = None,
) -> DataFrame:
    """Upsert the latest version of each requested object into the store at ``output``.

    Objects that are ``absent`` or ``unreadable`` are reported before anything is written. Returns
    ``name, file_type, status, n_bytes, sha256``; the last two are read back from the store and set
    only for ``copied`` objects.
    """
    requested = build_requested_objects(manifest, file_types)
    store = VersionedStore(manifest.sparkSession, output)
    versions, unchanged_keys = _resolve_versions(source, requested, store.current())
    latest_is_readable = F.max_by(F.col("content").isNotNull(), "modified_at")
    readability = (
        prefilter_by_keys(versions, requested, "object_key")
        .groupBy("object_key")
        .agg(latest_is_readable.alias("readable"))
    )
    readability = readability.union(unchanged_keys.select("object_key", F.lit(True)))
    status = (
        F.when(F.col("readable"), "copied")
        .when(~F.col("readable"), "unreadable")
        .otherwise("absent")
    )
    fetch_plan = materialize(
        requested.frame.join(readability, "object_key", "left").withColumn(
            "status", status
        )
    )
    is_copied = F.col("status") == "copied"
    (reporter or Reporter()).report(
        "unfetched_objects",
        fetch_plan.filter(~is_copied).select("name", "file_type", "status"),
    )

    with store.commit() as transaction:
        upsert_latest_objects(transaction, versions, requested)
    metadata_cols = [
        F.when(is_copied, F.col(name)).alias(name) for name in ("n_bytes", "sha256")
    ]
    return fetch_plan.join(
        build_inventory(store.current()), "object_key", "left"
    ).select("name", "file_type", "status", *metadata_cols)


def refresh_store(
    manifest: DataFrame, source: DataFrame | str, file_types: Sequence[str], output: str
) -> DataFrame:
    """Update the store at ``output`` to the latest readable version of each requested object.

    Only new and changed objects are written. Returns the store's inventory with an ``outcome`` per object.
    """
    requested = build_requested_objects(manifest, file_types)
    store = VersionedStore(manifest.sparkSession, output)
    previous_version = store.current()
    versions, _ = _resolve_versions(source, requested, previous_version)
    with store.commit() as transaction:
        upsert_latest_objects(transaction, versions.dropna(subset="content"), requested)
    return diff_inventories(previous_version, store.current())


def fetch_files(
    manifest: DataFrame,
    source: str,
    file_types: Sequence[str],
    folder: str,
    reporter: Reporter | None = None,
) -> DataFrame:
    """Like :func:`fetch`, but copy from a location to individual ``NAME.TYPE`` files in ``folder``, created if missing.

    Existing files with the same name are replaced atomically; other files are left untouched. Each object is read
    and written by the same task, so no content is shuffled or persisted in between.
    """
    objects = _with_path(build_requested_objects(manifest, file_types).frame, source)
    unsafe_objects = objects.filter(~is_safe_relative_path("object_key")).withColumn(
        "problem", F.lit("absent")
    )
    inspected = inspect_files(objects.filter(is_safe_relative_path("object_key"))).drop(
        "modified_at"
    )
    failures = (
        inspected.dropna()
        .unionByName(unsafe_objects)
        .select("name", "file_type", F.col("problem").alias("status"))
    )
    (reporter or Reporter()).report("unfetched_objects", failures)

    readable = inspected.filter(F.col("problem").isNull()).drop("problem")
    write_files_to_folder(
        read_files(readable).select(
            F.col("file_name").alias("path"), content_or_fail().alias("content")
        ),
        folder,
    )
    copied_files = read_files(_with_path(readable, folder, "file_name")).select(
        "name",
        "file_type",
        F.lit("copied").alias("status"),
        F.octet_length(content_or_fail()).cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    return copied_files.unionByName(failures, allowMissingColumns=True)


def _with_path(
    objects: DataFrame, location: str, relative_path_col: str = "object_key"
) -> DataFrame:
    return objects.withColumn(
        "path",
        F.concat(
            F.lit(f"{qualify_path(objects.sparkSession, location)}/"), relative_path_col
        ),
    )


def _resolve_versions(
    source: DataFrame | str, wanted: Pinned, store_version: Version
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate object versions and the keys of stored objects known to be unchanged."""
    if isinstance(source, DataFrame):
        return source, source.select("object_key").limit(0)
    safe_keys = wanted.frame.filter(is_safe_relative_path("object_key")).select(
        "object_key"
    )
    paths = _with_path(
        safe_keys.join(stored_times(store_version), "object_key", "left"), source
    )
    up_to_date = inspect_files(paths.dropna(subset="stored_at")).filter(
        F.col("modified_at") <= F.col("stored_at")
    )
    # Checkpoint so that downstream steps and their retries do not download the objects again.
    downloads = materialize(
        read_files(paths.join(up_to_date, "object_key", "left_anti"))
    )
    unchanged_keys = up_to_date.select("object_key")

    # Objects with no modification time are always downloaded, and get the current time if their content changed.
    missing_mtime = downloads.filter(F.col("modified_at").isNull()).dropna(
        subset=["stored_at", "content"]
    )
    if not missing_mtime.isEmpty():
        checksums = missing_mtime.select(
            "object_key", F.sha2("content", 256).alias("sha256")
        )
        checksum_matches = materialize_with_stats(
            checksums.join(
                build_inventory(store_version), ["object_key", "sha256"], "left_semi"
            ).select("object_key")
        )
        downloads = downloads.join(checksum_matches.side(), "object_key", "left_anti")
        unchanged_keys = unchanged_keys.union(checksum_matches.frame)
    modified_at = F.coalesce("modified_at", F.lit(datetime.now(timezone.utc))).alias(
        "modified_at"
    )
    found = downloads.filter(~F.col("problem").eqNullSafe("absent"))
    return found.select("object_key", modified_at, "content"), unchanged_keys
