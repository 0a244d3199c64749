"""Publish output to a fixed path, so that readers that skip hidden files see only the latest run's files.

Each run writes to a hidden staging directory under the path and is committed as a store version. The previous
run's files are then moved back to their own staging directory, and the new files are moved into place. Nothing is
deleted, and files not written by a run are never modified. If the moves are interrupted, the next run or
:func:`get_published_files` completes them.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from gramsieve.sources.hadoop import HadoopPath, is_hidden
from gramsieve.sources.store import VersionedStore, Version

_RUNS_DIR = "_runs"
_IN_PLACE = "_IN_PLACE"


def publish_files(
    spark: SparkSession, output: str, write_fn: Callable[[str], None], **properties: str
) -> None:
    """Call ``write_fn`` with a new staging directory and publish its files at ``output``, replacing the last run's."""
    store = VersionedStore(spark, output)
    previous_entries = _publish_latest_version(store).properties.get("entries", [])
    with store.commit() as txn:
        txn.clear()
        staging_dir = txn.new_folder(_RUNS_DIR)
        write_fn(staging_dir)
        entries = [
            name
            for name in HadoopPath(spark, staging_dir).names()
            if not is_hidden(name)
        ]
        if (
            conflicts := set(entries)
            .difference(previous_entries)
            .intersection(HadoopPath(spark, output).names())
        ):
            raise FileExistsError(
                f"{output}/{min(conflicts)} is in the way, and no earlier run wrote it"
            )
        txn.properties.update(properties, entries=entries)
    _publish_latest_version(store)


def get_published_files(spark: SparkSession, output: str) -> tuple[list[str], dict]:
    """Return the paths that the latest run published at ``output`` and the properties it recorded."""
    version = _publish_latest_version(VersionedStore(spark, output))
    if not version.folders(_RUNS_DIR):
        raise FileNotFoundError(f"Nothing has been published at {output}")
    return [
        f"{output}/{name}" for name in version.properties["entries"]
    ], version.properties


def _publish_latest_version(store: VersionedStore) -> Version:
    latest = store.current()
    if not latest.folders(_RUNS_DIR):
        return latest
    output_dir = HadoopPath(store.spark, store.root)
    staging_dir = HadoopPath(store.spark, latest.folders(_RUNS_DIR)[0])
    marker = HadoopPath(store.spark, f"{latest.folders(_RUNS_DIR)[0]}/{_IN_PLACE}")
    if marker.exists():
        return latest

    pending = set(latest.properties["entries"]).intersection(staging_dir.names())
    previous = store.at(latest.number - 1)
    # If both runs use a file name, the output file belongs to the new run once it has left the new staging directory.
    already_moved = set(latest.properties["entries"]) - pending
    for name in (
        set(previous.properties.get("entries", [])).intersection(output_dir.names())
        - already_moved
    ):
        output_dir.move(name, HadoopPath(store.spark, previous.folders(_RUNS_DIR)[0]))
    for name in pending:
        staging_dir.move(name, output_dir)
    marker.create(b"")
    return latest
