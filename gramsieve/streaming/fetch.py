"""Incrementally update a corpus store from a stream of object versions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from gramsieve.jobs.fetch import FILE_TYPES, build_requested_objects
from gramsieve.sources.corpus_store import STORED_TIMES, upsert_latest_objects
from gramsieve.streaming.runner import StreamJob


def fetch_stream(
    versions: DataFrame,
    manifest: DataFrame,
    output: str,
    file_types: Sequence[str] = FILE_TYPES,
) -> StreamJob:
    """Upsert the readable versions of the requested objects. An older version never replaces a newer one."""
    requested = build_requested_objects(manifest, file_types)
    return StreamJob(
        versions.dropna(subset="content"),
        output,
        partial(upsert_latest_objects, wanted=requested),
        [STORED_TIMES],
    )
