"""Writing new files and reading byte ranges from inside tasks, on any file system that PyArrow can reach."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import (
    SLICE_BYTES,
    slice_by_size,
    get_num_partitions,
    group_sorted_batches,
)
from gramsieve.sources.transport import Transport

_REGION_BYTES = 4 * 1024 * 1024
_MAX_SKIPPED_BYTES = 4096


def open_file(location: str) -> pa.NativeFile:
    """A qualified location for reading at any offset."""
    system, path = Transport().resolve(location)
    return system.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    """A new file at a qualified location. Give it a name of its own for each attempt of a task."""
    system, path = Transport().resolve(location)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(path, compression=None, buffer_size=SLICE_BYTES)


def repartition_ranges(rows: DataFrame) -> DataFrame:
    """Spread rows with ``path, offset, n_bytes`` over tasks, so that neighbours in a file stay together."""
    region = F.floor(F.col("offset") / _REGION_BYTES)
    return rows.repartition(
        get_num_partitions(rows), "path", region
    ).sortWithinPartitions("path", "offset")


def read_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of such rows with the bytes that each row names. Ranges that lie close are read in one request."""
    for path, run in group_sorted_batches(batches, "path"):
        with open_file(path) as file:
            for batch in run:
                starts, sizes = batch["offset"].to_numpy(), batch["n_bytes"].to_numpy()
                for part in slice_by_size(sizes, SLICE_BYTES):
                    yield batch[part], list(
                        _read_sorted_ranges(
                            file, starts[part], starts[part] + sizes[part], path
                        )
                    )


def _read_sorted_ranges(
    file: pa.NativeFile, starts: np.ndarray, stops: np.ndarray, path: str
) -> Iterator[bytes]:
    far = np.flatnonzero(starts[1:] - stops[:-1] > _MAX_SKIPPED_BYTES) + 1
    for first, end in pairwise([0, *far, len(starts)]):
        base, size = starts[first], stops[first:end].max() - starts[first]
        stretch = file.read_at(size, base)
        if len(stretch) < size:
            raise ValueError(
                f"{path} ends before byte {base + size}, which its index names"
            )
        yield from (
            stretch[start:stop]
            for start, stop in zip(starts[first:end] - base, stops[first:end] - base)
        )
