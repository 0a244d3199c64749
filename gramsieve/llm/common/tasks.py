"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import gramsieve

SLICE_BYTES = 1024 * 1024
_ROW_OVERHEAD_BYTES = 16

Batches = Iterator[pa.RecordBatch]

_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the library to the executors, as ``--py-files`` would, so that it need not be installed there."""
    package_dir = Path(gramsieve.__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-modules.zip"
    )
    with _ship_package_lock:
        if archive_path.exists():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(archive_path.as_uri())


def get_num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count for small but compute-heavy rows that must not be coalesced by size."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def sanitize_text(name: str = "text") -> Column:
    """Prepare a text column for tasks by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over record batches that each hold about ``max_bytes`` of ``text``."""
    df = df.withColumn("text", sanitize_text())
    return map_batches(
        df, lambda batches: map(func, rebatch_by_text_size(batches, max_bytes)), schema
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF. Other columns stay in the JVM."""
    ship_package(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return text_udf(sanitize_text())


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of rows whose sizes sum to at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Batches]]:
    """Group rows by the sorted column ``key``. Groups are streamed, so they can be arbitrarily large."""

    def split_by_key() -> Batches:
        for batch in batches:
            for start, stop in pairwise(
                [0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()]
            ):
                yield batch[start:stop]

    return groupby(split_by_key(), lambda batch: batch[key][0].as_py())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like :func:`list_array`, but store each list as the raw bytes of its values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and their offsets."""
    concatenated = pc.binary_join(
        list_array(values.cast(pa.binary()), [0, len(values)]), b""
    )[0].as_py()
    return np.frombuffer(concatenated, np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)
