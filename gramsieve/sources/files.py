"""Whole-file reads and writes driven by a DataFrame of paths.

Spark's built-in file sources cannot take their paths from a DataFrame, download files, or control output file names.
This module opens each file after the joins that select it, so its text is never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.plans.staging import materialize
from gramsieve.sources import transport
from gramsieve.sources.hadoop import HadoopPath
from gramsieve.sources.store import VersionedStore

# Pickle the executor-side code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)

_MAX_NAME_BYTES = 255


def qualify_path(spark: SparkSession, location: str) -> str:
    """Normalize a path or URL to the fully qualified form that this module expects in a ``path`` column."""
    return (
        location
        if transport.is_http_url(location)
        else HadoopPath(spark, location).qualified()
    ).rstrip("/")


def decode(content_col: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD. Line endings and BOMs are preserved."""
    return F.make_valid_utf8(F.col(content_col).cast("string"))


def is_safe_relative_path(path: Column | str) -> Column:
    """Check that a relative path is a valid file path that cannot escape its base directory."""
    return F.forall(
        F.split(path, "/"),
        lambda segment: ~segment.isin("", ".", "..")
        & ~segment.contains("\0")
        & (F.octet_length(segment) <= _MAX_NAME_BYTES),
    )


def get_file_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for file I/O: the shuffle partition count, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def read_files(paths_df: DataFrame, decompress: bool = False) -> DataFrame:
    """Add ``problem``, ``modified_at`` and the raw ``content`` to rows with a fully qualified ``path``.

    No files are opened if the query uses none of these three columns.
    """
    return _fetch_paths(
        paths_df, partial(transport.Transport.read, decompress=decompress)
    )


def inspect_files(paths_df: DataFrame) -> DataFrame:
    """Add ``problem`` and ``modified_at`` to rows with a fully qualified ``path``, without reading content."""
    # The checkpoint also stops downstream filters from being pushed below the repartition that distributes the work.
    return materialize(
        _fetch_paths(paths_df, transport.Transport.inspect).drop("content")
    )


def content_or_fail() -> Column:
    """Return the ``content`` column of :func:`read_files`, failing the job if a file could not be read."""
    return F.coalesce(
        "content", F.raise_error(F.concat("path", F.lit(" is "), "problem"))
    )


def with_text(paths_df: DataFrame, decompress: bool = False) -> DataFrame:
    """Add a ``text`` column. Each ``path`` must be fully qualified and point to a readable file."""
    files_df = read_files(paths_df, decompress).withColumn("content", content_or_fail())
    return files_df.select(*paths_df.columns, decode("content").alias("text"))


def write_files_to_folder(files_df: DataFrame, folder: str) -> None:
    """Write each ``content`` to its unique relative ``path`` under ``folder``; null creates an empty directory.

    Each file is written atomically and overwrites any existing file with the same name.
    """
    root = HadoopPath(files_df.sparkSession, folder)
    root.make_folder()
    unsafe_path_error = F.raise_error(
        F.concat(F.lit("Path leaves the output folder or names no file: "), "path")
    )
    target_path = F.when(
        is_safe_relative_path("path"), F.concat(F.lit(f"{root.qualified()}/"), "path")
    ).otherwise(unsafe_path_error)
    files_df.select(target_path.alias("path"), "content").mapInArrow(
        transport.write_batches, "path string"
    ).count()


def write_files_to_new_folder(files_df: DataFrame, output_dir: str) -> str:
    """Run :func:`write_files_to_folder` on a new directory under ``output_dir``; return its path once committed."""
    spark = files_df.sparkSession
    with VersionedStore(spark, output_dir).commit() as txn:
        folder = qualify_path(spark, txn.new_folder("files"))
        write_files_to_folder(files_df, folder)
        HadoopPath(spark, f"{folder}/_SUCCESS").create(b"")
    return folder


def _fetch_paths(
    paths_df: DataFrame,
    fetch_fn: Callable[[transport.Transport, str], transport.FetchResult],
) -> DataFrame:
    @F.arrow_udf("struct<problem: string, modified_at: timestamp, content: binary>")
    def fetch_udf(path_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return transport.fetch_arrow_arrays(path_arrays, fetch_fn)

    return (
        _repartition_paths(paths_df)
        .withColumn("fetched", fetch_udf("path"))
        .select(*paths_df.columns, "fetched.*")
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    # Use a fixed partition count, because AQE would size partitions by the path strings rather than the file contents.
    return paths_df.repartition(get_file_task_count(paths_df.sparkSession))
