"""Storage backends for the files listed in a manifest."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.operators.corpus import fetch_text_by_path
from gramsieve.plans.sizing import Pinned
from gramsieve.sources.corpus_files import FileListing
from gramsieve.sources.files import inspect_files, with_text
from gramsieve.sources.transport import is_http_url


class FileSource(ABC):
    """Interface for loading the text of the files in a DataFrame of paths."""

    @abstractmethod
    def check(self, paths_df: DataFrame) -> DataFrame:
        """Add a ``problem`` column for each ``path``: ``absent``, ``unreadable`` or null. No text is shuffled."""

    @abstractmethod
    def read(self, paths: Pinned) -> DataFrame:
        """Add a ``text`` column. Each ``path`` must be unique and must have passed :meth:`check`."""


@dataclass(frozen=True)
class TableFileSource(FileSource):
    """Reads files stored as ``path, text`` rows of a table. A null ``text`` represents an empty file."""

    files: DataFrame

    def check(self, paths_df: DataFrame) -> DataFrame:
        return _with_read_status(
            paths_df,
            self.files.select("path", F.lit(True).alias("readable")).distinct(),
        )

    def read(self, paths: Pinned) -> DataFrame:
        return fetch_text_by_path(self.files, paths)


class DirectFileSource(FileSource):
    """Opens files directly in executor tasks. Only requested files are accessed; compressed files are decompressed."""

    def check(self, paths_df: DataFrame) -> DataFrame:
        return inspect_files(paths_df).drop("modified_at")

    def read(self, paths: Pinned) -> DataFrame:
        return with_text(paths.frame, decompress=True)


@dataclass(frozen=True)
class SparkFileSource(FileSource):
    """Uses Spark's file readers with the session's mounts and credentials. Hidden files are reported as absent."""

    found: FileListing

    def check(self, paths_df: DataFrame) -> DataFrame:
        unreadable_df = self.found.unreadable().withColumn("readable", F.lit(False))
        return _with_read_status(
            paths_df,
            self.found.paths.join(unreadable_df, "path", "left").fillna(
                {"readable": True}
            ),
        )

    def read(self, paths: Pinned) -> DataFrame:
        return self.found.corpus.drop("doc_id").join(paths.side(), "path")


def create_file_source(spark: SparkSession, folders: Sequence[str]) -> FileSource:
    """Create a source for fully qualified ``folders``. Only ``file:`` and HTTP locations need no session config."""
    if all(folder.startswith("file:") or is_http_url(folder) for folder in folders):
        return DirectFileSource()
    return SparkFileSource(
        FileListing(spark, folders, decompress=True, skip_unreadable=True)
    )


def _with_read_status(paths_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    problem = F.when(F.col("readable").isNull(), "absent").when(
        ~F.col("readable"), "unreadable"
    )
    return (
        paths_df.join(existing_df, "path", "left")
        .withColumn("problem", problem)
        .drop("readable")
    )
