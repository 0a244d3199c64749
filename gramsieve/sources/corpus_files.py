"""Load a corpus from directories, files and glob patterns using the session's Hadoop file systems.

A *source* is a list of patterns or a comma-separated string of them. In a pattern, ``*`` and ``?`` match within one
path segment; a path that exists literally is never parsed as a glob or a list. Segments that start with a dot or an
underscore are hidden, unless the source names them explicitly before the first wildcard.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.functions.text import path_stem
from gramsieve.plans.sizing import create_literal_df, materialize_summary
from gramsieve.plans.staging import materialize
from gramsieve.reporting import Reporter
from gramsieve.sources.files import decode, get_file_task_count, with_text
from gramsieve.sources.hadoop import (
    COMPRESSED_SUFFIX_REGEX,
    HadoopPath,
    is_hidden,
    list_scan_files,
    escape_glob,
    uri_to_path,
)

_WILDCARD_TO_REGEX = {"*": "[^/]*", "?": "[^/]"}
_NON_HIDDEN_PREFIX_REGEX = "/(?![._])"
# Hadoop's local file system cannot open a file with a colon in its name.
_LOCAL_COLON_FILE_REGEX = r"\Afile:.*:[^/]*\z"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class _GlobPattern:
    """A parsed glob: ``base`` is the path before the first wildcard, and ``regex`` matches the selected file paths."""

    written: str
    base: str
    regex: str
    exists: bool
    is_file: bool


class FileListing:
    """The distinct files that match a source.

    Args:
        recursive: include files in subdirectories, not just a directory's immediate files.
        decompress: decompress files that have a compression extension.
        skip_unreadable: exclude unreadable files from the corpus instead of failing the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str],
        recursive: bool = True,
        decompress: bool = False,
        skip_unreadable: bool = False,
    ):
        if isinstance(source, str):
            source = (
                [source]
                if "," not in source or HadoopPath(spark, source).exists()
                else source.split(",")
            )
        self._spark = spark
        self._decompress = decompress
        self._skip_unreadable = skip_unreadable
        self._patterns = [
            _parse_glob(spark, raw_pattern, recursive) for raw_pattern in source
        ]

    @cached_property
    def paths(self) -> DataFrame:
        """The ``path`` of every matching file, including empty ones. No files are opened."""
        hidden_df = create_literal_df(
            self._spark, [{"path": path} for path in self._named_hidden], "path string"
        )
        # Materialize the listing: as a local relation, it would be decoded and matched on one thread for every plan.
        listing_df = materialize(list_scan_files(self._binary_scan))
        return (
            listing_df.select(uri_to_path("uri").alias("path"))
            .filter(self._is_given())
            .union(hidden_df)
        )

    def unmatched(self) -> list[str]:
        """Return the patterns that match no files."""
        non_file_patterns = [
            pattern for pattern in self._patterns if not pattern.is_file
        ]
        if not non_file_patterns:
            return []
        counts = self.paths.agg(
            *[
                F.count_if(F.col("path").rlike(pattern.regex))
                for pattern in non_file_patterns
            ]
        ).first()
        return [
            pattern.written
            for pattern, n_files in zip(non_file_patterns, counts)
            if not n_files
        ]

    def unreadable(self) -> DataFrame:
        """Return the ``path`` of each skipped file. This reads every file but does not shuffle any text."""
        return self.paths.join(
            self.corpus.filter(F.octet_length("text") >= 0), "path", "left_anti"
        )

    @cached_property
    def corpus(self) -> DataFrame:
        """One ``path, doc_id, text`` row per file. If ``text`` is unused, only files to decompress are opened."""
        needs_direct_read = F.col("path").rlike(_LOCAL_COLON_FILE_REGEX) | F.col(
            "path"
        ).isin(self._named_hidden)
        needs_decompression = F.col("path").rlike(COMPRESSED_SUFFIX_REGEX) & F.lit(
            self._decompress
        )
        n_direct, n_compressed = self.paths.agg(
            F.count_if(needs_direct_read), F.count_if(needs_decompression)
        ).first()

        def read_texts(scan_df: DataFrame, content_col: str) -> DataFrame:
            texts_df = scan_df.select(
                uri_to_path("_metadata.file_path").alias("path"),
                decode(content_col).alias("text"),
            )
            # Coalesce, or Spark launches a task per 32 small files, which costs more than reading them.
            return texts_df.filter(self._is_given() & ~needs_direct_read).coalesce(
                get_file_task_count(self._spark)
            )

        # Spark's readers list empty files but return no rows for them, and cannot open hidden or local colon names.
        non_empty_df = read_texts(self._binary_scan, "content")
        empty_files = materialize_summary(
            self.paths.filter(~needs_direct_read).join(
                non_empty_df.hint("merge"), "path", "left_anti"
            )
        )
        texts_df = non_empty_df.filter(~needs_decompression).union(
            empty_files.frame.withColumn("text", F.lit(""))
        )
        if n_compressed:
            texts_df = texts_df.union(
                read_texts(self._scan("text"), "value").filter(needs_decompression)
            )
        if n_direct:
            texts_df = texts_df.union(
                with_text(self.paths.filter(needs_direct_read), self._decompress)
            )
        return texts_df.select("path", path_stem("path").alias("doc_id"), "text")

    @cached_property
    def _binary_scan(self) -> DataFrame:
        return self._scan("binaryFile")

    @cached_property
    def _named_hidden(self) -> list[str]:
        return sorted(
            {
                pattern.base
                for pattern in self._patterns
                if pattern.is_file and is_hidden(pattern.base)
            }
        )

    def _scan(self, file_format: str) -> DataFrame:
        base_paths = {
            pattern.base for pattern in self._patterns if pattern.exists
        }.difference(self._named_hidden)
        with _limit_listing_parallelism(self._spark):
            return self._spark.read.load(
                [
                    escape_glob(base)
                    for base in sorted(base_paths)
                    if not _is_covered_by_listing(base, base_paths)
                ],
                format=file_format,
                wholetext=True,
                recursiveFileLookup=True,
                ignoreCorruptFiles=self._skip_unreadable,
                ignoreMissingFiles=self._skip_unreadable,
            )

    def _is_given(self) -> Column:
        path = F.col("path")
        file_paths = [pattern.base for pattern in self._patterns if pattern.is_file]
        regexes = [pattern.regex for pattern in self._patterns if not pattern.is_file]
        return (
            path.isin(file_paths) | path.rlike("|".join(regexes))
            if regexes
            else path.isin(file_paths)
        )


def read_corpus(
    spark: SparkSession,
    source: str | Sequence[str],
    decompress: bool = False,
    recursive: bool = True,
    reporter: Reporter | None = None,
) -> DataFrame:
    """Read each file of a source into a single ``path, doc_id, text`` row.

    With a ``reporter``, unmatched patterns and unreadable files are reported and skipped. Without one, an unmatched
    pattern raises ``FileNotFoundError`` unless it names an empty directory, and an unreadable file fails the job.
    """
    listing = FileListing(
        spark, source, recursive, decompress, skip_unreadable=reporter is not None
    )
    if reporter is None:
        if missing_patterns := [
            pattern
            for pattern in listing.unmatched()
            if not HadoopPath(spark, pattern).exists()
        ]:
            raise FileNotFoundError(f"No file matches {', '.join(missing_patterns)}")
        return listing.corpus
    unmatched_rows = [
        {"problem": "unmatched", "path": pattern} for pattern in listing.unmatched()
    ]
    unreadable_df = listing.unreadable().select(F.lit("unreadable"), "path")
    reporter.report(
        "source_faults",
        create_literal_df(spark, unmatched_rows, "problem string, path string").union(
            unreadable_df
        ),
    )
    return listing.corpus


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap listing parallelism to avoid one task per directory, unless the session already sets it."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_TASKS_SETTING, get_file_task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


def _is_covered_by_listing(path: str, base_paths: set[str]) -> bool:
    """Return whether ``path`` is under one of ``base_paths``, with no segment in between that a listing skips."""
    while "/" in path and not is_hidden(path) and not path.endswith("._COPYING_"):
        path = path.rpartition("/")[0]
        if path in base_paths:
            return True
    return False


def _parse_glob(spark: SparkSession, raw_pattern: str, recursive: bool) -> _GlobPattern:
    location = HadoopPath(spark, raw_pattern)
    segments = location.qualified().split("/")
    wildcard_indices = (
        []
        if location.exists()
        else [
            i
            for i, segment in enumerate(segments)
            if _WILDCARD_TO_REGEX.keys() & set(segment)
        ]
    )
    n_literal_segments = min(wildcard_indices, default=len(segments))
    base = "/".join(segments[:n_literal_segments])
    segment_regexes = [
        "".join(_WILDCARD_TO_REGEX.get(char, re.escape(char)) for char in segment)
        for segment in segments[n_literal_segments:]
    ]
    regex = rf"\A{_NON_HIDDEN_PREFIX_REGEX.join([re.escape(base), *segment_regexes])}({_NON_HIDDEN_PREFIX_REGEX}[^/]+){'*' if recursive else '?'}\z"
    base_path = HadoopPath(spark, base)
    return _GlobPattern(
        raw_pattern,
        base,
        regex,
        base_path.exists(),
        not segment_regexes and base_path.is_file(),
    )
