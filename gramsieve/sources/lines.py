"""Read and write text files as numbered lines, since line position is significant in manifests and label files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.functions.text import trim
from gramsieve.plans.numbering import add_presorted_row_numbers
from gramsieve.plans.sizing import materialize_summary
from gramsieve.plans.staging import scratch_path
from gramsieve.sources.hadoop import (
    COMPRESSED_SUFFIX_REGEX,
    HadoopPath,
    is_hidden,
    escape_glob,
    percent_decode,
    uri_to_path,
)
from gramsieve.sources.published import publish_files, get_published_files

LineMapper = Callable[[Column], Column]

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str, mapper: LineMapper = trim) -> DataFrame:
    """Read ``line_no, line`` from a text file of any name, or from a directory's files concatenated in name order.

    Line numbers start at 1, and LF is the only line separator. Blank lines are preserved, as is a byte order mark
    (BOM) at the start of an uncompressed file. ``mapper`` transforms the raw line into ``line``. Large files are
    read in parallel splits, which does not affect the numbering.
    """
    return _read_numbered_lines(spark, [path], F.lit(path), mapper).drop("source")


def read_line_files(
    spark: SparkSession, paths: Sequence[str], mapper: LineMapper = trim
) -> DataFrame:
    """Like :func:`read_lines` for multiple files, each numbered separately and identified by ``source``."""
    return _read_numbered_lines(spark, paths, F.col("file"), mapper)


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``list_name, line_no, line`` rows as text, overwriting any previous output.

    Each list goes to the partition ``<output_dir>/list_name=<name>``, whose part files hold its lines in name order.
    """
    sorted_df = lines_df.repartitionByRange(
        "list_name", "line_no"
    ).sortWithinPartitions("list_name", "line_no")
    writer = sorted_df.select("list_name", "line").write.partitionBy("list_name")
    publish_files(
        lines_df.sparkSession,
        output_dir,
        lambda folder: writer.text(folder, lineSep="\n"),
    )


def read_written_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``list_name, line_no, line`` from the output of the most recent :func:`write_lines` call."""
    paths, _ = get_published_files(spark, output_dir)
    partition_value = F.regexp_extract("file", r"/list_name=([^/]*)/[^/]*\z", 1)
    list_name = percent_decode(
        F.replace(partition_value, F.lit("__HIVE_DEFAULT_PARTITION__"))
    )
    return _read_numbered_lines(
        spark, [output_dir] if paths else [], list_name, F.lit
    ).withColumnRenamed("source", "list_name")


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], source_col: Column, mapper: LineMapper
) -> DataFrame:
    file_col = uri_to_path("_metadata.file_path")
    scan_paths = []
    for path in paths:
        original_path = HadoopPath(spark, path)
        # Spark's readers skip hidden files even when given their exact path, so read a non-hidden copy instead.
        if is_hidden(path) and original_path.is_file():
            path = f"{scratch_path(spark, 'list')}/copy{path.rpartition('/')[2]}"
            original_path.copy_to(HadoopPath(spark, path))
            file_col = F.replace(
                file_col,
                F.lit(HadoopPath(spark, path).qualified()),
                F.lit(original_path.qualified()),
            )
        scan_paths.append(escape_glob(path))
    raw_df = spark.read.text(scan_paths, lineSep="\n", recursiveFileLookup=True).select(
        file_col.alias("file"),
        "_metadata.file_block_start",
        "_metadata.file_size",
        "value",
    )
    splits_df = raw_df.withColumns(
        {"source": source_col, "run": F.struct("file", "file_block_start")}
    )
    lines_df = _restore_byte_order_marks(
        add_presorted_row_numbers(splits_df, ["source"])
    )
    return lines_df.select(
        "source",
        F.col("position").alias("line_no"),
        mapper(F.col("value")).alias("line"),
    )


def _restore_byte_order_marks(lines_df: DataFrame) -> DataFrame:
    """Restore BOMs that Spark strips, detected as lines 3 bytes short of the file size (2 with no trailing LF)."""
    missing_bytes = F.max("file_size") - F.sum(F.octet_length("value") + 1)
    file_stats_df = lines_df.groupBy("file").agg(
        missing_bytes.alias("unread"), F.min("position").alias("position")
    )
    bom_files = materialize_summary(
        file_stats_df.filter(
            F.col("unread").isin(2, 3) & ~F.col("file").rlike(COMPRESSED_SUFFIX_REGEX)
        )
    )
    if not bom_files.n_rows:
        return lines_df
    bom = F.when(F.col("unread").isNotNull(), _BYTE_ORDER_MARK)
    return lines_df.join(bom_files.side(), ["file", "position"], "left").withColumn(
        "value", F.concat_ws("", bom, "value")
    )
