"""Join manifests and their label files by line number into ``name, label`` files, like Unix ``paste``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.operators.manifests import compare_line_counts, zip_lines
from gramsieve.reporting import Reporter
from gramsieve.sources.lines import read_lines, read_written_lines, write_lines


def paste(
    names: DataFrame, labels: DataFrame, output: str, reporter: Reporter | None = None
) -> DataFrame:
    """Write the zipped lines of each list to ``output`` and read them back as ``list_name, line_no, line``.

    Lists whose name and label counts differ are rejected, and reported with both counts before anything
    is written.
    """
    mismatched_lists = (
        compare_line_counts(names, labels)
        .filter(~F.col("same_length"))
        .drop("same_length")
    )
    (reporter or Reporter()).report("unequal_lists", mismatched_lists)
    write_lines(zip_lines(names, labels), output)
    return read_written_lines(names.sparkSession, output)


def paste_files(
    spark: SparkSession, names_path: str, labels_path: str, output: str
) -> str:
    """Zip two text files and return the output partition's path. Raises ``InputError`` if their line counts differ."""
    names = read_lines(spark, names_path).withColumn("list_name", F.lit("pasted"))
    labels = read_lines(spark, labels_path).withColumn("list_name", F.lit("pasted"))
    paste(names, labels, output, Reporter(strict=True))
    return f"{output}/list_name=pasted"
