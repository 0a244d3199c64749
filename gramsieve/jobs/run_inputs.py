"""Read and validate a run's training and test manifests, and resolve them to files and labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.operators.labels import drop_null_labels
from gramsieve.operators.manifests import align_labels, audit, find_blank_lines, resolve
from gramsieve.plans.sizing import Pinned, materialize_with_stats
from gramsieve.reporting import Reporter
from gramsieve.sources.file_sources import FileSource
from gramsieve.sources.lines import read_lines


@dataclass(frozen=True)
class Manifest:
    """A manifest and its label file as ``line_no, line`` DataFrames, with the base folder of the listed names."""

    folder: str
    names: DataFrame
    labels: DataFrame | None = None


@dataclass(frozen=True)
class RunInputs:
    """Each manifest's label map and readable files (``path, doc_id``). Training files also have a ``label``."""

    training_files: Pinned
    training_labels: DataFrame
    test_files: Pinned
    expected_labels: DataFrame | None


def read_manifest(
    spark: SparkSession, folder: str, names_path: str, labels_path: str | None = None
) -> Manifest:
    """Read a manifest and its optional labels from text files."""
    return Manifest(
        folder,
        read_lines(spark, names_path),
        read_lines(spark, labels_path) if labels_path else None,
    )


def resolve_inputs(
    source: FileSource,
    training: Manifest,
    test: Manifest,
    extension: str,
    reporter: Reporter,
) -> RunInputs:
    """Resolve the label of each listed file and report invalid lines before training starts."""
    names, label_lines, folder = _combine_manifests(training, test)
    entries = resolve(names, folder, extension)
    doc_labels = materialize_with_stats(
        align_labels(entries, label_lines).drop("line_no")
    )
    latest_entries = entries.groupBy("list_name", "path", "doc_id").agg(
        F.max("line_no").alias("line_no")
    )
    checked_files = materialize_with_stats(
        source.check(latest_entries.join(doc_labels.side(), ["list_name", "doc_id"]))
    )

    is_training = F.col("list_name") == "train"
    invalid_lines = (
        _tag_problem(
            "blank",
            find_blank_lines(names).withColumn("path", F.lit(None).cast("string")),
        )
        .union(
            _tag_problem(F.col("problem"), checked_files.frame.dropna(subset="problem"))
        )
        .union(
            _tag_problem(
                "unlabelled",
                checked_files.frame.filter(is_training & F.col("label").isNull()),
            )
        )
    )
    reporter.report("manifest_faults", invalid_lines)

    labels = drop_null_labels(doc_labels.frame)
    readable_files = checked_files.frame.filter(F.col("problem").isNull())
    return RunInputs(
        training_files=checked_files.part(
            drop_null_labels(readable_files)
            .filter(is_training)
            .select("path", "doc_id", "label")
        ),
        training_labels=labels.filter(is_training).drop("list_name"),
        test_files=checked_files.part(
            readable_files.filter(~is_training).select("path", "doc_id")
        ),
        expected_labels=(
            None
            if test.labels is None
            else labels.filter(~is_training).drop("list_name")
        ),
    )


def audit_inputs(
    source: FileSource, training: Manifest, test: Manifest, extension: str = ""
) -> DataFrame:
    """Return ``list_name, line_no, problem`` for each manifest line that would fail a run or distort its results."""
    names, label_lines, folder = _combine_manifests(training, test)
    checked_files = source.check(
        resolve(names, folder, extension).select("path").distinct()
    )
    readable_files = source.read(
        materialize_with_stats(
            checked_files.filter(F.col("problem").isNull()).select("path")
        )
    )
    return audit(names, label_lines, readable_files, folder, extension)


def _combine_manifests(
    training: Manifest, test: Manifest
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the unioned names and labels, tagged ``train`` or ``test``, and an expression for each row's folder."""
    if training.labels is None:
        raise ValueError("The training manifest needs labels")
    names = _with_list_name("train", training.names).union(
        _with_list_name("test", test.names)
    )
    label_lines = _with_list_name("train", training.labels)
    if test.labels is not None:
        label_lines = label_lines.union(_with_list_name("test", test.labels))
    return (
        names,
        label_lines,
        F.when(F.col("list_name") == "train", training.folder).otherwise(test.folder),
    )


def _with_list_name(name: str, lines: DataFrame) -> DataFrame:
    return lines.select(F.lit(name).alias("list_name"), "line_no", "line")


def _tag_problem(problem: Column | str, lines: DataFrame) -> DataFrame:
    return lines.select("list_name", "line_no", F.lit(problem).alias("problem"), "path")
