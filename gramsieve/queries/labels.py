"""Queries over manifests, label files and label maps."""

from pyspark.sql import DataFrame, SparkSession

from gramsieve.jobs.paste import paste
from gramsieve.operators import labels, manifests
from gramsieve.plans.staging import scratch_path
from gramsieve.queries.inputs import DUMP_EXTENSION, DUMP_FOLDER, Inputs
from gramsieve.reporting import Reporter
from gramsieve.sources import label_store


def scan_manifest(
    spark: SparkSession,
    data_dir: str,
    folder: str = DUMP_FOLDER,
    extension: str = DUMP_EXTENSION,
) -> DataFrame:
    """List the dumps in the train and test manifests, flagging whether each exists. Report blank lines."""
    inputs = Inputs(spark, data_dir)
    manifest_df = inputs.manifest_lines("train", "test")
    Reporter().report("blank_manifest_lines", manifests.find_blank_lines(manifest_df))
    return manifests.locate_files(
        manifests.resolve(manifest_df, folder, extension), inputs.dumps
    )


def audit_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test manifest lines that would fail a strict run or bias its accuracy."""
    inputs = Inputs(spark, data_dir)
    manifest_df = inputs.read("manifest_lines")
    label_lines_df = inputs.read("label_lines")
    return manifests.audit(
        manifest_df, label_lines_df, inputs.dumps, DUMP_FOLDER, DUMP_EXTENSION
    )


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the line count of each manifest with that of its label file."""
    inputs = Inputs(spark, data_dir)
    return manifests.compare_line_counts(
        inputs.read("manifest_lines"), inputs.read("label_lines")
    )


def align_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build each manifest's label map by joining on line number. Report blank manifest lines."""
    inputs = Inputs(spark, data_dir)
    lines_df = inputs.read("manifest_lines")
    Reporter(strict=strict).report(
        "blank_manifest_lines", manifests.find_blank_lines(lines_df)
    )
    return manifests.align_labels(
        manifests.resolve(lines_df, DUMP_FOLDER, DUMP_EXTENSION),
        inputs.read("label_lines"),
    )


def merge_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``name, label`` lines for each manifest whose label file has the same line count."""
    inputs = Inputs(spark, data_dir)
    merged_df = paste(
        inputs.read("manifest_lines"),
        inputs.read("label_lines"),
        scratch_path(spark, "pasted"),
    )
    return merged_df.withColumnsRenamed({"line_no": "line_pos", "line": "merged"})


def scan_label_csv(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the analyst verdict CSV into a label map. Report malformed lines."""
    return labels.parse_verdicts(
        Inputs(spark, data_dir).read("label_csv_lines"), Reporter(strict=strict)
    )


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the agreement between the training labels and the analyst verdicts."""
    inputs = Inputs(spark, data_dir)
    return labels.compare_label_maps(
        inputs.labels, labels.parse_verdicts(inputs.read("label_csv_lines"))
    )


def upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training labels to a label store, then upsert the analyst verdicts."""
    path = scratch_path(spark, "labels")
    label_store.upsert_labels(path, Inputs(spark, data_dir).labels)
    return label_store.upsert_labels(path, scan_label_csv(spark, data_dir))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's prior probability from the training labels."""
    return labels.class_priors(labels.class_sizes(Inputs(spark, data_dir).labels))
