"""Manifests and their label files: ``list_name, line_no, line`` rows that are matched by line number."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gramsieve.functions.text import has_tokens, path_stem, trim
from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.plans.staging import materialize

_LINE_KEYS = ["list_name", "line_no"]


def find_blank_lines(manifest: DataFrame) -> DataFrame:
    """Return ``list_name, line_no`` for the blank lines of a manifest."""
    return manifest.filter(trim("line") == "").select(*_LINE_KEYS)


def parse_manifest_lines(manifest: DataFrame) -> DataFrame:
    """Return the non-blank lines, with ``line`` replaced by the trimmed ``name``."""
    return (
        manifest.withColumn("name", trim("line"))
        .filter(F.col("name") != "")
        .drop("line")
    )


def resolve(
    manifest: DataFrame, folder: str | Column, extension: str = ""
) -> DataFrame:
    """Return a manifest's *entries*: its non-blank lines with ``path`` (folder/name + extension) and ``doc_id``."""
    return (
        parse_manifest_lines(manifest)
        .withColumn(
            "path", F.concat(F.lit(folder), F.lit("/"), "name", F.lit(extension))
        )
        .withColumn("doc_id", path_stem("path"))
        .drop("name")
    )


def add_entry_labels(entries: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Add ``label``: the trimmed label line with the same line number, or null if there is none."""
    return entries.join(
        label_lines.select(*_LINE_KEYS, trim("line").alias("label")), _LINE_KEYS, "left"
    )


def align_labels(entries: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Build a label map per list, ``list_name, doc_id, line_no, label``, from each document's last line."""
    last_lines = entries.groupBy("list_name", "doc_id").agg(
        F.max("line_no").alias("line_no")
    )
    return add_entry_labels(last_lines, label_lines).select(
        "list_name", "doc_id", "line_no", "label"
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one ``list_name, path, doc_id, times_listed`` row per list and path."""
    return entries.groupBy("list_name", "path", "doc_id").agg(
        F.count("*").alias("times_listed")
    )


def locate_files(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the listed files with a ``found`` flag and ``n_chars``, the length of the text."""
    n_chars = F.max(F.length("text")).cast("long")
    existing_files = files.groupBy("path").agg(
        F.lit(True).alias("found"), n_chars.alias("n_chars")
    )
    return (
        deduplicate_entries(entries)
        .join(existing_files, "path", "left")
        .fillna({"found": False})
        .select("list_name", "path", "doc_id", "times_listed", "found", "n_chars")
    )


def compare_line_counts(names: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``n_names``, ``n_labels`` and ``same_length`` for every list in either input. Blank lines count."""
    return (
        _union_names_and_labels(names, labels)
        .groupBy("list_name")
        .agg(
            F.count_if("is_name").alias("n_names"),
            F.count_if(~F.col("is_name")).alias("n_labels"),
        )
        .withColumn("same_length", F.col("n_names") == F.col("n_labels"))
    )


def zip_lines(names: DataFrame, labels: DataFrame) -> DataFrame:
    """Zip the lines of each list by position into ``name, label`` lines, with ``line_no`` renumbered from 1.

    Lists with different numbers of names and labels produce no rows.
    """
    numbered = add_row_numbers(
        _union_names_and_labels(names, labels), ["list_name", "is_name"], "line_no"
    )
    join_keys = ["list_name", "group_size", "position"]
    return (
        numbered.filter("is_name")
        .select(*join_keys, trim("line").alias("name"))
        .join(
            numbered.filter(~F.col("is_name")).select(
                *join_keys, trim("line").alias("label")
            ),
            join_keys,
        )
        .select(
            "list_name",
            F.col("position").alias("line_no"),
            F.concat("name", F.lit(", "), "label").alias("line"),
        )
    )


def audit(
    manifest: DataFrame,
    label_lines: DataFrame,
    files: DataFrame,
    folder: str | Column,
    extension: str,
    train_list: str = "train",
    test_list: str = "test",
) -> DataFrame:
    """Validate the train and test lists, returning ``list_name, line_no, problem`` for every failed check.

    - ``blank``: the line is blank.
    - ``absent``: the file does not exist.
    - ``no_tokens``: the file has no tokens.
    - ``unlabelled``: the label is missing or empty.
    - ``repeated``: an earlier line lists the same path.
    - ``label_conflict``: an earlier line gives the document a different label.
    - ``leaked``: the test document is also in the training list.
    """
    manifest = manifest.filter(F.col("list_name").isin(train_list, test_list))
    entries = materialize(
        add_entry_labels(resolve(manifest, folder, extension), label_lines).fillna(
            {"label": ""}
        )
    )
    labelled = entries.filter(F.col("label") != "")
    unusable = entries.join(
        materialize_with_stats(_find_unusable_paths(entries, files)).side(), "path"
    )
    duplicates = entries.join(
        materialize_with_stats(_find_duplicate_paths(entries)).side(),
        ["list_name", "path"],
    )
    conflicts = labelled.join(
        materialize_with_stats(_find_label_conflicts(labelled)).side(),
        ["list_name", "doc_id"],
    )
    train_entries, test_entries = (
        entries.filter(F.col("list_name") == name) for name in (train_list, test_list)
    )
    leaked_docs = materialize_with_stats(
        train_entries.select("doc_id")
        .distinct()
        .join(test_entries.select("doc_id").distinct(), "doc_id")
    )
    problems = {
        "blank": find_blank_lines(manifest),
        "absent": unusable.filter(F.col("has_tokens").isNull()),
        "no_tokens": unusable.filter(~F.col("has_tokens")),
        "unlabelled": entries.filter(F.col("label") == ""),
        "repeated": duplicates.filter(F.col("line_no") > F.col("first_line")),
        "label_conflict": conflicts.filter(F.col("line_no") >= F.col("first_line")),
        "leaked": test_entries.join(leaked_docs.side(), "doc_id"),
    }
    return reduce(
        DataFrame.union,
        [
            lines.select(*_LINE_KEYS, F.lit(name).alias("problem"))
            for name, lines in problems.items()
        ],
    )


def _union_names_and_labels(names: DataFrame, labels: DataFrame) -> DataFrame:
    return names.select(*_LINE_KEYS, "line", F.lit(True).alias("is_name")).union(
        labels.select(*_LINE_KEYS, "line", F.lit(False))
    )


def _find_unusable_paths(entries: DataFrame, files: DataFrame) -> DataFrame:
    existing_files = files.groupBy("path").agg(
        F.bool_or(has_tokens("text")).alias("has_tokens")
    )
    return (
        entries.select("path")
        .distinct()
        .join(existing_files, "path", "left")
        .filter(~F.col("has_tokens").eqNullSafe(True))
    )


def _find_duplicate_paths(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("list_name", "path")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("times_listed"))
        .filter(F.col("times_listed") > 1)
    )


def _find_label_conflicts(labelled: DataFrame) -> DataFrame:
    # Starting at the line that introduces a document's second label, every line conflicts with an earlier one.
    doc_window = Window.partitionBy("list_name", "doc_id").orderBy("first_line")
    return (
        labelled.groupBy("list_name", "doc_id", "label")
        .agg(F.min("line_no").alias("first_line"))
        .withColumn("label_no", F.row_number().over(doc_window))
        .filter(F.col("label_no") == 2)
        .select("list_name", "doc_id", "first_line")
    )
