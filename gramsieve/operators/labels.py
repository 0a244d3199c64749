"""Label maps: tables ``doc_id, label`` with one row per document. Labels compare exactly, as text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.text import trim
from gramsieve.reporting import Reporter


def parse_verdicts(lines: DataFrame, reporter: Reporter | None = None) -> DataFrame:
    """Read numbered ``name, label`` lines as ``doc_id, label, line_no``; a later line corrects an earlier.

    There is no header and no quoting. Lines without exactly one comma are left out, and reported if
    there is a ``reporter``.
    """
    if reporter is not None:
        reporter.report("malformed_label_lines", find_malformed_verdicts(lines))
    return (
        lines.filter(_has_two_fields())
        .groupBy(trim(F.substring_index("line", ",", 1)).alias("doc_id"))
        .agg(
            trim(F.max_by(F.substring_index("line", ",", -1), "line_no")).alias(
                "label"
            ),
            F.max("line_no").alias("line_no"),
        )
    )


def find_malformed_verdicts(lines: DataFrame) -> DataFrame:
    """Return ``line_no, line`` for the malformed lines that :func:`parse_verdicts` drops."""
    return lines.filter(~_has_two_fields()).select("line_no", "line")


def drop_null_labels(labels: DataFrame) -> DataFrame:
    """Return the entries whose label is not null."""
    return labels.filter(F.col("label").isNotNull())


def class_sizes(labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the entries per label as ``n_docs``, including entries that have no file."""
    return (
        drop_null_labels(labels)
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("n_docs"))
    )


def class_priors(sizes: DataFrame) -> DataFrame:
    """Add ``prior``, each class's fraction of all entries, and ``log_prior`` to the class sizes."""
    total = sizes.agg(F.sum("n_docs")).scalar()
    return sizes.withColumn("prior", F.col("n_docs") / total).withColumn(
        "log_prior", F.log("prior")
    )


def compare_label_maps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row counting the entries of ``left``, and how many match, are absent or differ in ``right``."""
    right_labels = right.select(
        "doc_id", F.col("label").alias("other"), F.lit(True).alias("present")
    )
    is_present = F.col("present").isNotNull()
    is_same_label = F.col("label").eqNullSafe(F.col("other"))
    return left.join(right_labels, "doc_id", "left").agg(
        F.count("*").alias("total"),
        F.count_if(is_present & is_same_label).alias("matches"),
        F.count_if(~is_present).alias("absent"),
        F.count_if(is_present & ~is_same_label).alias("differing"),
    )


def find_label_changes(current_labels: DataFrame, updates: DataFrame) -> DataFrame:
    """The verdicts that change a label map: ``doc_id, label, old_label, outcome`` (inserted or updated)."""
    old_labels = current_labels.select(
        "doc_id", F.col("label").alias("old_label"), F.lit("updated").alias("outcome")
    )
    return (
        updates.select("doc_id", "label")
        .join(old_labels, "doc_id", "left")
        .filter(
            F.col("outcome").isNull() | ~F.col("label").eqNullSafe(F.col("old_label"))
        )
        .fillna({"outcome": "inserted"})
    )


def to_label_deltas(changes: DataFrame) -> DataFrame:
    """Expand each change into delta rows with ``sign`` -1 for ``old_label`` and +1 for ``label``, skipping nulls."""
    deltas = F.array(
        F.struct(F.col("old_label").alias("label"), F.lit(-1).alias("sign")),
        F.struct(F.col("label"), F.lit(1).alias("sign")),
    )
    passthrough_cols = [
        name for name in changes.columns if name not in ("label", "old_label")
    ]
    return drop_null_labels(changes.select(*passthrough_cols, F.inline(deltas)))


def _has_two_fields() -> Column:
    return F.regexp_count("line", F.lit(",")).eqNullSafe(1)
