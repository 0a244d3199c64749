"""Build a corpus from ingested files.

*Files* are rows with ``path``, ``doc_id`` and ``text``, and may include exact duplicates. A *corpus*
has one row per path. Files with the same ``doc_id`` form one document. Their terms are aggregated, but
their text is never grouped by document because of skew: one document may be a third of the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.text import has_tokens, path_stem
from gramsieve.plans.copies import deduplicate, deduplicate_by_shuffle
from gramsieve.plans.sieve import prefilter_by_keys
from gramsieve.plans.sizing import Pinned, materialize_with_stats, is_auto_broadcastable
from gramsieve.reporting import Reporter


def add_file_keys(df: DataFrame) -> DataFrame:
    """Add ``path`` and ``doc_id`` to a DataFrame with ``folder`` and ``file_name``."""
    return df.withColumns(
        {
            "path": F.concat_ws("/", "folder", "file_name"),
            "doc_id": path_stem("file_name"),
        }
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Return one row per path. Duplicates are detected from paths alone, so unique files' text is not shuffled."""
    return deduplicate(files, ["path"])


def join_path_metadata(files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the corpus with the columns of ``metadata``, matched on ``path`` like a full outer join.

    Intended for metadata that is too large to broadcast. A single shuffle both joins and deduplicates.
    """
    return deduplicate_by_shuffle(
        files.unionByName(metadata, allowMissingColumns=True), ["path"]
    )


def join_document_metadata(
    files: DataFrame, metadata: DataFrame, keep_others: bool = True
) -> DataFrame:
    """Return the corpus left-joined with ``metadata``, a table keyed by ``doc_id``.

    Small metadata is broadcast. Larger metadata is joined to the paths first and then to the text by path,
    which spreads a skewed document across all tasks. If ``keep_others`` is false, files without metadata
    may be dropped before that shuffle.
    """
    if not is_auto_broadcastable(metadata):
        materialized = materialize_with_stats(metadata)
        metadata = materialized.side()
        if not materialized.is_small:
            files_to_shuffle = (
                files
                if keep_others
                else prefilter_by_keys(files, materialized, "doc_id")
            )
            return join_path_metadata(
                files_to_shuffle,
                files.select("path", "doc_id").join(metadata, "doc_id"),
            )
    return deduplicate_files(files).join(metadata, "doc_id", "left")


def labelled_corpus(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the corpus rows that have a label, with the columns of ``labels``."""
    return join_document_metadata(files, labels, keep_others=False).filter(
        F.col("label").isNotNull()
    )


def unlabelled_corpus(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the corpus rows that have no entry in ``labels``, or a null label."""
    return (
        join_document_metadata(files, labels)
        .filter(F.col("label").isNull())
        .drop("label")
    )


def fetch_text_by_path(files: DataFrame, wanted: Pinned) -> DataFrame:
    """Add ``text`` to the rows of ``wanted``, whose paths must be unique and present in ``files``."""
    if wanted.is_small:
        return (
            deduplicate_files(files).select("path", "text").join(wanted.side(), "path")
        )
    flagged = wanted.frame.withColumn("wanted", F.lit(True))
    candidate_files = prefilter_by_keys(files.select("path", "text"), wanted, "path")
    return join_path_metadata(candidate_files, flagged).filter("wanted").drop("wanted")


def report_unlabelled(files: DataFrame, labels: DataFrame, reporter: Reporter) -> None:
    """Report the documents that have tokens but no label."""
    docs_with_tokens = files.filter(has_tokens("text")).select("doc_id").distinct()
    reporter.report(
        "unlabelled_documents",
        docs_with_tokens.join(labels.dropna(subset="label"), "doc_id", "left_anti"),
    )


def count_document_files(corpus: DataFrame) -> DataFrame:
    """Add ``n_files``, the number of files that share each file's ``doc_id``."""
    return corpus.join(
        _find_multi_file_documents(corpus).side(), "doc_id", "left"
    ).fillna({"n_files": 1})


def split_by_file_count(
    corpus: DataFrame, eligible: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split a corpus into ``eligible`` single-file documents and all remaining files.

    If there are too many multi-file documents to broadcast, the first DataFrame is empty. Callers must
    therefore produce the same result whichever DataFrame a file ends up in.
    """
    multi_file_docs = _find_multi_file_documents(corpus)
    if not multi_file_docs.is_small:
        return corpus.filter(F.lit(False)), corpus
    joined = corpus.join(multi_file_docs.side(), "doc_id", "left")
    is_eligible_single_file = F.col("n_files").isNull() & F.lit(eligible).eqNullSafe(
        True
    )
    return joined.filter(is_eligible_single_file).drop("n_files"), joined.filter(
        ~is_eligible_single_file
    ).drop("n_files")


def _find_multi_file_documents(corpus: DataFrame) -> Pinned:
    return materialize_with_stats(
        corpus.groupBy("doc_id")
        .agg(F.count("*").alias("n_files"))
        .filter(F.col("n_files") > 1)
    )
