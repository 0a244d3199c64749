"""Queries for document IDs, tokenization and n-gram extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.functions import text
from gramsieve.functions.filters import AllTokens, PythonPredicate
from gramsieve.operators.corpus import (
    count_document_files,
    deduplicate_files,
    report_unlabelled,
)
from gramsieve.operators.line_terms import line_term_frequencies
from gramsieve.operators.terms import TermSpec, extract_occurrences, extract_term_lists
from gramsieve.queries.inputs import Inputs, byte_ngram_spec
from gramsieve.reporting import Reporter


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document ID of each byte dump and the number of files that share that ID."""
    corpus = deduplicate_files(Inputs(spark, data_dir).dumps)
    return count_document_files(corpus).select(
        "folder", "file_name", "doc_id", "n_files"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each assembly listing on whitespace."""
    tokenized_df = AllTokens().tokenize(
        deduplicate_files(Inputs(spark, data_dir).listings)
    )
    return tokenized_df.select(
        "folder", "file_name", "tokens", F.size("tokens").cast("long").alias("n_tokens")
    )


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each dump to its byte tokens and count the tokens kept and dropped."""
    return (
        deduplicate_files(Inputs(spark, data_dir).dumps)
        .withColumn("tokens", text.byte_tokens("text"))
        .withColumn("n_kept", F.size("tokens").cast("long"))
        .withColumn("n_dropped", F.size(text.tokens("text")) - F.col("n_kept"))
        .select("folder", "file_name", "tokens", "n_kept", "n_dropped")
    )


def filter_tokens_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each document to words of three or more letters using a Python predicate."""
    word_filter = PythonPredicate(lambda token: len(token) >= 3 and token.isalpha())
    tokenized_df = word_filter.tokenize(Inputs(spark, data_dir).prose)
    return tokenized_df.select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_kept")
    )


def ngrams(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ordered list of n-grams for each document."""
    term_lists_df = extract_term_lists(Inputs(spark, data_dir).prose, TermSpec(n))
    return term_lists_df.withColumn("n_terms", F.size("terms").cast("long"))


def ngram_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every opcode bigram in each assembly listing, with its position."""
    inputs = Inputs(spark, data_dir)
    bigrams_df = extract_occurrences(
        deduplicate_files(inputs.listings), inputs.opcode_grams(2)
    )
    return bigrams_df.select("folder", "file_name", "term_pos", "doc_id", "term")


def ngram_counts_across_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte trigrams in dumps that are stored as one row per line."""
    return line_term_frequencies(
        Inputs(spark, data_dir).read("dump_lines"), byte_ngram_spec(3)
    )


def relabel(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each token of the labelled listings with its class label, and report unlabelled documents."""
    inputs = Inputs(spark, data_dir)
    report_unlabelled(inputs.listings, inputs.labels, Reporter(strict=strict))
    return extract_occurrences(inputs.labelled(inputs.listings)).select("label", "term")
