"""Queries that compute approximate statistics over the hex dumps."""

from pyspark.sql import DataFrame, SparkSession

from gramsieve.functions.filters import ByteTokens
from gramsieve.operators import sketches
from gramsieve.operators.corpus import deduplicate_files
from gramsieve.queries.inputs import Inputs, byte_ngram_spec


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct byte n-grams per class for n = 1, 2, 3, 4 and 6."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_vocabulary_sizes(
        inputs.labelled(inputs.dumps), (1, 2, 3, 4, 6), ByteTokens()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the byte 6-grams that account for at least 0.02% of a class's term occurrences."""
    inputs = Inputs(spark, data_dir)
    return sketches.find_frequent_terms(
        inputs.labelled(inputs.dumps), byte_ngram_spec(6), min_share=0.0002
    )


def approx_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document frequency and IDF of each byte bigram."""
    return sketches.approximate_idf(
        deduplicate_files(Inputs(spark, data_dir).dumps), byte_ngram_spec(2)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of document length per class."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_length_quantiles(
        inputs.labelled(inputs.dumps), percents=(50, 90, 99)
    )
