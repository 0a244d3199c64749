"""Queries for term counts and the weights and statistics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.model.classifier import train
from gramsieve.model.config import ModelConfig
from gramsieve.operators import features, terms, weighting
from gramsieve.operators.corpus import deduplicate_files
from gramsieve.operators.document_counts import (
    document_term_frequencies,
    term_and_document_counts,
)
from gramsieve.operators.terms import BYTE_VALUES, TermSpec
from gramsieve.plans.staging import scratch_path
from gramsieve.queries.inputs import Inputs, byte_ngram_spec
from gramsieve.reporting import Reporter


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in each dump."""
    return document_term_frequencies(deduplicate_files(Inputs(spark, data_dir).dumps))


def class_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency and document frequency of each byte bigram per class."""
    inputs = Inputs(spark, data_dir)
    return term_and_document_counts(inputs.labelled(inputs.dumps), byte_ngram_spec(2))


def term_frequency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dump's byte counts to Parquet as a map, then read them back with the maps serialized as JSON."""
    counts = document_term_frequencies(
        deduplicate_files(Inputs(spark, data_dir).dumps),
        byte_ngram_spec(1),
        as_lists=True,
    )
    maps = terms.frequency_maps(counts).drop("shard")
    path = scratch_path(spark, "frequency-maps")
    maps.write.parquet(path)
    return (
        spark.read.schema(maps.schema)
        .parquet(path)
        .withColumn("counts", F.to_json("counts"))
    )


def training_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training set's documents, occurrences and distinct terms for n-gram orders 1 to 4."""
    inputs = Inputs(spark, data_dir)
    return terms.corpus_size(inputs.labelled(inputs.dumps), orders=(1, 2, 3, 4))


def idf_by_document(
    spark: SparkSession, data_dir: str, n_documents: int | None = None
) -> DataFrame:
    """Compute the document frequency and standard IDF of every token in the listings."""
    return weighting.document_idf(
        deduplicate_files(Inputs(spark, data_dir).listings), n_documents=n_documents
    )


def idf_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's IDF for byte trigrams, where ``df`` is the number of classes with the term."""
    inputs = Inputs(spark, data_dir)
    return train(
        inputs.dumps, inputs.labels, ModelConfig(byte_ngram_spec(3))
    ).idfs.withColumnRenamed("class_df", "df")


def weighted_tf(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Multiply per-class token counts by user-supplied weights. Tokens without a weight are reported."""
    inputs = Inputs(spark, data_dir)
    counts = terms.term_frequencies(inputs.labelled(inputs.dumps), keys=["label"])
    return weighting.apply_term_weights(
        counts, inputs.read("term_weights"), Reporter(strict=strict)
    )


def tfidf_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors for the prose documents."""
    return weighting.tfidf(Inputs(spark, data_dir).prose)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dump's byte distribution, both unsmoothed and with add-one smoothing."""
    counts = document_term_frequencies(
        deduplicate_files(Inputs(spark, data_dir).dumps), byte_ngram_spec(1)
    )
    unsmoothed = weighting.with_likelihoods(
        weighting.with_totals(counts, "doc_id"), 0, BYTE_VALUES, logs=False
    )
    likelihoods = weighting.with_likelihoods(
        unsmoothed, 1, BYTE_VALUES, logs=False, name="smoothed"
    )
    return likelihoods.select("doc_id", "term", "likelihood", "smoothed", "unseen")


def informative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 500 byte 4-grams whose presence has the highest mutual information with the family label."""
    inputs = Inputs(spark, data_dir)
    return features.select_informative_terms(
        inputs.labelled(inputs.dumps), byte_ngram_spec(4), k=500
    )


def unseen_term_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each unlabelled listing's bigrams that appear in no training listing."""
    inputs = Inputs(spark, data_dir)
    return features.compute_unseen_term_rates(
        inputs.labelled(inputs.listings),
        inputs.unlabelled(inputs.listings),
        TermSpec(2),
    )
