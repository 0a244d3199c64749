"""Queries that run each operator with its production settings, given a session and a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality, toxic)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url, html)``. 20% of the labels are held out from training
so that every model can be evaluated. The tokenizer is loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.llm.assembly.mixing import plan_mix
from gramsieve.llm.assembly.packing import split_into_pieces, pack_pieces
from gramsieve.llm.common.rows import join_annotations
from gramsieve.llm.common.tokenizer import ID_TYPE, TokenEncoder
from gramsieve.llm.filtering.co_training import co_train
from gramsieve.llm.filtering.cross_entropy import cross_entropy_difference
from gramsieve.llm.filtering.quality_rules import QualityRules, fit_quality_rules
from gramsieve.llm.filtering.toxicity import ToxicityModel, fit_toxicity
from gramsieve.llm.filtering.views import describe
from gramsieve.llm.formats.archive_reader import (
    read_index,
    read_records,
    resolve_revisits,
)
from gramsieve.llm.formats.archive_writer import PAGE_ID_FIELD, write_archives
from gramsieve.llm.formats.token_store import read_token_store, write_token_store
from gramsieve.llm.similarity.neighbours import build_index
from gramsieve.llm.similarity.simhash import SimHash
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.plans.staging import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=3)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it only if the scan would leave cores idle."""
    table = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    # Check the file count too: a file with a single row group puts all of its rows in one input split.
    needs_repartition = (
        table.rdd.getNumPartitions() <= 2 * n_cores
        and len(table.inputFiles()) < n_cores
    )
    return table.repartition(n_cores) if needs_repartition else table


def held_out() -> Column:
    """Return a boolean column that is true for documents whose labels are held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """``doc_id, label``: the named label of the documents that are not held out."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def train_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Fit quality rules on the quality labels in ``data_dir``."""
    return fit_quality_rules(
        read_texts(spark, data_dir), training_labels(spark, data_dir, "quality")
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str, corpus: DataFrame
) -> ToxicityModel:
    """Fit a toxicity model from weak-label votes on ``corpus`` and the labeled documents in ``data_dir``."""
    return fit_toxicity(
        corpus, training_labels(spark, data_dir, "toxic"), read_texts(spark, data_dir)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences using end token id 1. Return one row per piece, with a CRC32 of its token ids."""
    pieces = split_into_pieces(
        docs, _load_encoder(docs.sparkSession, end_id=1), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours, excluding self, for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    k = 10
    return (
        build_index(vectors)
        .tuned(k)
        .search(vectors.filter(F.col("vec_id") % 100 == 0), k)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return plan_mix(read_texts(spark, data_dir), SOURCE_WEIGHTS).report()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 4096-token sequences."""
    return pack_documents(read_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference.

    The score is the loss under a bigram model of the documents labeled high quality, minus the loss under a bigram
    model of all documents.
    """
    positive_labels = materialize_with_stats(
        training_labels(spark, data_dir, "quality")
        .filter(F.col("label") == 1)
        .distinct()
    )
    docs = join_annotations(
        read_texts(spark, data_dir).select("doc_id", "text"), positive_labels
    )
    return cross_entropy_difference(docs, F.col("label").isNotNull())


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to a token store using end token id 2, then read it back and summarize each document."""
    path = scratch_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"), _load_encoder(spark, end_id=2), path
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens")
    stored_docs = read_token_store(spark, path)
    return stored_docs.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = NEAR_DUPLICATE_SIMHASH.groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read back each payload's size and digest, resolving revisits to their responses."""
    packages = write_archives(
        read_texts(spark, data_dir, "pages"), scratch_path(spark, "web-archive")
    )
    records = read_records(read_index(packages)).select(
        "record_id",
        "record_type",
        "refers_to_record",
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    refers_to = F.when(
        F.col("record_type") == "revisit", F.col("original.page_id")
    ).alias("refers_to")
    resolved = resolve_revisits(records, "page_id", "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        refers_to,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the quality rules."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return train_quality_rules(spark, data_dir).assess(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality under the content view, the page view and both."""
    metadata = ["source", "lang", F.floor(F.log2("n_chars"))]
    views = describe(read_texts(spark, data_dir), metadata)
    classifier = co_train(views, training_labels(spark, data_dir, "quality"))
    return classifier.score(views).withColumn("held_out", held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_texts(spark, data_dir)
    scored = train_toxicity_model(spark, data_dir, docs).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def _load_encoder(spark: SparkSession, end_id: int) -> TokenEncoder:
    # A path without a URI scheme refers to the driver's local filesystem, not the cluster's default filesystem.
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    base_uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file:{os.path.abspath(tokenizer_dir)}"
    )
    return TokenEncoder.load(spark, f"{base_uri}/{TOKENIZER_FILE}", end_id)
