"""Test term counts, document frequencies, weights and sketches against pure-Python reference results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gramsieve import ByteTokens, InputError, Reporter, TermSpec
from gramsieve.operators import sketches, terms, weighting
from gramsieve.operators.corpus import deduplicate_files, report_unlabelled
from gramsieve.operators.document_counts import (
    document_term_frequencies,
    partial_frequencies,
    term_and_document_counts,
)
from gramsieve.operators.line_terms import line_term_frequencies
from gramsieve.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import (
    MODEL_SIZE_SETTINGS,
    assert_rows_equal,
    make_files_df,
    frame,
    make_labels_df,
    collect_rows,
)

COUNTS_SCHEMA = "key string, term string, tf bigint"


@pytest.mark.parametrize("n", [1, 3])
@pytest.mark.parametrize("any_size", ["small model", "large model"], indirect=True)
def test_files_are_deduplicated_and_aggregated_by_document(spark, any_size, n):
    texts, _ = brute_force.generate_random_corpus(seed=n)
    files_df = make_files_df(spark, texts)
    corpus_df = deduplicate_files(files_df.union(files_df))
    terms_by_doc = brute_force.group_terms_by_document(texts, n)
    term_freqs = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    doc_freqs = Counter(
        term for doc_terms in terms_by_doc.values() for term in set(doc_terms)
    )

    expected_counts = [
        (doc_id, *term_count)
        for doc_id, doc_terms in terms_by_doc.items()
        for term_count in Counter(doc_terms).items()
    ]
    assert_rows_equal(terms.term_frequencies(corpus_df, TermSpec(n)), expected_counts)
    assert_rows_equal(
        document_term_frequencies(corpus_df, TermSpec(n)), expected_counts
    )
    assert_rows_equal(
        term_and_document_counts(corpus_df, TermSpec(n), []),
        [(term, term_freqs[term], doc_freqs[term]) for term in term_freqs],
    )
    expected_idfs = [
        (term, count, math.log(len(terms_by_doc) / count))
        for term, count in doc_freqs.items()
    ]
    assert_rows_equal(weighting.document_idf(corpus_df, TermSpec(n)), expected_idfs)
    assert_rows_equal(sketches.approximate_idf(corpus_df, TermSpec(n)), expected_idfs)


def test_approximate_idf_is_independent_of_broadcast_limit(spark, configure):
    corpus_df = spark.range(9000).selectExpr(
        "string(if(id < 6000, id div 2, id)) AS doc_id", "'00' AS text"
    )
    broadcast_result = sketches.approximate_idf(corpus_df, TermSpec()).collect()
    configure(MODEL_SIZE_SETTINGS["large model"])
    assert_rows_equal(sketches.approximate_idf(corpus_df, TermSpec()), broadcast_result)


def test_term_frequencies_match_reference_for_long_and_short_files(spark):
    rng = random.Random(0)
    lengths = [0, 1, 2, 300, 16_385, 16_386, 50_000]
    texts = {
        f"d{length}": " ".join(rng.choices(["00", "00", "8B", "FF"], k=length))
        for length in lengths
    }
    counts = Counter(
        (doc_id, term)
        for doc_id, doc_terms in brute_force.group_terms_by_document(texts, 2).items()
        for term in doc_terms
    )
    expected = [(*key, count) for key, count in counts.items()]

    corpus_df = make_files_df(spark, texts)
    assert_rows_equal(document_term_frequencies(corpus_df, TermSpec(2)), expected)
    assert_rows_equal(
        partial_frequencies(corpus_df, TermSpec(2)).groupBy("doc_id", "term").sum("tf"),
        expected,
    )


def test_hashing_bounds_vocabulary_and_counts_each_term_and_its_first_token(spark):
    corpus_df = make_files_df(
        spark, {"a": " ".join(map(str, range(500))), "x/b": "1 2 3", "y/b": "1 2"}
    )
    counts = term_and_document_counts(corpus_df, TermSpec(2, buckets=8), []).collect()
    assert len(counts) == 8
    assert sum(row.tf for row in counts) == 2 * (499 + 2 + 1)
    assert max(row.n_docs for row in counts) == 2


def test_document_idf_accepts_explicit_document_count(spark):
    idf_df = weighting.document_idf(
        make_files_df(spark, {"a": "x y", "b": "x"}), n_documents=10
    )
    assert_rows_equal(idf_df, [("x", 2, math.log(5)), ("y", 1, math.log(10))])


def test_compute_idf_supports_arbitrary_key_column(spark):
    counts_df = frame(
        spark, COUNTS_SCHEMA, [("a", "x", 3), ("a", "y", 1), ("b", "y", 4)]
    )
    assert_rows_equal(
        weighting.compute_idf(counts_df, 8),
        [("x", 1, math.log(8)), ("y", 2, math.log(4))],
    )


def test_sharded_frequency_maps_preserve_all_counts(spark):
    counts_df = frame(
        spark, COUNTS_SCHEMA, [("a", str(term), term) for term in range(1, 40)]
    )
    maps = terms.frequency_maps(counts_df, "key", shards=4).collect()
    assert len(maps) == 4
    assert {term: tf for row in maps for term, tf in row.counts.items()} == {
        str(term): term for term in range(1, 40)
    }


@pytest.mark.parametrize("n", [1, 2, 3, 7])
def test_line_term_frequencies_are_independent_of_line_breaks(spark, n):
    rng = random.Random(n)
    lines, expected = [], []
    for name, bits in {
        "dense": 7,
        "blocks": 14,
        "sparse": 31,
        "scattered": 49,
        "extreme": 63,
    }.items():
        line_numbers = sorted({rng.randrange(-(2**bits), 2**bits) for _ in range(150)})
        texts = [
            " ".join(rng.choices(["00", "8B", "FF", "??"], k=rng.choice([0, 1, 1, 9])))
            or None
            for _ in line_numbers
        ]
        lines += [
            (name, line_number, line) for line_number, line in zip(line_numbers, texts)
        ]
        doc_terms = brute_force.extract_terms(
            "\n".join(filter(None, texts)), n, lambda token: token != "??"
        )
        expected += [(name, *term_count) for term_count in Counter(doc_terms).items()]
    lines_df = frame(
        spark, SCHEMAS["dump_lines"], rng.sample(lines * 2, 2 * len(lines))
    )
    assert_rows_equal(
        line_term_frequencies(lines_df, TermSpec(n, ByteTokens())), expected
    )


def test_likelihoods_with_and_without_smoothing(spark):
    counts_df = weighting.with_totals(
        frame(spark, COUNTS_SCHEMA, [("a", "x", 3), ("a", "y", 1)]), "key"
    )
    unsmoothed_df = weighting.with_likelihoods(
        counts_df, alpha=0, vocab_size=1, logs=False
    )
    assert_rows_equal(
        unsmoothed_df.select("term", "likelihood", "unseen"),
        [("x", 0.75, 0.0), ("y", 0.25, 0.0)],
    )
    log_likelihoods = weighting.with_likelihoods(
        counts_df, alpha=0.5, vocab_size=10
    ).collect()
    assert sum(math.exp(row.likelihood) for row in log_likelihoods) + 8 * math.exp(
        log_likelihoods[0].unseen
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="alpha must be above 0"):
        weighting.with_likelihoods(counts_df, alpha=0, vocab_size=1)


def test_unweighted_terms_are_reported(spark):
    counts_df = frame(
        spark, COUNTS_SCHEMA, [("a", "x", 3), ("a", "y", 1), ("b", "y", 1)]
    )
    weights_df = frame(spark, "term string, weight double", [("x", -0.5)])
    reporter = Reporter()
    assert_rows_equal(
        weighting.apply_term_weights(counts_df, weights_df, reporter).select(
            "weighted"
        ),
        [(-1.5,), (None,), (None,)],
    )
    assert collect_rows(reporter.findings["unweighted_terms"].rows) == [("y",)]
    with pytest.raises(InputError, match="unweighted_terms: 1 found"):
        weighting.apply_term_weights(counts_df, weights_df, Reporter(strict=True))


def test_strict_mode_raises_only_for_unlabelled_documents_with_tokens(spark):
    files_df = make_files_df(spark, {"a": "x", "b": "x", "blank": " "})
    report_unlabelled(
        files_df, make_labels_df(spark, {"a": "1", "b": "1"}), Reporter(strict=True)
    )
    with pytest.raises(InputError, match='1 found, such as {"doc_id":"b"}'):
        report_unlabelled(
            files_df,
            make_labels_df(spark, {"a": "1", "b": None}),
            Reporter(strict=True),
        )


def test_frequent_terms_stay_within_error_bounds_when_sketch_overflows(spark):
    rng = random.Random(1)
    tokens = [str(int(rng.paretovariate(0.15))) for _ in range(120_000)]
    corpus_df = make_files_df(
        spark, {f"d{start}": " ".join(tokens[start::40]) for start in range(40)}
    )
    frequent_terms = sketches.find_frequent_terms(
        corpus_df.withColumn("label", F.lit("1")), TermSpec(), min_share=0.002
    ).collect()

    exact_counts = Counter(tokens)
    threshold = 0.002 * len(tokens)
    assert len(exact_counts) > 25_000
    assert {term for term, count in exact_counts.items() if count >= threshold} <= {
        row.term for row in frequent_terms
    }
    assert all(
        0
        <= row.approx_tf - exact_counts[row.term]
        <= threshold / 2
        <= exact_counts[row.term]
        for row in frequent_terms
    )
