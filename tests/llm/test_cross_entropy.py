"""Tests for cross-entropy difference scoring against reference n-gram models built on ``Counter``."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gramsieve.llm.filtering.cross_entropy import cross_entropy_difference
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    prose,
    make_document_rows,
    words_of,
)

END, UNKNOWN = object(), object()


def reference_scores(rows, in_target, extra_target_texts, order, prior_weight=500.0):
    target_texts = [row[1] for row in rows if in_target(row)] + extra_target_texts
    word_counts = Counter(
        word.lower() for text in target_texts for word in words_of(text)
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_ngrams_by_position(text):
        tokens = [
            END,
            *[
                word if word in vocabulary else UNKNOWN
                for word in map(str.lower, words_of(text))
            ],
            END,
        ]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
            for i in range(1, len(tokens))
        ]

    def count_ngrams(texts):
        ngrams = [
            ngram
            for text in texts
            for position_ngrams in extract_ngrams_by_position(text)
            for ngram in position_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def compute_loss(text, model, leave_one_out):
        (ngrams, contexts), (doc_ngrams, doc_contexts) = model, count_ngrams(
            [text] * leave_one_out
        )
        scale = models[0][1][()] / max(contexts[()], 1)
        total = 0.0
        for position_ngrams in extract_ngrams_by_position(text):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in position_ngrams:
                ngram_count = ngrams[ngram] - doc_ngrams[ngram]
                context_count = contexts[ngram[:-1]] - doc_contexts[ngram[:-1]]
                probability = (scale * ngram_count + prior_weight * probability) / (
                    scale * context_count + prior_weight
                )
            total -= math.log(probability)
        return total / (len(words_of(text)) + 1)

    models = count_ngrams(target_texts), count_ngrams([row[1] for row in rows])
    for row in rows:
        losses = compute_loss(row[1], models[0], in_target(row)), compute_loss(
            row[1], models[1], True
        )
        yield row[0], len(words_of(row[1])) + 1, *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (2, 4000), (3, 30_000)])
def test_scores_match_reference_regardless_of_blocks_and_shards(
    spark, order, block_bytes
):
    rows = (
        make_document_rows(
            [make_corrupted_text(i) if i % 3 == 2 else prose(i) for i in range(60)]
        )
        + EDGE_CASE_ROWS
    )
    docs = documents(spark, rows, clashing=True)
    scores = cross_entropy_difference(
        docs, F.col("source") == "s0", order, 20.0, 0.002, block_bytes
    )
    assert_rows_equal(
        scores, reference_scores(rows, lambda row: row[3] == "s0", [], order, 20.0)
    )


@pytest.mark.parametrize(
    "common_share", [1e-6, 0.01, 1.0], ids=["all common", "some common", "none common"]
)
def test_rare_target_words_have_lower_loss_than_gibberish(spark, common_share):
    target_texts = ["the cat sat " * 200, "quokka wombat", "quokka wombat", "once"]
    rows = make_document_rows(["quokka wombat", "xqzt vbnk", "the cat once", None])
    docs = documents(spark, rows)
    scores = cross_entropy_difference(
        docs, documents(spark, make_document_rows(target_texts)), 2, 500.0, common_share
    ).collect()
    assert_rows_equal(
        scores, reference_scores(rows, lambda row: False, target_texts, order=2)
    )
    losses = {row.doc_id: row.target_loss for row in scores}
    assert losses[0] < losses[1]


def test_prose_scores_lower_than_corrupted_text_against_separate_target(spark):
    rows = make_document_rows(
        [make_corrupted_text(3 * i + 1) if i % 2 else prose(i) for i in range(40)]
    )
    target_texts = [prose(99, 4000)]
    scores = cross_entropy_difference(
        documents(spark, rows), documents(spark, make_document_rows(target_texts))
    ).collect()
    assert_rows_equal(
        scores, reference_scores(rows, lambda row: False, target_texts, order=2)
    )
    assert [row.doc_id % 2 for row in sorted(scores, key=lambda row: row.score)] == [
        0
    ] * 20 + [1] * 20


def test_empty_target_and_empty_corpus(spark):
    docs = documents(spark, make_document_rows(["a b a", None]))
    empty_df = documents(spark, [])
    assert_rows_equal(
        cross_entropy_difference(docs, empty_df).select("doc_id", "score"),
        [(0, 0.0), (1, 0.0)],
    )
    assert cross_entropy_difference(empty_df, docs).collect() == []
    assert cross_entropy_difference(empty_df, F.lit(True)).collect() == []
