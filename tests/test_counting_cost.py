"""Test the memory, shuffle and scan costs of counting, and its results on rows that take alternative code paths."""

import random

import pytest

from gramsieve import ByteTokens
from gramsieve.operators.document_counts import (
    MAX_SORTED_TEXT_BYTES,
    document_term_frequencies,
)
from gramsieve.operators.terms import corpus_size, frequency_maps
from gramsieve.queries import counting
from tests import brute_force
from tests.helpers import (
    add_table_file,
    assert_rows_equal,
    frame,
    capture_stage_metrics,
)

TEXTS_SCHEMA = "doc_id string, text string"

# Synthetic edge cases: null and duplicate IDs, duplicate rows, and null, blank or very short texts.
EDGE_CASE_ROWS = [
    ("missing", None),
    ("blank", " \r\n"),
    ("one", "00"),
    ("two", "00 8B"),
    ("whole", "00401000 00 8B ?? 00 8B FF 00 "),
    ("pooled", "FF 00 8B"),
    ("pooled", "FF 00 8B"),
    ("pooled", "00 00 00 00 00"),
    ("pooled", None),
    ("empty twice", ""),
    ("empty twice", None),
    (None, "C3 CC"),
    (None, "90 90 90 90"),
]
LONG_TEXT = " ".join(
    f"{position % 700:03X}" for position in range(MAX_SORTED_TEXT_BYTES // 3)
)


@pytest.mark.parametrize("orders", [(1, 2, 3, 4), (1,), (9, 2)])
def test_corpus_size_is_exact_for_edge_case_rows(spark, orders):
    expected = []
    for n in orders:
        occurrences = [
            (doc_id, term)
            for doc_id, text in EDGE_CASE_ROWS
            for term in brute_force.extract_terms(text, n)
        ]
        n_docs = len({doc_id for doc_id, _ in occurrences} - {None})
        n_terms = len({term for _, term in occurrences})
        expected.append((n, n_docs, len(occurrences), n_terms, n_terms / 256**n))
    assert_rows_equal(
        corpus_size(frame(spark, TEXTS_SCHEMA, EDGE_CASE_ROWS), orders), expected
    )


@pytest.mark.parametrize(
    "rows", [[], [("a", None), ("b", "no bytes")]], ids=["no rows", "no tokens"]
)
def test_corpus_size_without_terms_is_zero_for_all_ngram_orders(spark, rows):
    assert_rows_equal(
        corpus_size(frame(spark, TEXTS_SCHEMA, rows), (1, 3), ByteTokens()),
        [(1, 0, 0, 0, 0.0), (3, 0, 0, 0, 0.0)],
    )


def test_corpus_size_shuffles_at_most_one_ngram_order_per_stage(spark):
    tokens = [str(token) for token in random.Random(0).choices(range(1_000), k=4_000)]
    corpus_df = frame(
        spark,
        TEXTS_SCHEMA,
        [(str(start), " ".join(tokens[start::20])) for start in range(20)],
    )
    stages = capture_stage_metrics(
        spark, lambda: corpus_size(corpus_df, (1, 2, 3, 4)).collect()
    )
    assert 0 < max(stage.shuffled for stage in stages) <= len(tokens) + 20


@pytest.mark.parametrize("shards", [1, 3])
@pytest.mark.parametrize("any_size", ["small model", "large model"], indirect=True)
def test_frequency_maps_from_lists_and_rows_match_on_edge_cases(
    spark, any_size, shards
):
    corpus_df = frame(spark, TEXTS_SCHEMA, [*EDGE_CASE_ROWS, ("long", LONG_TEXT)])
    from_rows_df = frequency_maps(document_term_frequencies(corpus_df), shards=shards)
    from_lists_df = frequency_maps(
        document_term_frequencies(corpus_df, as_lists=True), shards=shards
    )
    assert from_lists_df.dtypes == from_rows_df.dtypes
    assert_rows_equal(from_lists_df, from_rows_df)
    assert {row.doc_id for row in from_lists_df.collect()} == {
        "one",
        "two",
        "whole",
        "pooled",
        "long",
        None,
    }


def test_frequency_maps_do_not_shuffle_terms_of_single_file_documents(spark, tmp_path):
    add_table_file(
        tmp_path,
        "byte_files",
        [(f"{i}.bytes", "data", None, "8B 00 ?? 00") for i in range(300)],
    )
    maps = []
    stages = capture_stage_metrics(
        spark,
        lambda: maps.extend(
            counting.term_frequency_maps(spark, str(tmp_path)).collect()
        ),
    )
    assert_rows_equal(maps, [(str(i), '{"00":2,"8B":1}', 2, 3) for i in range(300)])
    # Paths are shuffled to detect duplicate files, and IDs to detect multi-file documents.
    assert sum(stage.shuffled for stage in stages) <= 2 * 300
