"""Tests for the utilities shared by the operators."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gramsieve.llm.common import tokenizer, varints
from gramsieve.llm.common.linear import (
    SparseRows,
    fit_logistic,
    prior_log_odds,
    sigmoid,
)
from gramsieve.llm.common.sampling import sample_labelled
from gramsieve.llm.common.tasks import (
    slice_by_size,
    lengths_to_offsets,
    group_sorted_batches,
)
from gramsieve.llm.common.words import split_words
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    load_reference_tokenizer,
    make_document_rows,
    reference_token_ids,
    words_of,
)

TEXTS_STRATEGY = st.lists(
    st.text("aB1' .;#s\t\n\r\x0b\x1c\x85\xa0́Σİ漢<|>", max_size=30),
    min_size=1,
    max_size=6,
)
quick_settings = settings(max_examples=60, deadline=None, database=None)


def split(values, offsets):
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@quick_settings
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["skipped", *texts])[1:])
    assert split(words.to_pylist(), offsets) == [words_of(text) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = tokenizer.TokenEncoder(
        SimpleNamespace(value=load_reference_tokenizer(name).to_str()), end_id=7
    )

    def assert_matches_reference(texts):
        assert split(*encoder.encode(pa.array(texts))) == [
            reference_token_ids(text, 7, name) for text in texts
        ]

    assert_matches_reference([text or "" for text in EDGE_CASE_TEXTS])
    quick_settings(given(TEXTS_STRATEGY)(assert_matches_reference))()


@quick_settings
@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1, max_size=5), max_size=5)
)
def test_varint_encoding_round_trips(lists):
    offsets = lengths_to_offsets([len(values) for values in lists])
    flat = np.array([value for values in lists for value in values], np.int64)
    assert (
        split(*varints.decode_varints(varints.encode_varints(flat, offsets))) == lists
    )
    ascending = np.array(
        [value for values in lists for value in sorted(values)], np.int64
    )
    encoded = varints.encode_delta_varints(ascending, offsets)
    assert split(*varints.decode_delta_varints(encoded[1:])) == [
        sorted(values) for values in lists[1:]
    ]


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([10, 10, 500, 10]), 100)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [
        (key, sum(map(len, rows))) for key, rows in group_sorted_batches(batches, "key")
    ] == [(1, 2), (2, 3), (3, 1)]


def test_logistic_regression_recovers_weights_from_soft_labels():
    matrix = np.random.default_rng(0).normal(size=(500, 3)) * [1, 1, 0]
    model = fit_logistic(
        SparseRows.of_dense(matrix), sigmoid(matrix @ [2, -1, 0] + 0.5), penalty=1e-6
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.05)
    empty_model = fit_logistic(SparseRows.of_dense(matrix[:0]), np.zeros(0), penalty=1)
    assert empty_model.bias == prior_log_odds(np.zeros(0)) == 0


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, make_document_rows(["a"] * 300))
    labels_df = labels(
        spark, [(i, i % 2) for i in range(300)] + [(0, 1), (1, 1), (2, None), (None, 1)]
    )
    sample = sorted(
        collect_rows(sample_labelled(docs, labels_df, 20).select("doc_id", "label"))
    )
    assert len(sample) == 20 and all(label == doc_id % 2 for doc_id, label in sample)
    assert (
        sorted(
            collect_rows(
                sample_labelled(docs, labels_df.repartition(5), 20).select(
                    "doc_id", "label"
                )
            )
        )
        == sample
    )
    assert sample_labelled(docs, labels_df, 1000).count() == 299
