"""Tests for text statistics, boosted trees and the quality rules built on them."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gramsieve.llm.filtering.boosted_trees import BoostingConfig, fit_forest
from gramsieve.llm.filtering.quality_rules import fit_quality_rules
from gramsieve.llm.filtering.text_statistics import (
    COUNT_COLUMNS,
    compute_text_statistics,
)
from tests.helpers import assert_rows_equal, get_final_plan, frame
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    labels,
    prose,
    make_document_rows,
    words_of,
)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text):
    n_words, *_, n_repeat_words = reference_counts(text)
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é\n", "\n", "#\r"]), max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    assert list(zip(*compute_text_statistics(pa.array(texts)).counts.values())) == [
        reference_counts(text) for text in texts
    ]


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    y_true = (
        np.sin(9 * features[:, 0]) + 3 * features[:, 0] - np.sin(9 * features[:, 1])
        > 3 * features[:, 1]
    )
    constrained, unconstrained = (
        fit_forest(features, y_true * 1.0, np.array(signs), BoostingConfig())
        for signs in ([1, -1, 0], [0, 0, 0])
    )
    assert np.mean((unconstrained.probabilities(features) >= 0.5) == y_true) > 0.93
    assert np.mean((constrained.probabilities(features) >= 0.5) == y_true) > 0.75

    def compute_probability_deltas(forest, feature):
        grid = np.repeat(features[:40, None], 50, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 50)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(40, 50))

    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert compute_probability_deltas(unconstrained, 0).min() < -0.01


def test_filters_held_out_corrupted_text_and_assesses_every_edge_case(spark):
    rows = make_document_rows(
        [make_corrupted_text(i) if i % 4 == 0 else prose(i) for i in range(240)]
    )
    docs = documents(spark, rows + EDGE_CASE_ROWS, clashing=True)
    rules = fit_quality_rules(
        docs,
        labels(
            spark, [(i, int(i % 4 > 0)) for i in range(120)] + [(9100, 1), (9000, 0)]
        ),
    )
    assessed_rows = rules.assess(docs).collect()

    assert len(assessed_rows) == len(rows + EDGE_CASE_ROWS)
    for row in assessed_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        assert row.base_failed == fails_base_rules(row.text) and not (
            row.base_failed and row.kept
        )
        assert row.doc_id not in range(240) or row.kept == (row.doc_id % 4 > 0)
    filtered_df = rules.keep(docs)
    assert filtered_df.schema == docs.schema
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"),
        [(row.doc_id, "own") for row in assessed_rows if row.kept],
    )

    plan = get_final_plan(rules.assess(frame(spark, DOCUMENTS_SCHEMA, rows)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_falls_back_to_base_rules_without_labels(spark):
    rules = fit_quality_rules(documents(spark, []), labels(spark, []))
    assert rules.assess(documents(spark, [])).collect() == []
    assert_rows_equal(
        rules.keep(
            documents(spark, make_document_rows([make_corrupted_text(1), "short"]))
        ).select("doc_id"),
        [(0,)],
    )
