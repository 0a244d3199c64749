"""Test the voters (labelling functions), the label model and the classifier trained on it. All toxic text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from gramsieve.llm.filtering.cues import Cues
from gramsieve.llm.filtering.label_model import fit_label_model
from gramsieve.llm.filtering.toxicity import fit_toxicity
from gramsieve.llm.filtering.voters import ENGLISH_VOTERS, LexiconVoter, VoterEnsemble
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    labels,
    prose,
    make_document_rows,
)

OUT_OF_VOCABULARY_WORDS = ("xorbak", "xorbel", "xorbun", "wuzzit")
EMPTY_LOOKUP = np.zeros(0, np.int64), np.zeros(0)


def test_voters_match_expected_texts_and_reject_invalid_entries():
    ensemble = VoterEnsemble(ENGLISH_VOTERS)
    expected = {
        "": set(),
        "A classic from Scunthorpe, by a shipping firm": set(),
        f"{prose(0, 200)},“IDIOTS”": {"stupidity"},
        "you are a moron.Loser!": {
            "stupidity",
            "contempt",
            "repeated abuse",
            "dense abuse",
            "name-calling",
        },
        "I will hurt you, so shut up": {"threat", "dismissal"},
        "Thanks, and please come again": {"courtesy"},
    }
    texts = pa.array(["skipped idiot", *expected])[1:]
    for vote_mask, voter_names in zip(
        ensemble.ballots(texts, Cues.of(texts)), expected.values()
    ):
        assert {
            voter.name
            for bit, voter in enumerate(ensemble.voters)
            if vote_mask >> bit & 1
        } == voter_names
    for invalid_entry in ("Upper", "two words", "ab*", "it's"):
        with pytest.raises(ValueError):
            LexiconVoter("never matches", [invalid_entry])


@pytest.fixture(scope="module")
def election(spark):
    """Return ground-truth labels and votes from five simulated voters; the fifth mostly copies the low-accuracy fourth."""
    rng = np.random.default_rng(0)
    is_toxic = rng.random(20_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.4, 0.4], [0.01, 0.03, 0.05, 0.2, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes[:, 4] = np.where(rng.random(20_000) < 0.9, votes[:, 3], votes[:, 4])
    vote_masks = votes @ (1 << np.arange(5))
    return (
        is_toxic,
        votes,
        vote_masks,
        spark.createDataFrame(pa.table({"ballot": vote_masks})),
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels(election):
    is_toxic, votes, vote_masks, votes_df = election
    model = fit_label_model(votes_df, np.ones(5, bool), *EMPTY_LOOKUP)
    assert model.accuracies == pytest.approx(
        [is_toxic[voted].mean() for voted in votes.T], abs=0.06
    )
    assert (
        model.correlations[:, 3, 4].min() > 0.8
        and np.abs(model.correlations[:, 0, 1]).max() < 0.15
    )
    assert (
        np.mean((model.posterior(vote_masks) >= 0.5) == is_toxic)
        > np.mean((votes.sum(axis=1) >= 2) == is_toxic) + 0.1
    )


def test_distributed_label_model_fit_matches_local_fit(election):
    is_toxic, _, vote_masks, votes_df = election
    labelled_votes = vote_masks[:2000], is_toxic[:2000] * 1.0
    local_model, distributed_model = (
        fit_label_model(votes_df, np.ones(5, bool), *labelled_votes, max_local)
        for max_local in (100, 0)
    )
    assert distributed_model.posterior(np.arange(32)) == pytest.approx(
        local_model.posterior(np.arange(32))
    )


def test_classifies_held_out_documents_with_out_of_vocabulary_words_and_edge_cases(
    spark,
):
    texts = [
        (
            make_toxic_text(i)
            if i % 10 == 0
            else (
                make_toxic_text(i, OUT_OF_VOCABULARY_WORDS) if i % 10 == 1 else prose(i)
            )
        )
        for i in range(500)
    ]
    near_duplicates = [f"{make_toxic_text(7)} zebra zebra {i}" for i in range(40)]
    text_with_toxic_suffix = f"{prose(1, 20_000)} {make_toxic_text(1)}"
    rows = make_document_rows(
        [*texts, *near_duplicates, text_with_toxic_suffix, f"{prose(2)} zebra zebra"]
    )
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, clashing=True)
    label_rows = (
        [(i, int(i % 10 < 2)) for i in range(250)]
        + [(i, 1) for i in range(500, 540)]
        + [(9100, 0), (9000, None)]
    )
    model = fit_toxicity(docs_df, labels(spark, label_rows))

    scored_rows = model.score(docs_df).collect()
    toxic_ids = {i for i in range(541) if i % 10 < 2 or i >= 500}
    expected = [(row[0], int(row[0] in toxic_ids)) for row in rows + EDGE_CASE_ROWS]
    assert_rows_equal([(row.doc_id, row.predicted) for row in scored_rows], expected)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    non_toxic_rows = [
        (row[0], "own") for row in rows + EDGE_CASE_ROWS if row[0] not in toxic_ids
    ]
    assert_rows_equal(model.keep(docs_df).select("doc_id", "score"), non_toxic_rows)


def test_classifier_learns_out_of_vocabulary_word_without_labels(spark):
    texts = [
        f"{make_toxic_text(i)} grobnik" if i % 5 == 0 else prose(i) for i in range(200)
    ]
    model = fit_toxicity(documents(spark, make_document_rows(texts)))
    held_out_df = documents(
        spark,
        make_document_rows(
            [prose(999), f"{prose(999)} grobnik grobnik grobnik", make_toxic_text(999)]
        ),
    )
    clean_score, oov_score, toxic_score = (
        row.score for row in model.score(held_out_df).orderBy("doc_id").collect()
    )
    assert 2 * clean_score < oov_score and clean_score < 0.1 and toxic_score > 0.9


def test_all_predictive_words_get_votes_and_weights_in_large_vocabulary(spark):
    toxic_words = [f"{i:04}x" for i in range(1200)]
    texts = [
        " ".join(np.random.default_rng(i).permutation(toxic_words * 3))
        for i in range(10)
    ]
    docs_df = documents(
        spark, make_document_rows(texts + [prose(i, 4000) for i in range(30)])
    )
    model = fit_toxicity(docs_df, labels(spark, [(i, int(i < 10)) for i in range(40)]))
    assert set(toxic_words) <= set(model.features.panel.cues.to_pylist())
    weights = dict(zip(model.features.cues.to_pylist(), model.classifier.weights))
    assert all(weights[word] > 0 for word in toxic_words)


def test_empty_input(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
