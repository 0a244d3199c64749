"""Toxicity scoring with weak supervision (Ratner et al., 2017).

1. The supplied voters (labelling functions) are extended with lexicons mined from labelled examples, which cover
   languages that have no hand-written lexicon.
2. All voters are applied to every document, and a label model learns their accuracies and correlations from the votes.
3. A linear classifier over cues is trained on the label model's posteriors for a sample of the corpus. This lets it
   generalise to words that merely co-occur with those the voters match.

Scoring is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.linear import LinearModel, SparseRows, fit_logistic, sigmoid
from gramsieve.llm.common.sampling import (
    deduplicate_by_doc_id,
    sample_documents,
    sample_labelled,
)
from gramsieve.llm.common.tasks import apply_text_udf, list_array
from gramsieve.llm.filtering.cue_mining import Sample, MinedCue
from gramsieve.llm.filtering.cues import STEM_WILDCARD, Cues
from gramsieve.llm.filtering.label_model import (
    LabelModel,
    fit_label_model,
    ballots_to_vote_matrix,
)
from gramsieve.llm.filtering.voters import (
    ENGLISH_VOTERS,
    LexiconVoter,
    VoterEnsemble,
    Voter,
)

THRESHOLD = 0.5

_HIGH_PRECISION_TOXIC_SHARE = 0.6
_L2_PENALTY = 0.2


@dataclass(frozen=True)
class ToxicityFeaturizer:
    """Extracts classifier features from a text: counts of ``cues``, number of toxic votes and length."""

    panel: VoterEnsemble
    cues: pa.Array

    def of(self, texts: pa.Array) -> SparseRows:
        """Return one sparse feature row per text."""
        text_cues = Cues.of(texts)
        says_toxic = self.panel.says_toxic
        counts = text_cues.count(self.cues)
        n_toxic_votes = (
            ballots_to_vote_matrix(
                self.panel.ballots(texts, text_cues), len(says_toxic)
            )
            @ says_toxic
        )
        # Scale down the length feature so that it has little influence unless the data supports it.
        dense_features = np.column_stack(
            [np.log1p(n_toxic_votes), np.log1p(text_cues.words.lengths) / 4]
        )
        row_ends = np.repeat(counts.offsets[1:], 2)
        columns = np.insert(
            counts.columns,
            row_ends,
            np.tile([len(self.cues), len(self.cues) + 1], len(texts)),
        )
        values = np.insert(np.log1p(counts.values), row_ends, dense_features.ravel())
        return SparseRows(counts.lengths + 2, columns, values, len(self.cues) + 2)

    def of_sample(self, sample: Sample) -> SparseRows:
        """Return one sparse feature row per sampled document, computed on the executors."""

        def featurize(texts: pa.Array) -> pa.Array:
            rows = self.of(texts)
            return list_array(
                pa.StructArray.from_arrays(
                    [rows.columns, rows.values], ["at", "value"]
                ),
                rows.offsets,
            )

        feature_lists = sample.collect(
            apply_text_udf(
                sample.rows.sparkSession,
                featurize,
                "array<struct<at bigint, value double>>",
            )
        )
        columns, values = (
            field.to_numpy() for field in feature_lists.flatten().flatten()
        )
        return SparseRows(
            feature_lists.value_lengths().to_numpy(),
            columns,
            values,
            len(self.cues) + 2,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores each row using only its full text. Null and empty texts are treated as having no cues."""

    label_model: LabelModel
    features: ToxicityFeaturizer
    classifier: LinearModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability of toxicity) and ``predicted`` (0 or 1), overwriting them if present."""
        score = self._score(docs)
        return docs.withColumns(
            {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows not predicted to be toxic, preserving the input schema."""
        return docs.filter(self._score(docs) < THRESHOLD)

    def _score(self, docs: DataFrame) -> Column:
        return apply_text_udf(docs.sparkSession, self._score_texts, "double")

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.classifier.log_odds(self.features.of(texts))))


def fit_toxicity(
    corpus: DataFrame,
    labels: DataFrame | None = None,
    labelled_docs: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    max_labelled: int = 10_000,
    max_unlabelled: int = 10_000,
) -> ToxicityModel:
    """Fit the label model on all of ``corpus`` and the classifier on up to ``max_unlabelled`` of its documents.

    ``labels`` (``doc_id, label``) optionally marks some of ``labelled_docs`` (default: the corpus) as toxic (1) or
    harmless (0). Up to ``max_labelled`` of these are used to mine predictive cues, anchor the label model and extend
    the classifier's training sample. With no documents and no labels, every score is 0.5.
    """
    if not voters:
        raise ValueError("Need at least one voter")
    labelled_docs = corpus if labelled_docs is None else labelled_docs
    sample = _draw_training_sample(
        corpus, labels, labelled_docs, max_labelled, max_unlabelled
    )
    ensemble = VoterEnsemble(
        [*voters, *_build_mined_voters(sample.telling_cues(sample.labels))]
    )

    ballot_col = apply_text_udf(
        corpus.sparkSession,
        lambda texts: pa.array(ensemble.ballots(texts, Cues.of(texts))),
        "bigint",
    )
    sample_ballots = sample.collect(ballot_col).to_numpy()
    is_labelled = ~np.isnan(sample.labels)
    labelled_examples = sample_ballots[is_labelled], sample.labels[is_labelled]
    label_model = fit_label_model(
        corpus.select(ballot_col.alias("ballot")),
        ensemble.says_toxic,
        *labelled_examples,
    )

    posteriors = np.where(
        is_labelled, sample.labels, label_model.posterior(sample_ballots)
    )
    cues = {mined.cue for mined in sample.telling_cues(posteriors)}.union(
        ensemble.cues.to_pylist()
    )
    featurizer = ToxicityFeaturizer(ensemble, pa.array(sorted(cues), pa.string()))
    classifier = fit_logistic(
        featurizer.of_sample(sample), posteriors, _L2_PENALTY, sample.weights
    )
    return ToxicityModel(label_model, featurizer, classifier)


def _draw_training_sample(
    corpus: DataFrame,
    labels: DataFrame | None,
    labelled_docs: DataFrame,
    max_labelled: int,
    max_unlabelled: int,
) -> Sample:
    rows = sample_documents(corpus.select("doc_id", "text"), max_unlabelled).withColumn(
        "label", F.lit(None)
    )
    if labels is not None:
        rows = rows.unionByName(
            sample_labelled(
                labelled_docs.select("doc_id", "text"), labels, max_labelled
            )
        )
    label = F.col("label").cast("double")
    labelled_first = rows.select(
        F.col("doc_id").cast("bigint"),
        label.isNull().alias("unlabelled"),
        label,
        "text",
    )
    return Sample.of(deduplicate_by_doc_id(labelled_first).drop("unlabelled"))


def _build_mined_voters(mined_cues: Sequence[MinedCue]) -> list[LexiconVoter]:
    """Build lexicon voters from mined cues, separately for words and stems.

    The voters check for dense use of any cues, dense use of high-precision cues, and any use of a high-precision cue.
    """
    voters = []
    for kind, is_stem in (("words", False), ("stems", True)):
        toxic_shares = {
            mined.cue: mined.toxic_share
            for mined in mined_cues
            if mined.cue.endswith(STEM_WILDCARD) == is_stem
        }
        high_precision_cues = [
            cue
            for cue, share in toxic_shares.items()
            if share >= _HIGH_PRECISION_TOXIC_SHARE
        ]
        voters += [
            LexiconVoter(
                f"dense mined {kind}", list(toxic_shares), min_hits=2, min_share=0.01
            ),
            LexiconVoter(
                f"dense sure {kind}", high_precision_cues, min_hits=2, min_share=0.01
            ),
            LexiconVoter(f"sure {kind}", high_precision_cues),
        ]
    return [voter for voter in voters if voter.cues]
