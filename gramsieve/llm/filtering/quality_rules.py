"""Quality filtering with two fixed checks followed by gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents. Inference is a single pass with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gramsieve.llm.common.sampling import deduplicate_by_doc_id, sample_labelled
from gramsieve.llm.common.tasks import apply_text_udf, list_array, lists_to_matrix
from gramsieve.llm.filtering.boosted_trees import BoostingConfig, Forest, fit_forest
from gramsieve.llm.filtering.text_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    compute_text_statistics,
)

# The score is non-increasing in features marked -1 and non-decreasing in features marked 1.
MONOTONE_CONSTRAINTS = MappingProxyType(
    {
        "symbol_share": -1,
        "punctuation_share": -1,
        "upper_case_word_share": -1,
        "top_word_share": -1,
        "stutter_share": -1,
        "repeat_word_share": -1,
        "dup_line_share": -1,
        "lettered_word_share": 1,
    }
)

_RESULT_COLUMN_TYPES = dict.fromkeys(COUNT_COLUMNS, "bigint") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "quality_score": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents that pass the base checks and have a ``quality_score`` of at least ``threshold``.

    A document fails the base checks if it has fewer than ``min_words`` words (including null and empty texts) or if
    more than ``max_repeat_percent`` of its words are in repeated windows. Each row is evaluated on its text alone,
    so null ids, duplicate ids and duplicate rows need no special handling.
    """

    forest: Forest
    min_words: int = 10
    max_repeat_percent: int = 20
    threshold: float = 0.5

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``quality_score``, overwriting them if present."""
        result = self._verdict(docs)
        return docs.withColumns({name: result[name] for name in _RESULT_COLUMN_TYPES})

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, preserving the input schema."""
        return docs.filter(self._verdict(docs)["kept"])

    def _verdict(self, docs: DataFrame) -> Column:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items()
        )
        return apply_text_udf(docs.sparkSession, self._assess_texts, schema)

    def _assess_texts(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        n_words = statistics.counts["n_words"]
        n_repeat_words = statistics.counts["n_repeat_words"]
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        scores = self.forest.probabilities(statistics.features)
        keep_mask = ~base_failed & (scores >= self.threshold)
        return pa.StructArray.from_arrays(
            [*statistics.counts.values(), base_failed, keep_mask, scores],
            list(_RESULT_COLUMN_TYPES),
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityRules:
    """Learn from up to ``max_labelled`` documents that ``labels`` (``doc_id, label``) marks good (1) or bad (0).

    Only their statistics are collected. Without any, every score is one half and the base checks decide.
    """
    if unknown := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"No such features: {', '.join(sorted(unknown))}")
    features = apply_text_udf(
        docs.sparkSession, _extract_feature_lists, "array<double>"
    ).alias("features")
    examples = sample_labelled(docs, labels, max_labelled).select(
        "doc_id", "label", features
    )
    table = deduplicate_by_doc_id(examples).toArrow().sort_by("doc_id")
    constraint_signs = np.array(
        [monotone_constraints.get(name, 0) for name in FEATURES]
    )
    feature_matrix = lists_to_matrix(table["features"], len(FEATURES))
    return QualityRules(
        fit_forest(
            feature_matrix, table["label"].to_numpy(), constraint_signs, boosting
        )
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        compute_text_statistics(texts).features.ravel(),
        np.arange(len(texts) + 1) * len(FEATURES),
    )
