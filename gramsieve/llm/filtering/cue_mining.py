"""Mine cues that distinguish toxic from non-toxic documents in a staged sample."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import (
    SLICE_BYTES,
    apply_text_udf,
    list_array,
    map_text_batches,
    lengths_to_parent_indices,
)
from gramsieve.llm.common.words import Words, hash_strings
from gramsieve.llm.filtering.cues import Cues
from gramsieve.plans.staging import stage_table

_MIN_LOG_LIKELIHOOD_RATIO = 15.0
_MIN_TOXIC_SHARE = 0.3
# A cue needs support from at least two documents, and its count per document is capped.
_MIN_TOXIC_WEIGHT = 1.5
_MAX_USES = 5
_SHINGLE_WORDS = 5
# Each odd multiplier defines a different hash function for combining word hashes into a shingle hash.
_MINHASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class MinedCue(NamedTuple):
    """A cue, the fraction of its occurrences in toxic rows, and its log-likelihood ratio against independence."""

    cue: str
    toxic_share: float
    evidence: float


@dataclass(frozen=True)
class Sample:
    """``rows`` has ``doc_id, label, text``. The arrays have an entry for each row, by ascending ``ids``.

    ``labels`` is NaN where unknown. Near copies share a weight of one between them, or every word of a much-copied
    toxic document would look toxic.
    """

    rows: DataFrame
    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> "Sample":
        """Stage a bounded number of rows with unique ids and compute their near-duplicate weights."""
        rows = stage_table(rows, "sample")
        signature = apply_text_udf(
            rows.sparkSession, _compute_minhashes, "array<bigint>"
        ).alias("sketch")
        size = F.zeroifnull(F.octet_length("text")).alias("size")
        table = (
            rows.select("doc_id", "label", size, signature).toArrow().sort_by("doc_id")
        )
        duplicate_counts = np.ones(len(table))
        for hashes in (
            table["sketch"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_MINHASH_MULTIPLIERS))
            .T
        ):
            _, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            duplicate_counts = np.maximum(duplicate_counts, counts[inverse])
        return cls(
            rows,
            table["doc_id"].to_numpy(),
            table["label"].to_numpy(),
            1 / duplicate_counts,
            table["size"].to_numpy(),
        )

    def collect(self, column: Column) -> pa.Array:
        """Evaluate ``column`` for each row and collect the results in ``ids`` order."""
        return (
            self.rows.select("doc_id", column.alias("value"))
            .toArrow()
            .sort_by("doc_id")["value"]
            .combine_chunks()
        )

    def telling_cues(self, toxic_probs: np.ndarray) -> list[MinedCue]:
        """Return the cues significantly overrepresented in toxic rows, given each row's toxicity probability or NaN."""
        is_known = ~np.isnan(toxic_probs)
        weights = self.weights[is_known] * [
            toxic_probs[is_known],
            1 - toxic_probs[is_known],
        ]
        toxic_bytes, harmless_bytes = weights @ self.sizes[is_known]
        if not toxic_bytes or not harmless_bytes:
            return []
        count_cues = partial(
            _aggregate_cue_counts, ids=self.ids[is_known], weights=weights
        )
        schema = "cue string, toxic double, harmless double, n_toxic_docs double"
        counts_df = (
            map_text_batches(self.rows, count_cues, schema, 2 * SLICE_BYTES)
            .groupBy("cue")
            .sum()
        )
        toxic_count, harmless_count, n_toxic_docs = (
            F.col(name) for name in counts_df.columns[1:]
        )

        def compute_llr_term(observed: Column, n_bytes: float) -> Column:
            expected = (toxic_count + harmless_count) * float(
                n_bytes / (toxic_bytes + harmless_bytes)
            )
            return F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))

        llr = compute_llr_term(toxic_count, toxic_bytes) + compute_llr_term(
            harmless_count, harmless_bytes
        )
        toxic_share = F.try_divide(toxic_count, toxic_count + harmless_count)
        base_rate = float(toxic_bytes / (toxic_bytes + harmless_bytes))
        significant_df = (
            counts_df.filter(n_toxic_docs >= _MIN_TOXIC_WEIGHT)
            .select(
                "cue",
                F.round(toxic_share, 6).alias("toxic_share"),
                F.round(llr, 6).alias("evidence"),
            )
            .filter(
                (F.col("toxic_share") > max(_MIN_TOXIC_SHARE, base_rate))
                & (F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
            )
        )
        return [
            MinedCue(*row)
            for row in significant_df.orderBy(F.desc("evidence"), "cue").collect()
        ]


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute a MinHash signature per text. Shingles are truncated at the end of a text, so short texts get one too."""
    words = Words.of(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    has_words = words.lengths > 0
    has_next = np.append(words.owners[1:] == words.owners[:-1], False)[
        : len(word_hashes)
    ]
    signatures = np.zeros((len(texts), len(_MINHASH_MULTIPLIERS)), np.uint64)
    for hash_index, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        shingles = np.zeros_like(word_hashes)
        for _ in range(_SHINGLE_WORDS):
            shingles = (np.roll(shingles, -1) * has_next + word_hashes) * np.uint64(
                multiplier
            )
        signatures[has_words, hash_index] = np.minimum.reduceat(
            shingles, words.offsets[:-1][has_words]
        )
    return list_array(
        signatures.view(np.int64).ravel(),
        np.arange(len(texts) + 1) * len(_MINHASH_MULTIPLIERS),
    )


def _aggregate_cue_counts(
    rows: pa.RecordBatch, ids: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    rows = rows.filter(np.isin(rows["doc_id"], ids))
    cues = Cues.of(rows["text"])
    distinct_cues = cues.distinct()
    counts = cues.count(distinct_cues)
    toxic_weights, harmless_weights = weights[
        :,
        np.searchsorted(ids, rows["doc_id"])[lengths_to_parent_indices(counts.lengths)],
    ]
    capped_counts = np.minimum(counts.values, _MAX_USES)
    weighted_counts = {
        "toxic": capped_counts * toxic_weights,
        "harmless": capped_counts * harmless_weights,
        "n_toxic_docs": toxic_weights,
    }
    sums = {
        name: np.bincount(counts.columns, values, len(distinct_cues)).astype(float)
        for name, values in weighted_counts.items()
    }
    return pa.record_batch({"cue": distinct_cues, **sums})
