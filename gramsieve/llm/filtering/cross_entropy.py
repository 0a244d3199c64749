"""Score documents by cross-entropy difference (Moore and Lewis, 2010) between target and background language models.

The two models share the same vocabulary, order and smoothing, and the background counts are scaled to the size of
the target. Both count every n-gram of every document. Each model uses the recursion

    P(word | history) = (count(history, word) + prior_weight * P(word | shorter history))
                        / (count(history) + prior_weight)

with a uniform distribution over all symbols as the base case. Scoring is leave-one-out: a document's own counts are
subtracted, since a model would otherwise favour its training documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import (
    list_array,
    map_text_batches,
    get_num_partitions,
    lengths_to_parent_indices,
    concat_ranges,
)
from gramsieve.llm.common.varints import encode_varints, decode_varints
from gramsieve.llm.common.words import Words
from gramsieve.llm.filtering.ngram_counts import (
    CORPORA,
    PART_SCHEMA,
    NgramKeySpace,
    compute_corpus_totals,
)
from gramsieve.llm.filtering.vocabulary import Vocabulary
from gramsieve.plans.staging import stage_table

BLOCK_BYTES = 3 * 1024 * 1024

_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_BLOCKS_PER_SHARD = 3
# Codes up to the last common word are global symbol ids; higher codes refer to the block's own ``other_words``.
_BLOCK_SCHEMA = "docs array<struct<doc_id bigint, target boolean, background boolean, codes binary>>, other_words array<string>"
_BLOCK_COUNTS_SCHEMA = f"block bigint, other_symbols binary, parts array<struct<{PART_SCHEMA}>>, n_target bigint, n_background bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def cross_entropy_difference(
    docs_df: DataFrame,
    target: DataFrame | Column,
    order: int = 2,
    prior_weight: float = 500.0,
    common_share: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_tokens, target_loss, background_loss, score`` per row; lower scores are closer to the target.

    ``docs_df`` is the background corpus. ``target`` is a separate DataFrame of texts or a predicate on ``docs_df``.
    Tokens are the lowercased words plus an end marker; a null or empty text has only the end marker. Losses are in
    nats per token, and ``score`` is their difference. Duplicate rows are all counted, null ids are preserved, and an
    empty target gives every row a score of zero. ``block_bytes`` limits the amount of text processed at once and does
    not affect the result.

    The shared vocabulary contains the words that occur at least twice in the target; all others map to one unknown
    token. Words with a relative frequency of at least ``common_share`` in the target are broadcast, and the rest are
    joined to each block's distinct words, so this threshold does not affect the result either. An n-gram key must fit
    in 63 bits, which allows three billion words at order 2 and two million at order 3; a larger vocabulary raises
    ``ValueError``.
    """
    if prior_weight <= 0 or common_share <= 0:
        raise ValueError("prior_weight and common_share must be above 0")
    corpus_df = _union_corpora(docs_df, target)
    vocabulary = Vocabulary.of(corpus_df.filter("target"), common_share)
    n_bytes = corpus_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 2 ** (n_bytes // (_BLOCKS_PER_SHARD * block_bytes)).bit_length()
    key_space = NgramKeySpace(_FIRST_WORD - 1 + vocabulary.size, order, n_shards)
    n_common = len(vocabulary.common)

    def group_by_block(df: DataFrame):
        # Aliasing creates a new column, so two DataFrames with shared lineage can be cogrouped without ambiguity.
        df = df.withColumn("block", F.col("block").alias("block"))
        return df.repartition(get_num_partitions(df), "block").groupBy("block")

    encode = partial(
        _encode_block,
        common=docs_df.sparkSession.sparkContext.broadcast(vocabulary.common),
    )
    blocks_df = map_text_batches(
        corpus_df, encode, _BLOCK_SCHEMA, block_bytes
    ).withColumn("block", F.monotonically_increasing_id())
    blocks_df = stage_table(blocks_df, "blocks")
    other_words_df = blocks_df.select(
        "block", F.posexplode("other_words").alias("place", "word")
    )
    # Force a sort-merge join: Catalyst greatly underestimates the exploded side, which must not be broadcast.
    rare_words_df = other_words_df.join(vocabulary.rare.hint("merge"), "word").drop(
        "word"
    )
    cogrouped = group_by_block(blocks_df.select("block", "docs")).cogroup(
        group_by_block(rare_words_df)
    )
    counts_df = cogrouped.applyInArrow(
        lambda block, rare: _count_block_ngrams(block, rare, n_common, key_space),
        _BLOCK_COUNTS_SCHEMA,
    )
    counts_df = stage_table(counts_df, "counted")
    corpus_sizes = tuple(
        size or 0
        for size in counts_df.agg(F.sum("n_target"), F.sum("n_background")).first()
    )
    totals_df = compute_corpus_totals(counts_df.select("block", F.inline("parts")))

    model_params = _LanguageModelParams(key_space, n_common, corpus_sizes, prior_weight)
    symbols_df = counts_df.select("block", "other_symbols")
    blocks_with_symbols_df = blocks_df.select("block", "docs").unionByName(
        symbols_df, allowMissingColumns=True
    )
    cogrouped = group_by_block(blocks_with_symbols_df).cogroup(
        group_by_block(totals_df)
    )
    losses_df = cogrouped.applyInArrow(
        lambda block, counts: model_params.score_block(block, counts), _SCORES_SCHEMA
    )
    return losses_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


@dataclass(frozen=True)
class _LanguageModelParams:
    """Parameters of both language models, excluding n-gram counts; ``sizes`` holds each corpus's token count."""

    space: NgramKeySpace
    n_common: int
    sizes: tuple[int, int]
    prior_weight: float

    def score_block(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        docs = pa.RecordBatch.from_struct_array(block["docs"].drop_null()[0].values)
        codes, offsets = decode_varints(docs["codes"])
        other_symbols, _ = decode_varints(
            block["other_symbols"].drop_null().combine_chunks()
        )
        symbols = np.append(np.arange(_FIRST_WORD + self.n_common), other_symbols)[
            codes
        ]
        lengths = np.diff(offsets)
        previous = _previous_positions(offsets)
        doc_indices = lengths_to_parent_indices(lengths)
        positions = concat_ranges(0, lengths)
        distinct_keys, ngram_ids_by_order = np.unique(
            self.space.keys(symbols, previous), return_inverse=True
        )
        doc_counts_by_order = [
            _occurrence_counts(doc_indices * len(distinct_keys) + ngram_ids)
            for ngram_ids in ngram_ids_by_order
        ]

        columns = {"doc_id": docs["doc_id"], "n_tokens": lengths}
        totals = totals.sort_by("shard")
        for corpus, size in zip(CORPORA, self.sizes):
            counts, _ = decode_varints(totals[corpus].combine_chunks())
            is_member = docs[corpus].to_numpy(zero_copy_only=False)[doc_indices]
            scale = self.sizes[0] / max(size, 1)
            probs = 1 / self.space.n_symbols
            history_counts = size - is_member * lengths[doc_indices]
            for history_length, (ngram_ids, doc_counts) in enumerate(
                zip(ngram_ids_by_order, doc_counts_by_order)
            ):
                loo_counts = counts[ngram_ids] - is_member * doc_counts
                smoothed = (scale * loo_counts + self.prior_weight * probs) / (
                    scale * history_counts + self.prior_weight
                )
                # A history cannot extend past the document's start marker.
                probs = np.where(history_length <= positions + 1, smoothed, probs)
                history_counts = loo_counts[previous]
            columns[f"{corpus}_loss"] = (
                -np.add.reduceat(np.log(probs), offsets[:-1]) / lengths
            )
        return pa.table(columns).filter(docs["background"])


def _union_corpora(docs_df: DataFrame, target: DataFrame | Column) -> DataFrame:
    def add_corpus_flags(
        df: DataFrame, doc_id: Column, in_target: Column, in_background: bool
    ) -> DataFrame:
        flags = [
            in_target.eqNullSafe(True).alias("target"),
            F.lit(in_background).alias("background"),
        ]
        return df.select(doc_id.cast("bigint").alias("doc_id"), "text", *flags)

    if isinstance(target, Column):
        return add_corpus_flags(docs_df, F.col("doc_id"), target, True)
    return add_corpus_flags(docs_df, F.col("doc_id"), F.lit(False), True).union(
        add_corpus_flags(target, F.lit(None), F.lit(True), False)
    )


def _encode_block(rows: pa.RecordBatch, common: Broadcast) -> pa.RecordBatch:
    words = Words.of(pc.utf8_lower(rows["text"]))
    common_indices = (
        pc.index_in(words.vocabulary, common.value).fill_null(-1).to_numpy()
    )
    is_other = common_indices < 0
    vocab_codes = _FIRST_WORD + np.where(
        is_other, len(common.value) + np.cumsum(is_other) - 1, common_indices
    )
    codes = np.insert(vocab_codes[words.codes], words.offsets[1:], _END)
    offsets = words.offsets + np.arange(len(words.offsets))
    docs = rows.drop_columns("text").append_column(
        "codes", encode_varints(codes, offsets)
    )
    columns = {
        "docs": docs.to_struct_array(),
        "other_words": words.vocabulary.filter(is_other),
    }
    return pa.record_batch(
        {name: list_array(values, [0, len(values)]) for name, values in columns.items()}
    )


def _count_block_ngrams(
    block: pa.Table, rare_words: pa.Table, n_common: int, key_space: NgramKeySpace
) -> pa.Table:
    docs = pa.RecordBatch.from_struct_array(block["docs"][0].values)
    codes, offsets = decode_varints(docs["codes"])
    first_other_code = _FIRST_WORD + n_common
    other_symbols = np.full(max(codes.max() + 1 - first_other_code, 0), _UNKNOWN)
    other_symbols[rare_words["place"].to_numpy()] = (
        _FIRST_WORD + rare_words["number"].to_numpy()
    )
    symbols = np.append(np.arange(first_other_code), other_symbols)[codes]
    corpus_masks = [
        np.repeat(docs[corpus].to_numpy(zero_copy_only=False), np.diff(offsets))
        for corpus in CORPORA
    ]
    parts = key_space.parts(
        key_space.keys(symbols, _previous_positions(offsets)), corpus_masks
    )
    columns = {
        "block": block["block"],
        "other_symbols": encode_varints(
            other_symbols, np.array([0, len(other_symbols)])
        ),
        "parts": list_array(parts.to_struct_array(), [0, len(parts)]),
    }
    return pa.table(
        columns
        | {f"n_{corpus}": [mask.sum()] for corpus, mask in zip(CORPORA, corpus_masks)}
    )


def _previous_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each token's predecessor, wrapping around within each document.

    The end marker doubles as the start marker, so every n-gram is also a history.
    """
    previous = np.arange(offsets[-1]) - 1
    previous[offsets[:-1]] = offsets[1:] - 1
    return previous


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
