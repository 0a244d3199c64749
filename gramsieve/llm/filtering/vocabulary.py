"""Assign contiguous ids to all words that occur at least twice in a corpus, with no cap on vocabulary size."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import SLICE_BYTES, map_text_batches
from gramsieve.llm.common.words import split_words
from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.staging import stage_table

_MIN_WORD_COUNT = 2


@dataclass(frozen=True)
class Vocabulary:
    """``size`` words with zero-based ids: ``common`` by descending frequency, then ``rare`` (``word, number``)."""

    common: pa.Array
    rare: DataFrame
    size: int

    @classmethod
    def of(cls, texts: DataFrame, common_share: float) -> "Vocabulary":
        """Build the vocabulary of ``texts``.

        A word is common if its relative frequency is at least ``common_share``, so at most ``1 / common_share``
        words are collected to the driver.
        """
        partial_counts = map_text_batches(
            texts.select("text"),
            _count_words,
            "word string, uses bigint",
            6 * SLICE_BYTES,
        )
        counts = stage_table(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
        )
        in_vocab = F.col("uses") >= _MIN_WORD_COUNT
        n_words, size = counts.agg(
            F.zeroifnull(F.sum("uses")), F.count_if(in_vocab)
        ).first()
        is_common = F.col("uses") >= common_share * n_words
        common = (
            counts.filter(in_vocab & is_common)
            .toArrow()
            .sort_by([("uses", "descending"), ("word", "ascending")])
        )
        rare = add_row_numbers(
            counts.filter(in_vocab & ~is_common).select("word"), [], "word"
        )
        word_id = (F.col("position") + len(common) - 1).alias("number")
        return cls(common["word"].combine_chunks(), rare.select("word", word_id), size)


def _count_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    words, _ = split_words(pc.utf8_lower(rows["text"]))
    return pa.record_batch(words.value_counts().flatten(), ["word", "uses"])
