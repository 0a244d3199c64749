"""Pack tokenised documents into as few fixed-capacity sequences as possible, without splitting any that fit.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows, and the driver builds a packing plan
for the whole corpus from it. Spark then numbers the pieces of each length and joins them to their planned placements.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.assembly.linear_grouping import Run, plan_packing_runs
from gramsieve.llm.common.tasks import (
    binary_array,
    map_text_batches,
    lengths_to_parent_indices,
    concat_ranges,
)
from gramsieve.llm.common.tokenizer import ENCODING_SLICE_BYTES, TokenEncoder
from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.sizing import create_literal_df
from gramsieve.plans.staging import stage_table

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "size bigint, first bigint, last bigint, repeats bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs: DataFrame, encoder: TokenEncoder, capacity: int
) -> DataFrame:
    """Tokenise each row into ``doc_id, piece, start, length, ids``, splitting only rows that exceed ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers. Null or empty text yields only the end token id. Duplicate
    rows yield duplicate pieces, and a null ``doc_id`` is preserved.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity!r}")
    text_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_text_batches(
        text_df,
        partial(_split_batch, encoder=encoder, capacity=capacity),
        _PIECES_SCHEMA,
        ENCODING_SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    small_shares: Sequence[float] = (1 / 4, 1 / 3),
    n_groups: int = 64,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, gets a distinct placement, and existing columns with those two names are
    replaced. Pieces of equal length are placed in ``doc_id``, ``piece`` order. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. :func:`plan_packing_runs` builds a plan with ``n_groups`` for each of
    ``small_shares``, and the first plan with the fewest sequences is used.
    """
    if not small_shares or min(small_shares) <= 0 or n_groups < 1:
        raise ValueError("Need small_shares above 0 and n_groups of at least 1")
    # Break ties by partition id so that many duplicate rows do not skew a single range partition.
    sort_key = F.struct("doc_id", "piece", F.spark_partition_id().alias("origin"))
    keyed_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", sort_key.alias("order")
    )
    keyed_df = stage_table(keyed_df, "pieces")

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plans = [
        plan_packing_runs(histogram, capacity, small_share, n_groups)
        for small_share in small_shares
    ]
    runs = min(plans, key=lambda plan: sum(run.n_sequences for run in plan))
    placements_df = F.broadcast(
        create_literal_df(
            pieces.sparkSession, list(_iter_placements(runs)), _PLACEMENTS_SCHEMA
        )
    )
    return (
        add_row_numbers(keyed_df, ["length"], "order")
        .join(
            placements_df, F.expr("length = size AND position BETWEEN first AND last")
        )
        .selectExpr(
            "row.*",
            "first_sequence + (position - first) DIV repeats AS sequence_id",
            "first_offset + (position - first) % repeats * size AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's token ids and each piece's document and offset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _split_batch(
    docs: pa.RecordBatch, encoder: TokenEncoder, capacity: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    n_pieces = -(-np.diff(offsets) // capacity)
    doc_idx = lengths_to_parent_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    piece_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids": binary_array(ids, piece_offsets),
        }
    )


def _iter_placements(runs: Iterable[Run]) -> Iterator[dict[str, int]]:
    """Yield, for each slot of each run, the row-number range of the pieces of that length assigned to it."""
    placed_counts, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.slots:
            first_position = placed_counts[length] + 1
            placed_counts[length] += run.n_sequences * repeats
            yield {
                "size": length,
                "first": first_position,
                "last": placed_counts[length],
                "repeats": repeats,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            offset += length * repeats
        first_sequence += run.n_sequences
