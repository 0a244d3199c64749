"""Tests for the cutting-stock solver, bin packing by linear grouping, and sequence packing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gramsieve.llm.assembly.configurations import solve_cutting_stock
from gramsieve.llm.assembly.linear_grouping import plan_packing_runs
from gramsieve.llm.assembly.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from gramsieve.llm.common.tokenizer import TokenEncoder
from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    make_document_rows,
    reference_token_ids,
    tokenizer_path,
)


def best_fit_decreasing(histogram, capacity):
    free_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return len(free_capacities)


def n_sequences(runs):
    return sum(run.n_sequences for run in runs)


@settings(max_examples=80, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30)),
    st.sampled_from([0.05, 0.25, 0.5]),
    st.integers(1, 12),
)
def test_plan_places_every_piece_once_within_capacity(histogram, small_share, n_groups):
    placed_counts = Counter()
    for run in plan_packing_runs(histogram, 60, small_share, n_groups):
        assert run.n_sequences > 0 and 0 <= run.room == 60 - sum(
            length * repeats for length, repeats in run.slots
        )
        for length, repeats in run.slots:
            placed_counts[length] += repeats * run.n_sequences
    assert placed_counts == histogram
    assert n_sequences(
        plan_packing_runs(histogram, 60, 1, n_groups)
    ) == best_fit_decreasing(histogram, 60)


def test_cutting_stock_finds_optimum_missed_by_best_fit():
    histogram = {51: 60, 27: 60, 26: 60, 23: 120}
    assert best_fit_decreasing(histogram, 100) == 110
    assert n_sequences(plan_packing_runs(histogram, 100, 0.2, 5)) == 90
    solution = solve_cutting_stock(
        np.array(list(histogram)), np.array(list(histogram.values())), 100
    )
    assert sorted((slots.tolist(), count) for slots, count in solution) == [
        ([0, 2, 0, 2], 30),
        ([1, 0, 1, 1], 60),
    ]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**10 // (length + 20) for length in range(1, 513)}
    runs = plan_packing_runs(histogram, 512, 1 / 3, 64)
    assert len(runs) < 4 * 512
    assert (
        n_sequences(runs)
        < 1.002 * sum(length * count for length, count in histogram.items()) / 512
    )


def test_packed_sequences_contain_all_token_ids(spark):
    rows = (
        make_document_rows([prose(i, 1 + i * 53 % 170) for i in range(150)])
        + EDGE_CASE_ROWS
    )
    capacity = 256
    pieces_df = split_into_pieces(
        documents(spark, rows, clashing=True),
        TokenEncoder.load(spark, tokenizer_path(), 1),
        capacity,
    )
    packed_df = pack_pieces(pieces_df, capacity)
    packed_rows = packed_df.collect()

    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity],
        )
        for doc_id, ids in ((row[0], reference_token_ids(row[1], 1)) for row in rows)
        for start in range(0, len(ids), capacity)
    ]
    assert_rows_equal(
        [(*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows],
        expected,
    )
    sequences = defaultdict(bytes)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= capacity
        )
        sequences[row.sequence_id] += row.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        len(sequences)
        <= math.ceil(sum(row.length for row in packed_rows) / capacity) + 2
    )
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint, offset string, position string, row string"
    packed_df = pack_pieces(
        frame(spark, schema, [(1, 0, 5, "old", "own", "own")] * 3), 10
    )
    assert_rows_equal(
        packed_df,
        [(1, 0, 5, "own", "own", *placement) for placement in ((0, 0), (0, 5), (1, 0))],
    )
    assert pack_pieces(frame(spark, schema, []), 10).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame(
                spark, schema, [(1, 0, length, "", "", "") for length in (3, 11, None)]
            ),
            10,
        )
