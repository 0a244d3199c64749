"""Tests for balanced sampling with the cube method and the source mixing built on it."""

from collections import Counter

import numpy as np
import pytest

from gramsieve.llm.assembly import cube
from gramsieve.llm.assembly.mixing import plan_mix
from tests.helpers import assert_rows_equal
from tests.llm.corpora import NO_BROADCAST_SETTINGS, EDGE_CASE_ROWS, documents, words_of


def reference_targets(sizes, weights, total):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        remaining, total_weight = total - sum(targets.values()), sum(
            weights[source] for source in uncapped_sources
        )
        allocations = {
            source: remaining * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if allocations[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets
        uncapped_sources -= capped_targets.keys()


def make_amounts_matrix(sizes):
    return np.column_stack([np.sort(sizes)[::-1], np.ones(len(sizes))])


@pytest.mark.parametrize(
    "sizes", [np.arange(300) ** 2 % 977, np.full(300, 7), np.zeros(300)]
)
def test_flight_phase_preserves_totals_and_landing_error_is_bounded(sizes):
    amounts = make_amounts_matrix(sizes)
    probabilities = np.full(300, 0.372)
    rng = np.random.default_rng(0)
    expected = probabilities @ amounts
    cube.run_flight_phase(probabilities, amounts, 40, rng)
    assert len(
        cube.find_undecided_units(probabilities)
    ) <= 40 and probabilities @ amounts == pytest.approx(expected)
    cube.run_landing_phase(probabilities, amounts, rng)
    assert set(probabilities) == {0, 1}
    assert (
        np.abs(probabilities @ amounts - expected) <= [np.median(sizes) / 2, 2]
    ).all()


def test_preserves_inclusion_probabilities():
    amounts = make_amounts_matrix(np.arange(60) * 3 + 20)
    probabilities = np.tile([0.1, 0.5, 0.8], 20)
    samples = []
    for seed in range(300):
        samples.append(probabilities.copy())
        rng = np.random.default_rng(seed)
        cube.run_flight_phase(samples[-1], amounts, 16, rng)
        cube.run_landing_phase(samples[-1], amounts, rng)
    assert np.mean(samples, axis=0) == pytest.approx(probabilities, abs=0.11)


@pytest.mark.parametrize("chance", [0.1, 0.9])
def test_landing_phase_compensates_for_oversized_document(chance):
    amounts = make_amounts_matrix([5000, *range(50, 150, 2)])
    probabilities = np.full(51, chance)
    cube.run_landing_phase(probabilities, amounts, np.random.default_rng(0))
    assert probabilities @ amounts[:, 0] == pytest.approx(
        chance * amounts[:, 0].sum(), abs=75
    )


def test_sources_meet_targets_with_multiple_block_levels(spark, configure):
    sources = ["hot"] * 6 + ["B", "a", None, "é"]
    rows = [(i, "w " * (5 + i * 37 % 90), "en", sources[i % 10], 1) for i in range(800)]
    rows += [(800, "tiny source", "en", "A", 1), (801, None, "en", "wordless", 1)]
    docs = documents(spark, rows)
    report = plan_mix(docs, (5, 2, 1), block_units=128).report().collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = dict(zip(["A", "B", "a", "hot", "wordless", "é", None], [5, 2, 1] * 3))
    targets = reference_targets(sizes, weights, sizes.total())
    assert len(report) == len(rows) and targets["A"] == 6
    for row in report:
        assert (row.size, row.source_size) == (
            len(words_of(rows[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.taken == row.copies * row.size
        )
    assert sampled_sizes == pytest.approx(targets, abs=47)

    configure(NO_BROADCAST_SETTINGS)
    assert_rows_equal(
        plan_mix(docs.repartition(5), (5, 2, 1), block_units=128).report(), report
    )


def test_edge_case_rows_are_replicated_as_reported(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    mix = plan_mix(docs, {"s0": 1, None: 1, "s1": 2}, share=0.5, max_repeats=2)
    report = mix.report().collect()
    assert_rows_equal(
        [(row.doc_id, row.size) for row in report],
        [(row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS],
    )
    assert all(
        row.copies == (2 if row.source in ("s0", "s1", None) else 0) for row in report
    )
    mixed_df = mix.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.copies)]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_source_with_mostly_duplicate_rows_meets_target(spark, configure):
    rows = [(None, "w " * 10, f"lang{i % 7}", "repeats", 1) for i in range(300)]
    rows += [
        (1, "w " * 4, "en", "repeats", 1),
        *[(2, "w " * 6, "en", "other", 1)] * 100,
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "map(1, lang) AS unit", "1 AS order", "2 AS position"
    )
    mix = plan_mix(docs, {"repeats": 5, "other": 2})
    report = mix.report().toPandas()
    assert len(report) == len(rows)
    for _, source_report in report.groupby("source"):
        assert source_report.taken.sum() == pytest.approx(
            source_report.target.max(), abs=5
        )
        assert source_report.copies.max() - source_report.copies.min() == 1
    mixed_rows = mix.apply(docs).select("doc_id", "source", "lang").collect()
    assert (
        Counter(row.source for row in mixed_rows)
        == report.groupby("source").copies.sum().to_dict()
    )

    configure(NO_BROADCAST_SETTINGS)
    assert_rows_equal(
        mix.apply(docs.repartition(5)).select("doc_id", "source", "lang"), mixed_rows
    )


def test_single_source_is_sampled_exactly_once(spark):
    docs = documents(
        spark,
        [(i, "w " * size, "en", "only", 1) for i, size in enumerate([0, 1, 0, 0])],
    )
    assert_rows_equal(plan_mix(docs, [49]).report().select("copies"), [(1,)] * 4)


def test_empty_input_and_invalid_weights(spark):
    assert plan_mix(documents(spark, []), [1]).report().collect() == []
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), {"a": -1})
