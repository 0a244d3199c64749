"""Test SimHash fingerprints, covering masks, connected components and deduplication against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gramsieve.llm.similarity.components import find_connected_components
from gramsieve.llm.similarity.covering import build_covering_masks, find_spanning_links
from gramsieve.llm.similarity.simhash import SimHash
from tests.helpers import assert_rows_equal, frame, collect_rows, count_shuffled_rows
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    LOW_BROADCAST_LIMIT_SETTINGS,
    documents,
    prose,
    make_document_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    base_masks = build_covering_masks(radius)
    assert len(base_masks) == 2 ** (radius + 1) - 1
    for fixed_mask, masks in (
        (0, base_masks),
        (base_masks[0], build_covering_masks(radius, base_masks[0])),
    ):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("max_bucket", [2048, 40])
def test_spanning_links_give_same_components_as_all_pairs_search(spark, max_bucket):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    bit_flips = [1 << bit for bit in range(63)] + [-(2**63)]
    fingerprints = {
        centre ^ sum(rng.sample(bit_flips, rng.randrange(5)))
        for centre in centres * 4 + centres[:1] * 400
    }
    edges = collect_rows(
        find_spanning_links(
            frame(spark, "fingerprint bigint", [(value,) for value in fingerprints]),
            3,
            max_bucket,
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )


def test_link_count_is_linear_in_dense_cluster_size(spark):
    assert (
        find_spanning_links(spark.range(512).toDF("fingerprint"), 3).count()
        <= 15 * 512
        < len(find_pairs_within_radius(range(512)))
    )


def test_connected_components_of_random_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 160)],
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(
        find_connected_components(frame(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.fixture(scope="module")
def planted():
    """Return rows containing exact and near duplicates, with each row's expected fingerprint and group."""
    texts = [prose(i, 600) for i in range(8)]
    rows = (
        make_document_rows(
            [
                *texts,
                texts[0],
                texts[1].upper(),
                *[f"{texts[2]} end{i}" for i in range(6)],
            ]
        )
        + EDGE_CASE_ROWS
    )
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_connected_components(
        set(fingerprints), find_pairs_within_radius(set(fingerprints))
    )
    groups = [
        [
            row[0]
            for row, other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        for fingerprint in fingerprints
    ]
    min_ids = [min(set(group) - {None}, default=None) for group in groups]
    assert min_ids[8:10] == [0, 1] and min_ids[10:16].count(2) > 3
    return (
        rows,
        fingerprints,
        min_ids,
        groups,
        [roots[fingerprint] for fingerprint in fingerprints],
    )


def test_groups_match_reference_implementation(spark, planted):
    rows, fingerprints, min_ids, groups, _ = planted
    actual = collect_rows(SimHash().groups(documents(spark, rows, clashing=True)))
    expected = zip([row[0] for row in rows], fingerprints, min_ids, map(len, groups))
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual],
        expected,
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["sieved", "shuffled"]
)
def test_deduplicate_keeps_one_row_per_group(spark, configure, planted, settings):
    configure(settings)
    rows, _, min_ids, _, roots = planted
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "root"),
        [(min_id, "own") for min_id in dict(zip(roots, min_ids)).values()],
    )


def test_text_is_not_shuffled_when_retained_rows_exceed_broadcast_limit(
    spark, configure
):
    configure(LOW_BROADCAST_LIMIT_SETTINGS)
    docs_df = spark.range(1_200).selectExpr(
        "id AS doc_id", "md5(string(id % 800)) AS text"
    )
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert count_shuffled_rows(deduplicated_df, "row") == 0
    assert_rows_equal(deduplicated_df, docs_df.filter("doc_id < 800"))


def test_empty_input(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []
    assert SimHash().deduplicate(documents(spark, [])).collect() == []
