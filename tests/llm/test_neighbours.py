"""Tests for learned partitioning and nearest-neighbour search, checked against brute force."""

import numpy as np
import pyarrow as pa

from gramsieve.llm.similarity.neighbours import build_index
from gramsieve.llm.similarity.router import MAX_IMBALANCE, balanced_partition
from tests.helpers import assert_rows_equal, collect_rows


def make_clustered_points(n_points):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8)) * 2
    return (
        centres[rng.integers(12, size=n_points)] + rng.normal(size=(n_points, 8))
    ).astype(np.float32)


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'own' AS partition", "'own' AS score"
    )


def brute_force_knn(points, query_ids, k):
    ids = np.array(list(points))
    matrix = np.array(list(points.values()), np.float32).astype(np.float64)
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[ids == query_id]).sum(axis=1))
        nearest = sorted(
            zip(distances[ids != query_id].tolist(), ids[ids != query_id].tolist())
        )[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        )


def test_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_points(600)
    graph = np.argsort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, 1:9]
    partition_ids = balanced_partition(points, graph, 6, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= (1 + MAX_IMBALANCE) * 100 + 1
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.15


def test_tuned_index_reaches_target_recall_with_few_probes(spark):
    points = dict(enumerate(make_clustered_points(1500).tolist()))
    vectors_df = vectors(spark, points.items())
    index = build_index(vectors_df, max_sample=800).tuned(10)
    assert (
        index.sizes.sum() == 1500
        and index.probes <= len(index.sizes) / 3
        and index.recall >= 0.97
    )

    actual = collect_rows(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10).select(
            "query_id", "vec_id"
        )
    )
    expected = [
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(points, range(0, 1500, 50), 10)
    ]
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.9 * len(expected)


def test_untuned_search_is_exact_with_duplicates_ties_and_edge_cases_in_small_blocks(
    spark,
):
    points = {
        i: [1.0, 1.0] if i % 3 == 0 else [i % 7 + 1.0, i % 5 - 2.0] for i in range(150)
    }
    points |= {150: [3e38, -3e38], 151: [1e-40, 0.0]}
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_embeddings, start=200),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [9.0, 9.0]),
        (3, None),
    ]
    vectors_df = vectors(spark, [*points.items(), *edge_case_rows])
    neighbours_df = build_index(vectors_df).search(vectors_df, 4, block_bytes=20 * 16)
    assert_rows_equal(
        neighbours_df.drop("partition"), brute_force_knn(points, points, 4)
    )


def test_fewer_than_k_candidates(spark):
    for n_points in (0, 1, 4):
        points = {i: [i + 1.0, 2.0] for i in range(n_points)}
        vectors_df = vectors(spark, points.items())
        neighbours_df = (
            build_index(vectors_df, n_partitions=3).tuned(1).search(vectors_df, 10)
        )
        assert neighbours_df.dtypes[:4] == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert_rows_equal(
            neighbours_df.drop("partition"), brute_force_knn(points, points, 10)
        )
