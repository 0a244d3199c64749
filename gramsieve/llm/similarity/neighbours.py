"""Approximate nearest-neighbour search by Euclidean distance over learned partitions.

Each vector is assigned to the partition the router scores highest. A query probes its top-scoring partitions and
ranks their vectors by exact distance. The number of probes needed depends on the data, so it is tuned against an
exhaustive search.

Input rows have the columns ``vec_id, embedding``. A row is dropped if its id is null, or if its vector is null, is
all zeros, has a null or non-finite component, or does not have the most common dimension. Rows are deduplicated by id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gramsieve.llm.common.sampling import sample_rows
from gramsieve.llm.common.tasks import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
)
from gramsieve.llm.similarity.router import Router, fit_router
from gramsieve.llm.similarity.vectors import (
    Block,
    iter_row_slices,
    deduplicate_by_vec_id,
    filter_valid_vectors,
)
from gramsieve.plans.sizing import create_literal_df
from gramsieve.plans.staging import stage_table

BLOCK_BYTES = 16 * 1024 * 1024

_MIN_SAMPLE_PER_PARTITION = 32
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, partition bigint"


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioned vector index: ``rows`` holds ``vec_id, embedding, partition``, ``sizes`` the count per partition.

    ``probes`` is the number of partitions searched per query, and ``recall`` is the recall measured at that setting.
    """

    rows: DataFrame
    dimension: int
    router: Router | None
    sizes: np.ndarray
    probes: int
    recall: float = 1.0

    def search(
        self, queries: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score, partition`` for each query's top ``k`` matches, excluding its own id.

        ``score`` is the distance in double precision, with ties broken by the smaller id. A query probes additional
        partitions if the first ones contain too few vectors. Regardless of partition skew, a task compares at most
        ``block_bytes`` of queries with ``block_bytes`` of vectors at a time.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k!r}")
        if self.router is None:
            matches = create_literal_df(queries.sparkSession, [], _SEARCH_RESULT_SCHEMA)
        else:
            matches = self._search_blocks(
                self._visits(queries, k), k, max(1, block_bytes // (8 * self.dimension))
            )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "partition"
        ).filter(F.col("rank") <= k)

    def tuned(
        self, k: int, target_recall: float = 0.97, n_queries: int = 256
    ) -> "PartitionIndex":
        """Return a copy with the fewest probes that reach ``target_recall`` on ``n_queries`` sampled index rows."""
        queries = (
            sample_rows(self.rows, "vec_id", n_queries, seed=1)
            .toArrow()
            .sort_by("vec_id")
        )
        exact_index = replace(self, probes=len(self.sizes), recall=1.0)
        if len(queries) < 2:
            return exact_index
        ground_truth = exact_index.search(
            self.rows.sparkSession.createDataFrame(queries), k
        ).toArrow()
        ranks = np.argsort(
            _rank_partitions(
                self.router, self.sizes, Block.of(queries, self.dimension).matrix
            ),
            axis=1,
        )
        min_probes = (
            1
            + ranks[
                np.searchsorted(queries["vec_id"], ground_truth["query_id"]),
                ground_truth["partition"],
            ]
        )
        probes = int(np.quantile(min_probes, target_recall, method="higher"))
        return replace(self, probes=probes, recall=float(np.mean(min_probes <= probes)))

    def _visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one ``vec_id, embedding, partition`` row per query and probed partition."""
        queries = deduplicate_by_vec_id(filter_valid_vectors(queries, self.dimension))
        route = partial(
            _route_queries,
            router=self.router,
            sizes=self.sizes,
            probes=self.probes,
            min_rows=k + 1,
        )
        routed = map_batches(
            queries, route, f"{queries.schema.toDDL()}, partition array<bigint>"
        )
        return stage_table(routed, "queries").withColumn(
            "partition", F.explode("partition")
        )

    def _search_blocks(
        self, routed_queries: DataFrame, k: int, block_rows: int
    ) -> DataFrame:
        """Split each partition into a grid of query blocks by vector blocks; return each cell's top ``k`` per query."""
        grid_shapes = [
            {
                "partition": part,
                "n_across": -(-n_queries // block_rows),
                "n_down": -(-self.sizes[part] // block_rows),
            }
            for part, n_queries in routed_queries.groupBy("partition").count().collect()
        ]

        def group_by_cell(
            df: DataFrame, query_block: Column, vector_block: Column
        ) -> GroupedData:
            shapes = create_literal_df(
                df.sparkSession,
                grid_shapes,
                "partition bigint, n_across int, n_down int",
            )
            cells = df.join(F.broadcast(shapes), "partition").withColumns(
                {"across": query_block, "down": vector_block}
            )
            return cells.drop("n_across", "n_down").groupBy(
                "partition", "across", "down"
            )

        dimension = self.dimension

        def search_cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            if not len(queries) or not len(vectors):
                return pa.table({})
            matches = pa.Table.from_batches(
                Block.of(vectors, dimension).nearest(Block.of(queries, dimension), k)
            )
            return matches.append_column(
                "partition", pa.repeat(vectors["partition"][0], len(matches))
            )

        query_cells = group_by_cell(
            routed_queries, _assign_block("n_across"), _explode_block_ids("n_down")
        )
        vector_cells = group_by_cell(
            self.rows, _explode_block_ids("n_across"), _assign_block("n_down")
        )
        return query_cells.cogroup(vector_cells).applyInArrow(
            search_cell, _SEARCH_RESULT_SCHEMA
        )


def build_index(
    vectors: DataFrame,
    n_partitions: int | None = None,
    max_sample: int = 16_384,
    graph_degree: int = 16,
    seed: int = 0,
) -> PartitionIndex:
    """Learn partitions from up to ``max_sample`` vectors and index all vectors. Searches are exact until tuned.

    ``n_partitions`` defaults to the square root of the vector count, capped at one partition per 32 sampled vectors,
    so larger datasets need a larger sample.
    """
    length_counts = (
        filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimension = (
        length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 0
    )
    rows = stage_table(
        deduplicate_by_vec_id(filter_valid_vectors(vectors, dimension)), "vectors"
    )
    if not dimension:
        return PartitionIndex(
            rows.withColumn("partition", F.lit(0).cast("bigint")),
            0,
            None,
            np.zeros(0, int),
            0,
        )

    sample = Block.of(
        sample_rows(rows, "vec_id", max_sample).toArrow().sort_by("vec_id"), dimension
    )
    n_partitions = n_partitions or min(
        math.isqrt(rows.count()), len(sample.ids) // _MIN_SAMPLE_PER_PARTITION
    )
    n_partitions = min(max(1, n_partitions), len(sample.ids))
    router = fit_router(
        sample.matrix, _build_knn_graph(rows, sample, graph_degree), n_partitions, seed
    )

    indexed = map_batches(
        rows,
        partial(_assign_partitions, router=router),
        f"{rows.schema.toDDL()}, partition bigint",
    )
    indexed = stage_table(indexed, "index")
    counts = dict(indexed.groupBy("partition").count().collect())
    sizes = np.array([counts.get(part, 0) for part in range(n_partitions)])
    return PartitionIndex(indexed, dimension, router, sizes, n_partitions)


def _build_knn_graph(df: DataFrame, sample: Block, degree: int) -> np.ndarray:
    """Return the indices of each sampled vector's nearest neighbours in the sample, computed across Spark tasks."""
    spark, n_points = df.sparkSession, len(sample.ids)
    sample_bc = spark.sparkContext.broadcast(Block(np.arange(n_points), sample.matrix))

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            yield from sample_bc.value.nearest(
                sample_bc.value[batch["id"].to_numpy()], degree
            )

    edges = map_batches(
        spark.range(n_points),
        find_edges,
        "query_id bigint, vec_id bigint, score double",
    ).drop("score")
    neighbour_ids = edges.toArrow().sort_by(
        [("query_id", "ascending"), ("vec_id", "ascending")]
    )["vec_id"]
    return neighbour_ids.to_numpy().reshape(n_points, min(degree, n_points - 1))


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.hash("vec_id", F.lit(n_blocks_col)), n_blocks_col)


def _explode_block_ids(n_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))


def _iter_batches_with_points(
    batches: Batches, router: Router
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in iter_row_slices(len(batch), router.n_parts):
            yield batch[chunk], Block.of(batch[chunk], len(router.centre)).matrix


def _assign_partitions(batches: Batches, router: Router) -> Batches:
    for batch, points in _iter_batches_with_points(batches, router):
        yield batch.append_column(
            "partition", pa.array(router.scores(points).argmax(axis=1))
        )


def _route_queries(
    batches: Batches, router: Router, sizes: np.ndarray, probes: int, min_rows: int
) -> Batches:
    for batch, points in _iter_batches_with_points(batches, router):
        probe_order = _rank_partitions(router, sizes, points)
        counts = sizes[probe_order]
        probed = (counts > 0) & (
            (np.arange(len(sizes)) < probes)
            | (counts.cumsum(axis=1) - counts < min_rows)
        )
        yield batch.append_column(
            "partition",
            list_array(probe_order[probed], lengths_to_offsets(probed.sum(axis=1))),
        )


def _rank_partitions(
    router: Router, sizes: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return each point's partition ids in descending order of router score, with empty partitions last."""
    return np.argsort(
        np.where(sizes > 0, -router.scores(points), np.inf), axis=1, kind="stable"
    )
