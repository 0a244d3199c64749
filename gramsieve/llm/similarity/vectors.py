"""Vector validation and exact nearest-neighbour search within a block."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import lists_to_matrix

# Maximum number of elements in an intermediate matrix.
_MAX_CELLS = 1 << 20


def filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with a non-null id and a finite, non-zero vector of the given dimension."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    if dimension is not None:
        is_valid &= F.size("embedding") == dimension
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def deduplicate_by_vec_id(vectors: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, keeping the lexicographically smallest embedding."""
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def iter_row_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield row slices sized to fit ``_MAX_CELLS`` when each row expands to ``cells_per_row`` elements."""
    step = max(1, _MAX_CELLS // max(1, cells_per_row))
    return (slice(start, start + step) for start in range(0, n_rows, step))


@dataclass(frozen=True)
class Block:
    """A block of double-precision vectors and their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> "Block":
        """Build a block from the ``vec_id`` and ``embedding`` columns."""
        return cls(
            rows["vec_id"].to_numpy(), lists_to_matrix(rows["embedding"], dimension)
        )

    def __getitem__(self, index: slice | np.ndarray) -> "Block":
        return Block(self.ids[index], self.matrix[index])

    def nearest(self, queries: "Block", k: int) -> Iterator[pa.RecordBatch]:
        """Yield ``query_id, vec_id, score`` for each query's ``k`` nearest other vectors, by distance and then id."""
        candidates = self._first_copies(k + 1)
        for chunk in iter_row_slices(len(queries.ids), len(candidates.ids)):
            yield candidates._nearest(queries[chunk], k)

    def _first_copies(self, max_copies: int) -> "Block":
        """Drop excess duplicate vectors, since only the ``max_copies`` with the smallest ids can appear in a result."""
        sums = self.matrix.sum(axis=1)
        order = np.lexsort((self.ids, sums))
        is_run_start = np.append(
            True,
            np.diff(self.matrix[order], axis=0).any(axis=1)
            | (np.diff(sums[order]) != 0),
        )
        positions = np.arange(len(order))
        return self[
            order[
                positions - np.maximum.accumulate(positions * is_run_start) < max_copies
            ]
        ]

    def _nearest(self, queries: "Block", k: int) -> pa.RecordBatch:
        # The matrix product is fast but inexact, so it only selects candidates: all that could be in the top k.
        sq_norms = np.square(queries.matrix).sum(axis=1)[:, None] + np.square(
            self.matrix
        ).sum(axis=1)
        approx = sq_norms - 2 * queries.matrix @ self.matrix.T
        error = sq_norms * (1e-15 * (self.matrix.shape[1] + 4))
        is_self = queries.ids[:, None] == self.ids
        kth = min(k, len(self.ids)) - 1
        threshold = np.partition(
            np.where(is_self, np.inf, approx + error), kth, axis=1
        )[:, [kth]]
        query_idx, vec_idx = np.nonzero(~(approx - error > threshold) & ~is_self)

        scores = np.zeros(len(vec_idx))
        for chunk in iter_row_slices(len(vec_idx), self.matrix.shape[1]):
            scores[chunk] = np.linalg.norm(
                queries.matrix[query_idx[chunk]] - self.matrix[vec_idx[chunk]], axis=1
            )
        order = np.lexsort((self.ids[vec_idx], scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            queries.ids[query_idx[top_k]],
            self.ids[vec_idx[top_k]],
            scores[top_k],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])
