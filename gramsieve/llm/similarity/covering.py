"""Covering locality-sensitive hashing (Pagh, 2016) for Hamming-distance search without false negatives.

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector ``v`` defines a mask: the
positions whose vector has an odd dot product with ``v``. The vectors of ``radius`` positions cannot span the whole
space, so some ``v`` is orthogonal to all of them. Its mask clears every bit in which two nearby fingerprints differ,
so they fall into the same bucket of that mask's hash table.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import Batches, slice_by_size, map_batches
from gramsieve.plans.sizing import create_literal_df, materialize_with_stats

FINGERPRINT_BITS = 64
# Up to this size, pairwise comparison within a bucket is cheaper than shuffling it into more hash tables.
MAX_BUCKET_SIZE = 2048

_BUCKET_KEY_COLUMNS = ["mask", "masked"]
_SLICE_MEMBERS = 1 << 18


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks that include ``base_mask``; any ``radius`` other bits are cleared by at least one mask."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    masks = {
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(base_mask | int(np.uint64(mask).view(np.int64)) for mask in masks)


def find_spanning_links(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as all pairs within ``radius``.

    The nodes are the distinct ``fingerprint`` values, and a bucket emits at most one edge per member. Members of a
    bucket larger than ``max_bucket_size`` already match on its mask, so they are re-bucketed on the remaining bits.
    Each round preserves all pairs and halves the remaining bits, until no bucket can exceed the limit.
    """
    if not 0 <= radius < max_bucket_size.bit_length():
        raise ValueError(f"radius must be from 0 to log2(max_bucket), not {radius!r}")
    masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
    masks = F.lit(build_covering_masks(radius)).cast("array<bigint>")
    entries = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("masked", masked)
    small_bucket_dfs = []
    while (
        oversized := materialize_with_stats(
            entries.groupBy(_BUCKET_KEY_COLUMNS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
    ).n_rows:
        small_bucket_dfs.append(
            entries.join(oversized.side(), _BUCKET_KEY_COLUMNS, "left_anti")
        )
        entries = (
            materialize_with_stats(
                entries.join(
                    oversized.side(), _BUCKET_KEY_COLUMNS, "left_semi"
                ).repartition("fingerprint")
            )
            .frame.join(
                F.broadcast(_build_refinement_masks(oversized.frame, radius)), "mask"
            )
            .select("fingerprint", F.col("finer").alias("mask"))
            .distinct()
            .withColumn("masked", masked)
        )
    buckets = (
        reduce(DataFrame.unionByName, small_bucket_dfs, entries)
        .groupBy(_BUCKET_KEY_COLUMNS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return map_batches(
        buckets.select("members"),
        partial(_link_buckets, radius=radius),
        "a bigint, b bigint",
    )


def _build_refinement_masks(buckets: DataFrame, radius: int) -> DataFrame:
    """Build the ``mask, finer`` lookup table. Its size depends on the radius, not on the data volume."""
    masks = [row.mask for row in buckets.select("mask").distinct().collect()]
    rows = [
        {"mask": mask, "finer": finer}
        for mask in masks
        for finer in build_covering_masks(radius, mask)
    ]
    return create_literal_df(buckets.sparkSession, rows, "mask bigint, finer bigint")


def _link_buckets(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, _SLICE_MEMBERS):
            members = batch["members"][chunk].flatten().to_numpy()
            roots = members[
                _cluster_buckets(members.view(np.uint64), sizes[chunk], radius)
            ]
            yield pa.record_batch({"a": members, "b": roots}).filter(members != roots)


def _cluster_buckets(members: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Run union-find within each of the concatenated buckets and return the lowest index in each member's component."""
    indices = np.arange(len(members))
    parents = indices.copy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    active = indices
    for offset in range(1, sizes.max()):
        active = active[active + offset < bucket_ends[active]]
        matches = active[
            np.bitwise_count(members[active] ^ members[active + offset]) <= radius
        ]
        pairs = np.stack([matches, matches + offset])
        while pairs.size:
            pairs = _find_roots(parents, pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
    return _find_roots(parents, indices)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path compression to ``parents`` in place."""
    while not np.array_equal(ancestors := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = ancestors
    return ancestors
