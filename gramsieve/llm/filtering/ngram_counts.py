"""Exact n-gram counts for two corpora, in a sharded table that scales with them and is never broadcast or collected.

Each *block* of documents pre-aggregates its n-gram counts into one *part* per *shard* of the table. Each shard sums
its parts, then looks up the totals for every part in that part's key order, so keys need not be shuffled back. An
n-gram is sent once per block regardless of its frequency, and shards stream their parts, so hot keys need no extra
memory.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import (
    Batches,
    map_batches,
    get_num_partitions,
    group_sorted_batches,
)
from gramsieve.llm.common.varints import (
    encode_varints,
    encode_delta_varints,
    decode_varints,
    decode_delta_varints,
)

CORPORA = ("target", "background")
PART_SCHEMA = "shard bigint, keys binary, target binary, background binary"

_MIN_MERGE_KEYS = 1 << 20


@dataclass(frozen=True)
class NgramKeySpace:
    """Maps n-grams of up to ``order`` symbols to collision-free integer keys.

    Symbols range from 1 to ``n_symbols``. ``n_shards`` must be a power of two. Keys sort by shard.
    """

    n_symbols: int
    order: int
    n_shards: int

    def __post_init__(self) -> None:
        if self.order < 1 or self._shard_span * self.n_shards >= 2**63:
            raise ValueError(
                f"{self.order}-grams of {self.n_symbols} symbols do not fit 63 bits"
            )

    @property
    def _radix(self) -> int:
        # An odd radix ensures that every symbol of an n-gram affects its shard assignment.
        return self.n_symbols + 1 | 1

    @property
    def _shard_span(self) -> int:
        return self._radix**self.order // self.n_shards + 1

    def keys(self, symbols: np.ndarray, prev_indices: np.ndarray) -> np.ndarray:
        """Return the key of the n-gram ending at each position, with one row per n-gram order."""
        ngram_ids = [symbols.astype(np.int64)]
        for _ in range(1, self.order):
            ngram_ids.append(ngram_ids[-1][prev_indices] * self._radix + symbols)
        ngram_ids = np.array(ngram_ids)
        return (ngram_ids & self.n_shards - 1) * self._shard_span + (
            ngram_ids >> self.n_shards.bit_length() - 1
        )

    def parts(
        self, keys: np.ndarray, corpus_positions: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Build a block's per-shard partial counts from its keys and the positions in each of ``CORPORA``."""
        unique_keys, _ = np.unique(keys, return_counts=True)
        shards, local_keys = np.divmod(unique_keys, self._shard_span)
        offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        columns = {
            "shard": shards[offsets[:-1]],
            "keys": encode_delta_varints(local_keys, offsets),
        }
        for corpus, positions in zip(CORPORA, corpus_positions):
            corpus_keys, corpus_counts = np.unique(
                keys[:, positions], return_counts=True
            )
            counts = np.zeros(len(unique_keys), np.int64)
            counts[np.searchsorted(unique_keys, corpus_keys)] = corpus_counts
            columns[corpus] = encode_varints(counts, offsets)
        return pa.record_batch(columns)


def compute_corpus_totals(parts: DataFrame) -> DataFrame:
    """Return ``block, shard, target, background`` with each part's n-gram counts summed over all blocks."""
    by_shard = (
        parts.drop("block")
        .repartition(get_num_partitions(parts), "shard")
        .sortWithinPartitions("shard")
    )
    shard_totals = map_batches(by_shard, _sum_shard_counts, PART_SCHEMA)
    # A shard's totals row has a null block, so it sorts before the lookup rows for that shard.
    rows = shard_totals.unionByName(
        parts.select("block", "shard", "keys"), allowMissingColumns=True
    )
    sorted_rows = rows.repartition(
        get_num_partitions(parts), "shard"
    ).sortWithinPartitions("shard", F.asc_nulls_first("block"))
    return map_batches(
        sorted_rows,
        _lookup_totals,
        "block bigint, shard bigint, target binary, background binary",
    )


def _sum_shard_counts(batches: Batches) -> Batches:
    for shard, parts in group_sorted_batches(batches, "shard"):
        pending, n_unmerged = [], 0
        for batch in parts:
            pending.append(_decode_counts(batch))
            n_unmerged += pending[-1].shape[1]
            if n_unmerged > max(_MIN_MERGE_KEYS, pending[0].shape[1]):
                pending, n_unmerged = [_merge_counts(pending)], 0
        keys, *counts = _merge_counts(pending)
        offsets = np.array([0, len(keys)])
        totals = {
            corpus: encode_varints(values, offsets)
            for corpus, values in zip(CORPORA, counts)
        }
        yield pa.record_batch(
            {"shard": [shard], "keys": encode_delta_varints(keys, offsets), **totals}
        )


def _lookup_totals(batches: Batches) -> Batches:
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        first_batch = next(shard_batches)
        keys, *counts = _decode_counts(first_batch[:1])
        for lookups in chain([first_batch[1:]], shard_batches):
            lookup_keys, offsets = decode_delta_varints(lookups["keys"])
            indices = np.searchsorted(keys, lookup_keys)
            totals = {
                corpus: encode_varints(values[indices], offsets)
                for corpus, values in zip(CORPORA, counts)
            }
            yield pa.record_batch(
                {"block": lookups["block"], "shard": lookups["shard"], **totals}
            )


def _decode_counts(parts: pa.RecordBatch) -> np.ndarray:
    """Decode parts into a matrix with a row of keys followed by one row of counts per corpus."""
    return np.array(
        [
            decode_delta_varints(parts["keys"])[0],
            *[decode_varints(parts[corpus])[0] for corpus in CORPORA],
        ]
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(partial_counts, axis=1)
    order = np.argsort(rows[0], kind="stable")
    group_starts = np.flatnonzero(np.diff(rows[0, order], prepend=-1))
    return np.array(
        [
            rows[0, order[group_starts]],
            *[np.add.reduceat(counts[order], group_starts) for counts in rows[1:]],
        ]
    )
