"""Prefilter rows with a Bloom filter before a shuffle when the join keys are too many to broadcast.

The filter uses two bytes per key, compared with a hundred or more for the key table. It has no false negatives but
a few false positives, so it only reduces work and must be followed by an exact join. All bits for a key are stored
in one word (Putze, Sanders and Singler, 2007), which makes a probe a single lookup in a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.plans.sizing import (
    FIELD_BYTES,
    ROW_OVERHEAD_BYTES,
    Pinned,
    get_broadcast_limit,
)

_BLOCK_WORDS = 128
_BLOCK_BYTES = 2 * ROW_OVERHEAD_BYTES + FIELD_BYTES * _BLOCK_WORDS
_BITS_PER_KEY = 4
# The false positive rate is about 1 in 200 at the target load and about 1 in 2 at the maximum load.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 28


def split_by_bloom_filter(
    df: DataFrame, wanted: Pinned, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``wanted`` and definite non-matches.

    The filter size is capped by ``spark.gramsieve.maxBroadcastBytes``. If that is too small for the number of keys,
    every row is returned as a possible match. Null is treated as a regular key.
    """
    max_blocks = get_broadcast_limit(df.sparkSession) // _BLOCK_BYTES
    n_blocks = min(wanted.n_rows // (_KEYS_PER_WORD * _BLOCK_WORDS) + 1, max_blocks)
    if wanted.n_rows >= n_blocks * _BLOCK_WORDS * _MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    block, slot, mask = _bloom_filter_position(key, n_blocks)
    words = wanted.frame.groupBy(block.alias("block"), slot.alias("slot")).agg(
        F.bit_or(mask).alias("word")
    )
    sparse_blocks = words.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "word"))).alias("words")
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(_BLOCK_WORDS - 1)),
        lambda i: F.zeroifnull(F.col("words")[i]),
    )
    bloom_filter = F.broadcast(
        sparse_blocks.select(
            F.col("block").alias("sieve_block"), dense_words.alias("sieve_words")
        )
    )
    might_contain = (bloom_filter.sieve_block == block) & (
        F.get(bloom_filter.sieve_words, slot).bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, wanted: Pinned, key: str) -> DataFrame:
    """Drop as many non-matching rows as possible without a shuffle. A later join must remove any false positives."""
    return (
        df.join(wanted.side(), key, "left_semi")
        if wanted.is_small
        else split_by_bloom_filter(df, wanted, key)[0]
    )


def _bloom_filter_position(key: str, n_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index and bit mask. Casting to string makes int and bigint keys hash equally."""
    key_string = F.col(key).cast("string")
    key_hash = F.xxhash64(F.lit("bits"), key_string)
    bit_offsets = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    ]
    slot = F.pmod(
        F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), F.lit(_BLOCK_WORDS)
    ).cast("int")
    return (
        F.pmod(F.xxhash64(key_string), F.lit(n_blocks)),
        slot,
        reduce(Column.bitwiseOR, bit_masks),
    )
