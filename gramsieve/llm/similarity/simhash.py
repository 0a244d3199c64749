"""Near-duplicate detection with SimHash fingerprints.

Texts are fingerprinted without a shuffle. Fingerprints are deduplicated before the search, so any number of exact
copies costs a single row, and the texts are only read again to select the rows to keep.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gramsieve.llm.common.rows import join_decisions, row_hash
from gramsieve.llm.common.tasks import (
    apply_text_udf,
    list_array,
    get_num_partitions,
    lengths_to_offsets,
    concat_ranges,
)
from gramsieve.llm.common.words import split_words
from gramsieve.llm.similarity.components import find_connected_components
from gramsieve.llm.similarity.covering import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_spanning_links,
)
from gramsieve.plans.sieve import split_by_bloom_filter
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.plans.staging import stage_table


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; a shorter text is a single shingle.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the shingles, counting repeats. Null
    and blank texts get fingerprint zero, which is linked like any other. ``max_bucket`` limits how many
    fingerprints are compared at once and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_bucket: int = MAX_BUCKET_SIZE

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError(
                f"shingle_words must be at least 1, not {self.shingle_words!r}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, fingerprint, component_id, component_size`` for every input row, including duplicates.

        ``component_id`` is the smallest ``doc_id`` in the group, and is null only if all of the group's ids are null.
        """
        rows = self._rooted(docs.select("doc_id", self._fingerprint(docs)))
        group_stats = rows.groupBy("root").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
        duplicate_groups = stage_table(
            group_stats.filter(F.col("n_rows") > 1), "groups"
        )
        return rows.join(duplicate_groups, "root", "left").select(
            "doc_id",
            "fingerprint",
            F.coalesce("first_id", "doc_id").alias("component_id"),
            F.coalesce("n_rows", F.lit(1)).alias("component_size"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest ``doc_id`` (nulls last) and preserving the schema.

        Most ids have no rows to drop, so a Bloom filter passes their texts through without a shuffle. Only the
        remaining rows are joined with the keys of the rows to keep.
        """
        hash_col = row_hash("doc_id", "text")
        rows = self._rooted(docs.select("doc_id", hash_col, self._fingerprint(docs)))
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash", "count")
        first_rows = (
            rows.groupBy("root", "doc_id", "row_hash")
            .count()
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"))
        )
        retained_keys = stage_table(
            first_rows.select("first.doc_id", "first.row_hash", "first.count"),
            "survivors",
        )

        unique_keys = retained_keys.filter(F.col("count") == 1).drop("count")
        affected_ids = materialize_with_stats(
            rows.select(unique_keys.columns)
            .distinct()
            .subtract(unique_keys)
            .select("doc_id")
        )
        candidates, passthrough = split_by_bloom_filter(docs, affected_ids, "doc_id")
        deduped = join_decisions(
            candidates,
            hash_col,
            materialize_with_stats(
                split_by_bloom_filter(unique_keys, affected_ids, "doc_id")[0]
            ).side(),
        )
        duplicate_keys = retained_keys.filter(F.col("count") > 1).drop("count")
        if not duplicate_keys.isEmpty():
            deduped = deduped.union(
                join_decisions(candidates, hash_col, duplicate_keys).dropDuplicates(
                    ["doc_id", "row_hash"]
                )
            )
        return passthrough.union(deduped.select("row.*"))

    def _rooted(self, fingerprinted: DataFrame) -> DataFrame:
        """Add a ``root`` column with the smallest fingerprint in the row's connected component."""
        rows = stage_table(fingerprinted, "fingerprints")
        distinct_fingerprints = (
            rows.select("fingerprint").distinct().repartition(get_num_partitions(rows))
        )
        edges = find_spanning_links(
            distinct_fingerprints, self.max_distance, self.max_bucket
        )
        roots = find_connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        return rows.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    def _fingerprint(self, docs: DataFrame) -> Column:
        return apply_text_udf(
            docs.sparkSession, self._fingerprint_texts, "bigint"
        ).alias("fingerprint")

    def _fingerprint_texts(self, texts: pa.Array) -> pa.Array:
        hashes, n_shingles = self._shingle_hashes(texts)
        non_empty = np.flatnonzero(n_shingles)
        starts = lengths_to_offsets(n_shingles)[non_empty]
        thresholds = (n_shingles[non_empty] // 2).astype(np.uint64)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(FINGERPRINT_BITS):
            bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
            fingerprints[non_empty] |= (bit_counts > thresholds).astype(
                np.uint64
            ) << bit
        return pa.array(fingerprints.view(np.int64))

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles in order, and the shingle count of each text."""
        words, offsets = split_words(pc.ascii_lower(texts).cast(pa.string()))
        n_words = np.diff(offsets)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        start_indices = concat_ranges(offsets[:-1], n_shingles)
        widths = np.repeat(np.minimum(n_words, self.shingle_words), n_shingles)
        # Join all words with single spaces so that every shingle is a slice of one buffer.
        joined = (
            pc.binary_join(list_array(words, [0, len(words)]), " ")
            .cast(pa.binary())[0]
            .as_py()
        )
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        spans = zip(
            word_starts[start_indices].data,
            (word_starts[start_indices + widths] - 1).data,
        )
        seed = self.seed
        hashes = (xxh64_intdigest(joined[start:stop], seed) for start, stop in spans)
        return np.fromiter(hashes, np.uint64, len(start_indices)), n_shingles
