"""Two disjoint feature views of a document: its text content, and its page metadata and layout.

Each view is a bag of hashed features, stored as ``columns`` and their ``counts``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.linear import SparseRows
from gramsieve.llm.common.tasks import (
    SLICE_BYTES,
    list_array,
    map_text_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from gramsieve.llm.common.words import Words, count_pairs, hash_strings
from gramsieve.plans.staging import stage_table

VIEW_DIMENSIONS = {"content": 1 << 18, "page": 1 << 16}

_BAG_SCHEMA = "struct<columns array<int>, counts array<int>>"
# Each layout metric is binned on a log2 scale at each of these resolutions, given in bins per doubling.
_RESOLUTIONS = (0.5, 1, 2, 4)
_BINS_PER_METRIC = 256


def describe(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    """Compute ``doc_id, text_hash, content, page`` for every row and materialise the result.

    ``content`` holds lower-cased words, word shapes and the number of consecutive word repeats. ``page`` holds the
    values of the ``metadata`` columns, with null as its own category, and non-lexical layout metrics: size, lines,
    spacing, markup and compressibility.
    """
    categories = [
        F.pmod(F.hash(F.lit(i), column), F.lit(VIEW_DIMENSIONS["page"]))
        for i, column in enumerate(metadata)
    ]
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        F.array(*categories).cast("array<int>").alias("categories"),
        "text",
    )
    schema = (
        f"doc_id bigint, text_hash bigint, content {_BAG_SCHEMA}, page {_BAG_SCHEMA}"
    )
    return stage_table(
        map_text_batches(rows, _extract_views, schema, 2 * SLICE_BYTES), "views"
    )


def bags_to_features(bags: pa.Array | pa.ChunkedArray, view: str) -> SparseRows:
    """Convert bags to L2-normalised sparse rows by taking the square root of each feature's relative frequency."""
    columns, counts = (pc.struct_field(bags, name) for name in ("columns", "counts"))
    lengths = np.asarray(pc.list_value_length(columns))
    values = np.asarray(pc.list_flatten(counts), np.float32)
    totals = np.bincount(
        lengths_to_parent_indices(lengths), values, len(lengths)
    ).astype(np.float32)
    frequencies = values / np.repeat(totals, lengths)
    return SparseRows(
        lengths,
        np.asarray(pc.list_flatten(columns), np.intp),
        np.sqrt(frequencies),
        VIEW_DIMENSIONS[view],
    )


def _extract_views(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    categories = (
        rows["categories"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), len(rows["categories"][0]))
    )
    page_features = np.column_stack(
        [categories, _compute_layout_bins(rows["text"], words)]
    )
    page_bags = _build_hashed_bags(
        len(rows),
        np.repeat(np.arange(len(rows)), page_features.shape[1]),
        page_features.ravel(),
        "page",
    )
    with_content = rows.select(["doc_id", "text_hash"]).append_column(
        "content", _build_content_bags(words)
    )
    return with_content.append_column("page", page_bags)


def _build_content_bags(words: Words) -> pa.Array:
    vocab = words.vocabulary
    shapes = pc.replace_substring_regex(vocab, "[^[:punct:]]+", " ").dictionary_encode()
    is_upper = pc.utf8_is_upper(vocab).to_numpy(zero_copy_only=False)
    vocab_hashes = [
        hash_strings(pc.utf8_lower(vocab)),
        hash_strings(shapes.dictionary)[shapes.indices] + is_upper,
    ]
    repeat_text_indices = words.owners[words.stutters()]
    hashes = np.concatenate(
        [
            *[values[words.codes] for values in vocab_hashes],
            np.zeros(len(repeat_text_indices), np.uint64),
        ]
    )
    return _build_hashed_bags(
        len(words.lengths),
        np.concatenate([words.owners, words.owners, repeat_text_indices]),
        hashes,
        "content",
    )


def _compute_layout_bins(texts: pa.Array, words: Words) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(1)
    compressed_sizes = np.array(
        [len(compressor.compress(text)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    n_bytes = pc.binary_length(texts).to_numpy() + 1
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    n_punctuation = (
        words.total(pc.count_substring_regex(words.vocabulary, "[[:punct:]]")) + 1
    )
    ratios = [
        count / n_bytes
        for count in (n_lines, words.lengths + 1, n_punctuation, compressed_sizes)
    ]
    log_metrics = np.log2(np.column_stack([n_bytes, n_lines, *ratios]))
    bins = np.column_stack(
        [
            np.floor(log_metrics * resolution).astype(np.int64)
            for resolution in _RESOLUTIONS
        ]
    )
    return bins % _BINS_PER_METRIC + np.arange(bins.shape[1]) * _BINS_PER_METRIC


def _build_hashed_bags(
    n_texts: int, text_indices: np.ndarray, hashes: np.ndarray, view: str
) -> pa.Array:
    row_indices, columns, counts = count_pairs(
        text_indices,
        (hashes & VIEW_DIMENSIONS[view] - 1).astype(np.int64),
        VIEW_DIMENSIONS[view],
    )
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_texts))
    list_arrays = [
        list_array(values.astype(np.int32), offsets) for values in (columns, counts)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "counts"])
