"""On-disk store of token ids, compressed per document to allow random access.

Short documents compress poorly in isolation, so all frames share one Zstandard dictionary, trained on a bounded
sample of the serialized id arrays. A store contains:

``shards/dictionary.zdict``
    The compression dictionary; empty if the corpus is too small to train one.
``shards/<number>-<id>.zids``
    A header (``MAGIC``, bytes per id and the dictionary's SHA-256), then one checksummed frame per document with its
    token ids as little-endian unsigned integers. Documents are sorted by ascending ``doc_id`` across all shards.
``index`` (Parquet)
    ``doc_id, shard, offset, n_bytes, token_offset, n_tokens`` for each frame.
``shard_starts`` (Parquet)
    ``shard, shard_start``: the total number of tokens in all preceding shards.
"""

import hashlib
import struct
import uuid
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gramsieve.llm.common.sampling import sample_documents
from gramsieve.llm.common.tasks import (
    Batches,
    binary_array,
    apply_text_udf,
    map_batches,
    lengths_to_offsets,
    rebatch_by_text_size,
    sanitize_text,
)
from gramsieve.llm.common.tokenizer import ENCODING_SLICE_BYTES, ID_TYPE, TokenEncoder
from gramsieve.llm.formats.byte_ranges import (
    create_file,
    repartition_ranges,
    open_file,
    read_ranges,
)
from gramsieve.sources.hadoop import HadoopPath
from gramsieve.sources.store import VersionedStore, Table

MAGIC = b"ZIDS0001"
INDEX = Table(
    "index",
    "doc_id bigint, shard string, offset bigint, n_bytes bigint, token_offset bigint, n_tokens bigint",
)
SHARD_STARTS = Table("shard_starts", "shard string, shard_start bigint")

_DICTIONARY_FILE = "dictionary.zdict"
# Longer documents compress well on their own, so they are excluded from dictionary training.
_MAX_SAMPLE_BYTES = 8192


@dataclass(frozen=True)
class FrameFormat:
    """Token id width and compression dictionary shared by all frames in a store."""

    id_bytes: int
    dictionary: bytes

    @property
    def header(self) -> bytes:
        """The header written at the start of every shard."""
        return struct.pack(
            "<8sB32s", MAGIC, self.id_bytes, hashlib.sha256(self.dictionary).digest()
        )

    @property
    def id_type(self) -> np.dtype:
        """The NumPy dtype of a serialized token id."""
        return np.dtype(f"<u{self.id_bytes}")

    def shared_dictionary(self) -> zstandard.ZstdCompressionDict | None:
        """Return the dictionary object for the compressor and decompressor, or None if the dictionary is empty."""
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_token_store(
    docs: DataFrame,
    encoder: TokenEncoder,
    output: str,
    dictionary_bytes: int = 112_640,
    max_samples: int = 2_000,
    level: int = 3,
) -> None:
    """Tokenize every row and commit the store to ``output``, atomically replacing any existing store.

    The dictionary is trained on the short documents in a sample of up to ``max_samples``. Null or empty text encodes
    to just the end-of-document token. Null ``doc_id`` values sort first, and rows with the same ``doc_id`` are all
    written, ordered by text hash. Each shuffle partition becomes a shard. Files left by failed task attempts are not
    indexed, so they are not part of the store.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    base_format = FrameFormat(2 if encoder.largest_id() < 2**16 else 4, b"")
    frames = FrameFormat(
        base_format.id_bytes,
        _train_dictionary(texts, encoder, base_format, dictionary_bytes, max_samples),
    )
    # Break ties by source partition id so that heavily duplicated rows do not skew a single shard.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_texts = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    with VersionedStore(docs.sparkSession, output).commit() as transaction:
        folder = HadoopPath(
            docs.sparkSession, transaction.new_folder("shards")
        ).qualified()
        HadoopPath(docs.sparkSession, f"{folder}/{_DICTIONARY_FILE}").create(
            frames.dictionary
        )
        transaction.properties.update(
            id_bytes=frames.id_bytes,
            dictionary=hashlib.sha256(frames.dictionary).hexdigest(),
        )
        write_partition = partial(
            _write_shard, encoder=encoder, frames=frames, level=level, folder=folder
        )
        transaction.replace(
            INDEX, map_batches(sorted_texts, write_partition, INDEX.schema)
        )

        # The unpartitioned window is safe because it processes only one row per shard.
        shard_sizes = (
            transaction.read(INDEX)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        transaction.replace(
            SHARD_STARTS, shard_sizes.select("shard", shard_start.alias("shard_start"))
        )


def read_token_store(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Return ``doc_id, start, ids, stored_bytes`` for the documents whose index row matches ``where``.

    Only the matching frames are read. ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the
    document's global token offset. The job fails if a shard is corrupt or was written with a different dictionary.
    """
    version = VersionedStore(spark, path).current()
    if not version.folders("shards"):
        raise FileNotFoundError(f"No token store has been written to {path}")
    folder = HadoopPath(spark, version.folders("shards")[0]).qualified()
    frames = FrameFormat(
        version.properties["id_bytes"],
        HadoopPath(spark, f"{folder}/{_DICTIONARY_FILE}").read(),
    )
    matching_entries = (
        version.read(INDEX).filter(where).join(version.read(SHARD_STARTS), "shard")
    )
    ranges = matching_entries.select(
        F.concat(F.lit(f"{folder}/"), "shard").alias("path"),
        "offset",
        "n_bytes",
        "doc_id",
        (F.col("shard_start") + F.col("token_offset")).alias("start"),
    )
    schema = "doc_id bigint, start bigint, ids binary, stored_bytes bigint"
    return map_batches(
        repartition_ranges(ranges), partial(_read_frames, frames=frames), schema
    )


def _train_dictionary(
    docs: DataFrame,
    encoder: TokenEncoder,
    frames: FrameFormat,
    dictionary_bytes: int,
    max_samples: int,
) -> bytes:
    def serialize_token_ids(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(texts)
        return binary_array(ids.astype(frames.id_type), offsets)

    serialized_ids = apply_text_udf(docs.sparkSession, serialize_token_ids, "binary")
    samples = (
        sample_documents(docs, max_samples)
        .groupBy("doc_id")
        .agg(F.min(serialized_ids).alias("ids"))
    )
    short_samples = samples.filter(F.length("ids") <= _MAX_SAMPLE_BYTES).toArrow()[
        "ids"
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, sorted(set(short_samples.to_pylist())), k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few samples, in which case a dictionary would not help anyway.
        return b""


def _write_shard(
    batches: Batches,
    encoder: TokenEncoder,
    frames: FrameFormat,
    level: int,
    folder: str,
) -> Batches:
    doc_batches = rebatch_by_text_size(batches, ENCODING_SLICE_BYTES)
    if (first_batch := next(doc_batches, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, frames.shared_dictionary(), write_checksum=True, write_dict_id=False
    )
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.zids"
    n_tokens = 0
    with create_file(f"{folder}/{shard}") as file:
        n_bytes = file.write(frames.header)
        for docs in chain([first_batch], doc_batches):
            ids, offsets = encoder.encode(docs["text"])
            ids = ids.astype(frames.id_type)
            compressed = [
                compressor.compress(ids[start:stop])
                for start, stop in pairwise(offsets)
            ]
            sizes = np.array([len(frame) for frame in compressed])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "shard": pa.repeat(shard, len(docs)),
                    "offset": n_bytes + lengths_to_offsets(sizes)[:-1],
                    "n_bytes": sizes,
                    "token_offset": n_tokens + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            n_bytes += file.write(b"".join(compressed))
            n_tokens += len(ids)


def _read_frames(batches: Batches, frames: FrameFormat) -> Batches:
    decompressor = zstandard.ZstdDecompressor(frames.shared_dictionary())
    validated_path = None
    for batch, compressed in read_ranges(batches):
        if (path := batch["path"][0].as_py()) != validated_path:
            with open_file(path) as file:
                if file.read(len(frames.header)) != frames.header:
                    raise ValueError(
                        f"{path} was not written with this store's dictionary"
                    )
            validated_path = path
        ids = [
            np.frombuffer(decompressor.decompress(frame), frames.id_type)
            for frame in compressed
        ]
        uint32_ids = binary_array(
            np.concatenate(ids).astype(ID_TYPE),
            lengths_to_offsets([len(array) for array in ids]),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "ids": uint32_ids,
                "stored_bytes": batch["n_bytes"],
            }
        )
