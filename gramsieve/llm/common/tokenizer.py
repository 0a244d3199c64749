"""Tokenize texts into token ids using a ``tokenizers`` library file."""

import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gramsieve.llm.common.tasks import (
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
)
from gramsieve.llm.common.words import Words
from gramsieve.sources.hadoop import HadoopPath

ID_TYPE = np.dtype("<u4")
# Larger slices contain a higher proportion of repeated words.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024

_MAX_REMEMBERED_BYTES = 24 * 1024 * 1024
_WORDS_PER_CALL = 256
_DETACHED = ".,;:!?#$%&*"
_IS_LETTER, _IS_DETACHED = (
    np.isin(range(256), list(chars.encode()))
    for chars in (string.ascii_letters, _DETACHED)
)
_PROBE = "It's 12 o'clock,  isn't\tit?\r\n\nNaïve \N{COMBINING ACUTE ACCENT} ΟΔΟΣ 漢字 a\x0bb\x0cc wait... 's"


@dataclass(frozen=True)
class TokenEncoder:
    """Encodes each text without special tokens, padding or truncation, and appends ``end_id``."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "TokenEncoder":
        """Read a tokenizer file once and broadcast it to the executors."""
        if not 0 <= end_id <= np.iinfo(ID_TYPE).max:
            raise ValueError(
                f"end_id must be an unsigned 32-bit integer, not {end_id!r}"
            )
        return cls(
            spark.sparkContext.broadcast(HadoopPath(spark, path).read().decode()),
            end_id,
        )

    def largest_id(self) -> int:
        """Return the largest token id the encoder can produce."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition.value).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, offsets = _get_worker_tokenizer(self.definition.value).encode(texts)
        return np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class _CachingTokenizer:
    """Caches token ids per word, since a lookup is several times faster than encoding the word again.

    Caching requires a tokenizer that never merges across whitespace or between a letter and following punctuation.
    This is checked with a probe string; tokenizers that fail the check fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )
        self._uses = np.zeros(0, np.int32)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE, *added_tokens, *[f"word{char} a{char}b" for char in _DETACHED]]
        )
        self._word_by_word = (
            self._ids(probe) == self._encode_by_word(pa.array([probe]))[0].tolist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._word_by_word:
            return self._encode_by_word(texts)
        id_lists = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_detach_punctuation(texts))
        id_lists = self._look_up(words.vocabulary).take(words.codes)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._encode_words(words.take(misses))]
        )
        self._uses = np.concatenate(
            [self._uses + (word_indices >= 0), np.ones(len(misses), np.int32)]
        )
        id_lists = self._known["ids"].take(cache_indices)
        while self._known.nbytes > _MAX_REMEMBERED_BYTES:
            retained_indices = np.argsort(self._uses, kind="stable")[
                len(self._uses) // 4 + 1 :
            ]
            self._known, self._uses = (
                self._known.take(retained_indices),
                self._uses[retained_indices],
            )
        return id_lists

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        ids = [np.zeros(0, ID_TYPE)]
        lengths = [np.zeros(0, np.int64)]
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        id_lists = list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
        return pa.record_batch({"word": words, "ids": id_lists})


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and following punctuation, so sentence-final words reuse the same cache key."""
    data, offsets = to_byte_buffer(texts)
    punct_positions = np.flatnonzero(_IS_DETACHED.take(data))
    insert_at = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    return binary_array(
        np.insert(data, insert_at, ord(" ")),
        offsets + np.searchsorted(insert_at, offsets),
    ).view(pa.string())


@lru_cache(maxsize=1)
def _get_worker_tokenizer(tokenizer_json: str) -> _CachingTokenizer:
    return _CachingTokenizer(tokenizer_json)
