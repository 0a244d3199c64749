"""Dictionary-encoded words for a batch of texts, so per-word computation runs once per distinct word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gramsieve.llm.common.tasks import lengths_to_parent_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the offsets delimiting each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # Arrow splits an empty string into one empty word, whereas a null yields no words.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def count_pairs(
    left: np.ndarray, right: np.ndarray, n_right: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct pairs in two code arrays and return left codes, right codes and counts, sorted by pair."""
    pairs, counts = np.unique(
        left.astype(np.int64) * n_right + right, return_counts=True
    )
    return *np.divmod(pairs, max(n_right, 1)), counts


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts, where text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words and dictionary-encode them."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.lengths)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the selected words in each text; ``positions`` is an index array or a boolean mask."""
        return np.bincount(self.owners[positions], minlength=len(self.lengths))

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum an integer or boolean value, given per vocabulary entry, over the words of each text."""
        values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, values, len(self.lengths)).astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of ``width`` words that fit within a single text."""
        return np.flatnonzero(
            np.arange(len(self.codes)) + width <= self.offsets[1:][self.owners]
        )

    def stutters(self) -> np.ndarray:
        """Return the positions of words that are immediately repeated within the same text."""
        starts = self.window_starts(2)
        return starts[self.codes[starts] == self.codes[starts + 1]]
