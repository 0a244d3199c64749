"""Extract and count *cues* (lexicon entries): lowercase words without punctuation, or *stems* such as ``idiot*``."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gramsieve.llm.common.linear import SparseRows
from gramsieve.llm.common.words import Words, count_pairs

STEM_LENGTHS = (4, 5, 6, 7)
STEM_WILDCARD = "*"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OUTER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


def is_valid_cue(entry: str) -> bool:
    """Return whether a lexicon entry is a normalized word or a stem of a supported length."""
    term = entry.removesuffix(STEM_WILDCARD)
    is_normalized = term.encode().lower().translate(_PUNCTUATION_TO_SPACE).split() == [
        term.encode()
    ]
    return is_normalized and (term == entry or len(term) in STEM_LENGTHS)


@dataclass(frozen=True)
class Cues:
    """The words of a batch of texts and each vocabulary entry's ``forms``: all whole words, then stems by length."""

    words: Words
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Cues":
        """Extract cues from non-null texts, treating ASCII punctuation as a word separator."""
        lowercased = pc.utf8_lower(texts)
        validity, offsets, data = lowercased.buffers()
        normalized_data = pa.py_buffer(
            data.to_pybytes().translate(_PUNCTUATION_TO_SPACE)
        )
        words = Words.of(
            pa.Array.from_buffers(
                lowercased.type, len(lowercased), [validity, offsets, normalized_data]
            )
        )
        trimmed = pc.utf8_trim(words.vocabulary, _OUTER_PUNCTUATION).cast(pa.string())
        lengths = pc.utf8_length(trimmed)
        forms = [pc.if_else(pc.greater(lengths, 0), trimmed, None)]
        for length in STEM_LENGTHS:
            stemmable = pc.if_else(pc.greater_equal(lengths, length), trimmed, None)
            forms.append(
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(stemmable, 0, length), STEM_WILDCARD, ""
                )
            )
        return cls(words, pa.concat_arrays(forms))

    def distinct(self) -> pa.Array:
        """Return the distinct cues that occur in the texts."""
        return self.forms.drop_null().unique()

    def count(self, lexicon: pa.Array) -> SparseRows:
        """Count the occurrences of each ``lexicon`` cue in each text. The lexicon must not contain duplicates."""
        lexicon_indices = (
            pc.index_in(self.forms, lexicon)
            .fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS), -1)
        )
        positions = np.flatnonzero((lexicon_indices >= 0).any(axis=0)[self.words.codes])
        columns = lexicon_indices[:, self.words.codes[positions]]
        rows = np.broadcast_to(self.words.owners[positions], columns.shape)
        text_indices, cue_indices, counts = count_pairs(
            rows[columns >= 0], columns[columns >= 0], len(lexicon)
        )
        return SparseRows(
            np.bincount(text_indices, minlength=len(self.words.lengths)),
            cue_indices,
            counts,
            len(lexicon),
        )
