"""Counts and ratios used as text quality features, computed exactly over the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gramsieve.llm.common.words import WORD_PATTERN, Words, count_pairs

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words",
    "word_length",
    "line_length",
    "symbol_share",
    "digit_share",
    "punctuation_share",
    "lettered_word_share",
    "upper_case_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeat_word_share",
    "dup_line_share",
)


@dataclass(frozen=True)
class TextStatistics:
    """Per-text values of ``COUNT_COLUMNS`` and a ``FEATURES`` matrix with one row per text.

    ``word_chars`` counts code points in words and ``n_symbols`` counts matches of ``SYMBOL_PATTERN``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    in any window of ``REPEAT_WINDOW`` words that occurs more than once in the text, including its first occurrence.
    """

    counts: dict[str, np.ndarray]
    features: np.ndarray


def compute_text_statistics(texts: pa.Array) -> TextStatistics:
    """Compute statistics for non-null texts. All statistics are zero for an empty text."""
    words = Words.of(texts)
    vocab, n_words = words.vocabulary, words.lengths
    n_lines, n_dup_lines = _count_lines(texts)
    word_chars = words.total(pc.utf8_length(vocab))
    n_symbols = words.total(pc.count_substring_regex(vocab, SYMBOL_PATTERN))
    n_repeat_words = words.count(_repeated_window_mask(words))
    text_indices, _, term_counts = count_pairs(words.owners, words.codes, len(vocab))
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, text_indices, term_counts)

    per_word, per_char, per_line = (
        1 / np.maximum(total, 1) for total in (n_words, word_chars, n_lines)
    )
    features = {
        "log_words": np.log1p(n_words),
        "word_length": word_chars * per_word,
        "line_length": n_words * per_line,
        "symbol_share": n_symbols * per_char,
        "digit_share": words.total(pc.count_substring_regex(vocab, "[0-9]")) * per_char,
        "punctuation_share": words.total(pc.count_substring_regex(vocab, "[[:punct:]]"))
        * per_char,
        "lettered_word_share": words.total(pc.match_substring_regex(vocab, r"\pL"))
        * per_word,
        "upper_case_word_share": words.total(pc.utf8_is_upper(vocab)) * per_word,
        "distinct_word_share": np.bincount(text_indices, minlength=len(texts))
        * per_word,
        "top_word_share": max_term_counts * per_word,
        "stutter_share": words.count(words.stutters()) * per_word,
        "repeat_word_share": n_repeat_words * per_word,
        "dup_line_share": n_dup_lines * per_line,
    }
    counts = dict(
        zip(
            COUNT_COLUMNS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
        )
    )
    return TextStatistics(
        counts, np.column_stack([features[name] for name in FEATURES])
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of lines containing a word and how many of those duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(line_lists.flatten(), WORD_PATTERN)
    lines = line_lists.flatten().filter(has_word).dictionary_encode()
    text_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    deduped_text_indices, _, _ = count_pairs(
        text_indices, lines.indices.to_numpy(), len(lines.dictionary)
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(deduped_text_indices, minlength=len(texts))


def _repeated_window_mask(words: Words) -> np.ndarray:
    # Extend windows one word at a time, pruning those that are unique within their text. Most are pruned as bigrams.
    starts = words.window_starts(REPEAT_WINDOW)
    prefix_ids = words.owners[starts] * len(words.vocabulary) + words.codes[starts]
    for offset in range(1, REPEAT_WINDOW):
        extended_ids = prefix_ids * len(words.vocabulary) + words.codes[starts + offset]
        _, prefix_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
