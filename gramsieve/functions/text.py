"""Column expressions for file names, tokens and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace matches Python's str.split(): the Unicode White_Space property plus the separators U+001C to U+001F.
# Java matches the property many times faster than the equivalent character ranges.
_WHITESPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
_TOKEN_CHARACTER = r"[^\p{IsWhite_Space}\x1C-\x1F]"

_PADDING = rf"\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z"
_TOKEN = f"{_TOKEN_CHARACTER}+"
_BYTE_TOKEN = f"(?<!{_TOKEN_CHARACTER})[0-9A-F][0-9A-F](?!{_TOKEN_CHARACTER})"


def trim(value: Column | str) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(value, _PADDING, "")


def path_stem(path: Column | str) -> Column:
    """Return the document id of a path: its trimmed basename without the final extension."""
    return F.regexp_replace(trim(F.substring_index(path, "/", -1)), r"\.[^.]*\z", "")


def tokens(text: Column | str) -> Column:
    """Split text on whitespace, preserving order and without normalizing. Null text yields an empty array."""
    return _extract_matches(text, _TOKEN)


def byte_tokens(text: Column | str) -> Column:
    """Extract the tokens that are exactly two uppercase hex digits."""
    return _extract_matches(text, _BYTE_TOKEN)


def has_tokens(text: Column | str) -> Column:
    """Check whether the text contains a token, short-circuiting on the first match."""
    return F.coalesce(text, F.lit("")).rlike(_TOKEN_CHARACTER)


def validate_ngram_order(n: int) -> None:
    """Raise ``ValueError`` unless the n-gram order is a positive integer."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a whole number of at least 1, not {n!r}")


def token_windows(token_array: Column, width: int) -> Column:
    """Return one sliding-window struct ``(token_1, ..., token_<width>)`` per position, null-padded at the end."""
    validate_ngram_order(width)
    length = F.size(token_array)
    return F.arrays_zip(
        *[
            F.slice(token_array, start, length).alias(f"token_{start}")
            for start in range(1, width + 1)
        ]
    )


def window_term(window: Column, n: int) -> Column:
    """Join the first ``n`` tokens of a window with spaces; return null if any of them is null."""
    parts = [window["token_1"]]
    for position in range(2, n + 1):
        parts += [F.lit(" "), window[f"token_{position}"]]
    return F.concat(*parts)


def ngram_count(token_array: Column, n: int | Column) -> Column:
    """Return the number of n-grams in a token array."""
    return F.greatest(F.size(token_array) - n + 1, F.lit(0))


def ngrams(token_array: Column, n: int) -> Column:
    """Return all overlapping n-grams in order, without padding or deduplication."""
    validate_ngram_order(n)
    if n == 1:
        return token_array
    windows = F.slice(token_windows(token_array, n), 1, ngram_count(token_array, n))
    return F.transform(windows, lambda window: window_term(window, n))


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
