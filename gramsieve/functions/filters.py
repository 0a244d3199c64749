"""Token filters. Filtering runs before n-gram generation, so an n-gram can span dropped tokens."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.text import byte_tokens, tokens
from gramsieve.plans.sizing import Pinned, materialize_with_stats

MAX_INLINE_TOKENS = 2_000


class TokenFilter(ABC):
    """Base class for filters that select which tokens of a text to keep."""

    @abstractmethod
    def tokenize(self, corpus: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``tokens``, the filtered tokens in their original order."""

    def describe(self) -> str:
        """Return an identifier that is stable across sessions and differs for filters that keep different tokens."""
        return type(self).__name__


@dataclass(frozen=True)
class AllTokens(TokenFilter):
    """Keep all tokens."""

    def tokenize(self, corpus: DataFrame) -> DataFrame:
        return _replace_text_with_tokens(corpus, tokens("text"))


@dataclass(frozen=True)
class ByteTokens(TokenFilter):
    """Keep the bytes of a hex dump, ``00`` to ``FF``; drop addresses, ``??`` and anything else."""

    def tokenize(self, corpus: DataFrame) -> DataFrame:
        return _replace_text_with_tokens(corpus, byte_tokens("text"))


@dataclass(frozen=True)
class Matching(TokenFilter):
    """Keep tokens that fully match a Java regular expression."""

    pattern: str

    def tokenize(self, corpus: DataFrame) -> DataFrame:
        return ColumnPredicate(
            lambda token: token.rlike(rf"\A(?:{self.pattern})\z")
        ).tokenize(corpus)

    def describe(self) -> str:
        return f"Matching({self.pattern!r})"


@dataclass(frozen=True)
class ColumnPredicate(TokenFilter):
    """Keep tokens that satisfy a Spark column predicate."""

    accepts: Callable[[Column], Column]

    def tokenize(self, corpus: DataFrame) -> DataFrame:
        return _replace_text_with_tokens(corpus, F.filter(tokens("text"), self.accepts))

    def describe(self) -> str:
        return f"ColumnPredicate({self.accepts(F.col('token'))})"


@dataclass(frozen=True)
class PythonPredicate(TokenFilter):
    """Keep tokens that satisfy a Python predicate.

    The predicate is called once per distinct token in each Arrow batch, so it must be stateless. Its logic
    cannot be compared across runs, so streaming requires a ``name`` that changes whenever the logic does.
    """

    accepts: Callable[[str], object]
    name: str | None = None

    def tokenize(self, corpus: DataFrame) -> DataFrame:
        predicate = self.accepts

        @F.arrow_udf("array<string>")
        def filter_tokens(token_lists: pa.Array) -> pa.Array:
            flat_tokens = token_lists.flatten()
            encoded = flat_tokens.dictionary_encode()
            dictionary_mask = np.array(
                [bool(predicate(token)) for token in encoded.dictionary.to_pylist()],
                bool,
            )
            token_mask = dictionary_mask[encoded.indices.to_numpy()]
            prefix_counts = np.concatenate([[0], np.cumsum(token_mask)]).astype(
                np.int32
            )
            offsets = token_lists.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                prefix_counts[offsets - offsets[0]], flat_tokens.filter(token_mask)
            )

        return _replace_text_with_tokens(corpus, filter_tokens(tokens("text")))

    def describe(self) -> str:
        if self.name is None:
            raise ValueError(
                "Give the PythonPredicate a name, by which a later run can tell it from another"
            )
        return f"PythonPredicate({self.name!r})"


class KeepList(TokenFilter):
    """Keep tokens that exactly match an entry in the ``token`` column of an allowlist DataFrame.

    A small allowlist is inlined as an ``isin`` predicate. A larger one is joined to the exploded
    tokens, which are then reassembled in order. Both strategies return the same rows.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.select("token").dropna().distinct()

    def tokenize(self, corpus: DataFrame) -> DataFrame:
        if len(self._first_entries) <= MAX_INLINE_TOKENS:
            return ColumnPredicate(
                lambda token: token.isin(self._first_entries)
            ).tokenize(corpus)
        other_cols = [name for name in corpus.columns if name != "text"]
        allowed_tokens = F.sort_array(
            F.collect_set(F.when(F.col("listed"), F.struct("token_pos", "token")))
        )["token"]
        # Duplicate rows have identical tokens, so they collapse into one group and are restored by exploding the count.
        return (
            corpus.withColumn("text_hash", F.md5("text"))
            .select(
                *other_cols,
                "text_hash",
                F.posexplode_outer(tokens("text")).alias("token_pos", "token"),
            )
            .join(self._table.side(), "token", "left")
            .groupBy(*other_cols, "text_hash")
            .agg(
                allowed_tokens.alias("tokens"),
                F.count_if(F.zeroifnull("token_pos") == 0).alias("n_rows"),
            )
            .withColumn("row_no", F.explode(F.sequence(F.lit(1), "n_rows")))
            .select(*other_cols, "tokens")
        )

    def describe(self) -> str:
        n_tokens, fingerprint = self.entries.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("token")))
        ).first()
        return f"KeepList({n_tokens} tokens, {fingerprint})"

    @cached_property
    def _first_entries(self) -> list[str]:
        return [row.token for row in self.entries.take(MAX_INLINE_TOKENS + 1)]

    @cached_property
    def _table(self) -> Pinned:
        return materialize_with_stats(self.entries.withColumn("listed", F.lit(True)))


NAMED_FILTERS = {"all": AllTokens(), "bytes": ByteTokens()}


def _replace_text_with_tokens(corpus: DataFrame, kept: Column) -> DataFrame:
    return corpus.withColumn("tokens", kept).drop("text")
