"""Extract term occurrences and term counts from a corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.filters import AllTokens, TokenFilter
from gramsieve.functions.text import (
    validate_ngram_order,
    ngrams,
    token_windows,
    window_term,
)
from gramsieve.plans.sizing import create_literal_df

BYTE_VALUES = 256


@dataclass(frozen=True)
class TermSpec:
    """Term definition: ``n`` consecutive tokens that pass ``token_filter``, joined by single spaces.

    If ``buckets`` is set, terms are hashed into that many buckets to bound the vocabulary size. A
    multi-token term is then also counted in the bucket of its first token, so that rare terms and
    terms with hash collisions still contribute signal.
    """

    n: int = 1
    token_filter: TokenFilter = AllTokens()
    buckets: int | None = None

    def __post_init__(self) -> None:
        validate_ngram_order(self.n)
        if self.buckets is not None and self.buckets < 1:
            raise ValueError(f"buckets must be at least 1, not {self.buckets!r}")

    def describe(self) -> str:
        """Return a description of the n-gram order, filter and buckets that is stable across sessions."""
        hashing = f" in {self.buckets} buckets" if self.buckets else ""
        return f"{self.n}-grams of {self.token_filter.describe()}{hashing}"


def explode_terms(tokenized: DataFrame, spec: TermSpec) -> DataFrame:
    """Explode ``tokens`` into one row per ``term``, with its 1-based position in ``term_pos``.

    Terms never span a null token.
    """
    if spec.n == 1:
        windows, term = F.col("tokens"), F.col("window")
    else:
        windows = token_windows(F.col("tokens"), spec.n)
        term = window_term(F.col("window"), spec.n)
    exploded = (
        tokenized.select("*", F.posexplode_outer(windows).alias("offset", "window"))
        .withColumns({"term_pos": F.col("offset").cast("long") + 1, "term": term})
        .filter(F.col("term").isNotNull())
        .drop("tokens", "offset", "window")
    )
    return (
        exploded
        if spec.buckets is None
        else exploded.withColumn(
            "term", F.explode(_hash_to_buckets(F.col("term"), spec))
        )
    )


def extract_occurrences(corpus: DataFrame, spec: TermSpec = TermSpec()) -> DataFrame:
    """Return one row per term occurrence. Terms can span line breaks but not corpus rows."""
    return explode_terms(spec.token_filter.tokenize(corpus), spec)


def extract_term_lists(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``<keys>, terms``, where ``terms`` is the ordered array of term occurrences in each corpus row."""
    terms = ngrams(F.col("tokens"), spec.n)
    if spec.buckets is not None:
        terms = F.flatten(F.transform(terms, lambda term: _hash_to_buckets(term, spec)))
    return spec.token_filter.tokenize(corpus).select(*keys, terms.alias("terms"))


def explode_terms_by_order(tokenized: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Explode ``tokens`` into one ``offset, n, term`` row per occurrence and n-gram order, in a single pass."""
    terms = [
        F.struct(F.lit(n).alias("n"), window_term(F.col("window"), n).alias("term"))
        for n in orders
    ]
    return (
        tokenized.select(
            "*",
            F.posexplode(token_windows(F.col("tokens"), max(orders))).alias(
                "offset", "window"
            ),
        )
        .select("*", F.inline(F.array(*terms)))
        .filter(F.col("term").isNotNull())
        .drop("tokens", "window")
    )


def term_frequencies(
    corpus: DataFrame, spec: TermSpec = TermSpec(), keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Count occurrences (``tf``) per key and term. The key can be a document, a class or a composite key."""
    return (
        extract_occurrences(corpus, spec)
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("tf"))
    )


def frequency_maps(
    frequencies: DataFrame, key: str = "doc_id", shards: int = 1
) -> DataFrame:
    """Aggregate counts into ``key, shard, counts``, where ``counts`` maps terms, in ascending order, to ``tf``.

    Each map is a single value held by one task. One shard is enough for a closed vocabulary such as
    bytes; for an open vocabulary, ``shards`` splits each key's terms across that many maps.

    ``frequencies`` has either ``term, tf`` rows or ``counts`` arrays of them. Aggregating rows requires a sort,
    so an array flagged ``is_whole`` (the only one for its key) is converted to a map without a shuffle.
    """
    if "is_whole" in frequencies.columns:
        partial_counts = frequencies.filter("NOT is_whole").select(
            key, F.inline("counts")
        )
        return frequency_maps(partial_counts, key, shards).union(
            _build_shard_maps(frequencies.filter("is_whole"), key, shards)
        )
    return frequencies.groupBy(
        key, _shard_id(F.col("term"), shards).alias("shard")
    ).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("term", "tf")))).alias(
            "counts"
        ),
        F.count("*").alias("n_terms"),
        F.sum("tf").alias("n_occurrences"),
    )


def corpus_size(
    corpus: DataFrame, orders: Sequence[int], token_filter: TokenFilter = AllTokens()
) -> DataFrame:
    """Compute exact counts of documents with terms, occurrences and distinct terms for each n-gram order ``n``.

    ``vocabulary_ratio`` is the distinct term count divided by the 256^n that byte smoothing assumes. Tasks that
    scan text hold only highest-order terms; lower orders are derived from the distinct highest-order terms.
    """
    max_order = max(orders)
    # Pad each file with empty tokens so that every lower-order term is a prefix of a highest-order term.
    padded = token_filter.tokenize(corpus.select("doc_id", "text")).select(
        F.struct("doc_id", F.size("tokens").alias("n_tokens")).alias("file"),
        F.concat("tokens", F.array_repeat(F.lit(""), max_order - 1)).alias("tokens"),
    )
    # Emit an extra row per file with its first term, so that a single scan collects both terms and files.
    terms_and_files = (
        explode_terms_by_order(padded, [max_order])
        .selectExpr(
            "stack(2, term, NULL, NULL, if(offset = 0, file, NULL)) AS (term, file)"
        )
        .dropna(how="all")
        .groupBy("term", "file")
        .agg(F.count("file").alias("n_files"))
    )
    occurrences_per_file = F.greatest(F.col("file.n_tokens") - F.col("n") + 1, F.lit(0))
    sizes = (
        _roll_up_terms(terms_and_files, max_order)
        .groupBy("n")
        .agg(
            F.count_distinct(
                F.when(occurrences_per_file > 0, F.col("file.doc_id"))
            ).alias("n_docs"),
            F.sum(occurrences_per_file * F.col("n_files")).alias("n_occurrences"),
            F.sum("n_terms").alias("n_terms"),
        )
    )
    return (
        create_literal_df(corpus.sparkSession, [{"n": n} for n in orders], "n int")
        .join(sizes, "n", "left")
        .fillna(0)
        .withColumn(
            "vocabulary_ratio", F.col("n_terms") / F.pow(F.lit(BYTE_VALUES), "n")
        )
    )


def _build_shard_maps(count_arrays: DataFrame, key: str, shards: int) -> DataFrame:
    """Build one map per non-empty shard of each row's ``counts``. An empty array produces no rows."""
    used_shards = F.array_distinct(
        F.transform("counts", lambda entry: _shard_id(entry["term"], shards))
    )
    return (
        count_arrays.withColumn("shard", F.explode(used_shards))
        .withColumn(
            "entries",
            F.filter(
                "counts",
                lambda entry: _shard_id(entry["term"], shards) == F.col("shard"),
            ),
        )
        .select(
            key,
            "shard",
            F.map_from_entries(F.sort_array("entries")).alias("counts"),
            F.size("entries").cast("long").alias("n_terms"),
            F.expr("aggregate(entries, 0L, (total, entry) -> total + entry.tf)").alias(
                "n_occurrences"
            ),
        )
    )


def _shard_id(term: Column, shards: int) -> Column:
    return F.pmod(F.hash(term), F.lit(shards))


def _roll_up_terms(df: DataFrame, max_order: int) -> DataFrame:
    """Roll up distinct padded ``max_order``-grams into ``n, n_terms`` rows that sum to each order's vocabulary size.

    Each step drops the last token and groups by the remaining prefix. File rows pass through.
    """
    is_unpadded = (~F.col("term").endswith(" ")).cast("long")
    count_cols = [f"terms_{n}" for n in range(1, max_order + 1)]
    df = df.withColumn(count_cols[-1], is_unpadded)
    for n in range(max_order - 1, 0, -1):
        df = (
            df.groupBy(F.substring_index("term", " ", n).alias("term"), "file")
            .agg(*[F.sum(name).alias(name) for name in ["n_files", *count_cols[n:]]])
            .withColumn(count_cols[n - 1], is_unpadded)
        )
    by_order = [
        F.struct(F.lit(n).alias("n"), F.col(name).alias("n_terms"))
        for n, name in enumerate(count_cols, start=1)
    ]
    return df.select("file", "n_files", F.inline(F.array(*by_order)))


def _hash_to_buckets(term: Column, spec: TermSpec) -> Column:
    hash_inputs = [term] if spec.n == 1 else [term, F.substring_index(term, " ", 1)]
    return F.array(
        *[
            F.pmod(F.xxhash64(value), F.lit(spec.buckets)).cast("string")
            for value in hash_inputs
        ]
    )
