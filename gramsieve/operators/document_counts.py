"""Term and document frequencies, computed with minimal shuffling by document.

There are about as many (document, term) pairs as tokens, so shuffling them costs more than shuffling
the corpus. Most documents consist of a single file, and their terms can be counted map-side. Only
the remaining documents need an aggregation by document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.corpus import split_by_file_count
from gramsieve.operators.terms import TermSpec, term_frequencies, extract_term_lists

# Sorting an array of terms is faster than hashing them as long as the array fits in the CPU cache.
MAX_SORTED_TERMS = 16_384
MAX_SORTED_TEXT_BYTES = 65_536


def document_term_frequencies(
    corpus: DataFrame,
    spec: TermSpec = TermSpec(),
    keys: Sequence[str] = ("doc_id",),
    as_lists: bool = False,
) -> DataFrame:
    """Compute ``tf`` per document and term. ``keys`` are ``doc_id`` and any columns functionally dependent on it.

    With ``as_lists``, returns ``<keys>, counts, is_whole``, where ``counts`` is an array of ``term, tf``. A document
    counted map-side has a single row with ``is_whole`` set. Other documents may be too large for a single row and
    have one row per term. In this mode, files with a null id are treated as one document.
    """
    is_short = F.octet_length("text") <= MAX_SORTED_TEXT_BYTES
    single_file_docs, other_docs = split_by_file_count(
        corpus, is_short & F.col("doc_id").isNotNull() if as_lists else is_short
    )
    term_lists = extract_term_lists(single_file_docs, spec, keys)
    aggregated_counts = term_frequencies(other_docs, spec, keys)
    if not as_lists:
        return _count_terms_in_arrays(term_lists, keys).union(aggregated_counts)
    map_side_counts = _count_terms_in_arrays(
        term_lists, keys, lambda counts: counts.alias("counts")
    ).withColumn("is_whole", F.lit(True))
    return map_side_counts.union(
        aggregated_counts.select(*keys, F.array(F.struct("term", "tf")), F.lit(False))
    )


def partial_frequencies(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return partial counts ``<keys>, term, tf`` that sum to the term frequencies, without a shuffle.

    Each distinct term has one row per file, or per chunk of a long file.
    """
    return _count_terms_in_arrays(_split_into_chunks(corpus, spec, keys), keys)


def count_terms_per_chunk(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str]
) -> DataFrame:
    """Return ``<keys>, stretch_no, counts``, with one array of ``term, tf`` per chunk. Every file has a chunk 0."""
    return _count_terms_in_arrays(
        _split_into_chunks(corpus, spec, keys),
        [*keys, "stretch_no"],
        lambda counts: counts.alias("counts"),
    )


def distinct_terms(corpus: DataFrame, spec: TermSpec, keys: Sequence[str]) -> DataFrame:
    """Return one ``<keys>, term`` row per file and distinct term, without a shuffle."""
    return extract_term_lists(corpus, spec, keys).select(
        *keys, F.explode(F.array_distinct("terms")).alias("term")
    )


def document_frequencies(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_docs``, the exact number of documents that contain the term, per key and term."""
    single_file_docs, other_docs = split_by_file_count(corpus)
    other_doc_terms = (
        distinct_terms(other_docs, spec, [*keys, "doc_id"]).distinct().drop("doc_id")
    )
    doc_terms = distinct_terms(single_file_docs, spec, keys).union(other_doc_terms)
    return doc_terms.groupBy(*keys, "term").agg(F.count("*").alias("n_docs"))


def term_and_document_counts(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str] = ("label",)
) -> DataFrame:
    """Compute ``tf`` and ``n_docs`` per key and term in a single pass over the text."""
    partial_counts = partial_term_and_document_counts(corpus, spec, keys)
    return partial_counts.groupBy(*keys, "term").agg(
        F.sum("tf").alias("tf"), F.sum("n_docs").alias("n_docs")
    )


def partial_term_and_document_counts(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str]
) -> DataFrame:
    """Return partial counts ``<keys>, term, tf, n_docs`` that sum to :func:`term_and_document_counts`."""
    single_file_docs, other_docs = split_by_file_count(corpus)
    # Append each file's distinct terms to its terms: the originals count towards tf, the appended ones towards n_docs.
    exploded_terms = F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias(
        "offset", "term"
    )
    single_file_counts = (
        extract_term_lists(single_file_docs, spec, keys)
        .withColumn("length", F.size("terms"))
        .select(*keys, "length", exploded_terms)
        .selectExpr(
            *keys,
            "term",
            "bigint(offset < length) AS tf",
            "bigint(offset >= length) AS n_docs",
        )
    )
    return single_file_counts.union(
        term_frequencies(other_docs, spec, [*keys, "doc_id"]).select(
            *keys, "term", "tf", F.lit(1)
        )
    )


def _split_into_chunks(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str]
) -> DataFrame:
    chunks = F.expr(
        f"transform(sequence(0, size(terms), {MAX_SORTED_TERMS}), start -> slice(terms, start + 1, {MAX_SORTED_TERMS}))"
    )
    return extract_term_lists(corpus, spec, keys).select(
        *keys, F.posexplode(chunks).alias("stretch_no", "terms")
    )


def _count_terms_in_arrays(
    term_lists: DataFrame,
    keys: Sequence[str],
    project_counts: Callable[[Column], Column] = F.inline,
) -> DataFrame:
    """Count the terms in each array by sorting it and run-length encoding the result."""
    run_boundaries_sql = "filter(sequence(0, size(terms)), i -> get(terms, i - 1) IS DISTINCT FROM get(terms, i))"
    run_length_sql = (
        "(cut, i) -> struct(terms[cut - 1] AS term, bigint(cut - cuts[i]) AS tf)"
    )
    return (
        term_lists.withColumn("terms", F.sort_array("terms"))
        .withColumn("cuts", F.expr(run_boundaries_sql))
        .select(
            *keys,
            project_counts(
                F.expr(f"transform(slice(cuts, 2, size(cuts)), {run_length_sql})")
            ),
        )
    )
