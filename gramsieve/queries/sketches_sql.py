"""DuckDB reference SQL for the exact values that the queries in ``sketches`` estimate."""

from gramsieve.queries.sql_parts import IS_BYTE, corpus_terms, build_query, tokens


def _vocabulary_size_sql(n: int) -> str:
    select_sql = f"""
        SELECT label, {n} AS n, count(*) AS n_occurrences, count(DISTINCT term) AS n_terms FROM seen GROUP BY label"""
    return build_query(select_sql, **corpus_terms("byte_files", n, IS_BYTE))


EXACT_VOCABULARY_SIZES = " UNION ALL ".join(
    f"({_vocabulary_size_sql(n)})" for n in (1, 2, 3, 4, 6)
)

EXACT_6GRAM_COUNTS = build_query(
    """SELECT label, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS n_occurrences
       FROM seen GROUP BY label, term""",
    **corpus_terms("byte_files", 6, IS_BYTE),
)

EXACT_DOCUMENT_FREQUENCIES = build_query(
    """SELECT term, count(DISTINCT doc_id) AS df, (SELECT count(DISTINCT doc_id) FROM corpus) AS n_docs
       FROM occ GROUP BY term""",
    **corpus_terms("byte_files", 2, IS_BYTE),
)

EXACT_DOCUMENT_LENGTHS = build_query(
    f"""SELECT label, sum(len({tokens("text")}))::BIGINT AS length
        FROM corpus JOIN trained USING (doc_id) GROUP BY label, doc_id""",
    **corpus_terms("byte_files"),
)
