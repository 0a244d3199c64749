"""DuckDB reference SQL for the queries in ``counting``."""

from gramsieve.queries.sql_parts import IS_BYTE, corpus_terms, occurrences, build_query

_DOCUMENT_COUNTS = "SELECT doc_id, term, count(*) AS tf FROM occ GROUP BY ALL"

TERM_FREQUENCIES = build_query(_DOCUMENT_COUNTS, **corpus_terms("byte_files"))

CLASS_TERM_FREQUENCIES = build_query(
    "SELECT label, term, count(*) AS tf, count(DISTINCT doc_id) AS n_docs FROM seen GROUP BY ALL",
    **corpus_terms("byte_files", 2, IS_BYTE),
)

TERM_FREQUENCY_MAPS = build_query(
    """SELECT doc_id, '{' || string_agg('"' || term || '":' || tf, ',' ORDER BY term) || '}' AS counts,
              count(*) AS n_terms, sum(tf)::BIGINT AS n_occurrences
       FROM frequencies GROUP BY doc_id""",
    **corpus_terms("byte_files", 1, IS_BYTE),
    frequencies=_DOCUMENT_COUNTS,
)


def _training_size_sql(n: int) -> str:
    return build_query(
        f"""SELECT {n} AS n, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences,
                   count(DISTINCT term) AS n_terms, count(DISTINCT term) / pow(256, {n}) AS vocabulary_ratio
            FROM seen""",
        **corpus_terms("byte_files", n),
    )


TRAINING_SIZE = " UNION ALL ".join(f"({_training_size_sql(n)})" for n in (1, 2, 3, 4))

IDF_BY_DOCUMENT = build_query(
    """SELECT term, count(DISTINCT doc_id) AS df, ln((SELECT count(DISTINCT doc_id) FROM corpus) / df) AS idf
       FROM occ GROUP BY term""",
    **corpus_terms("asm_files"),
)

IDF_BY_CLASS = build_query(
    "SELECT term, count(DISTINCT label) AS df, ln((SELECT count(*) FROM seen) / df) AS idf FROM seen GROUP BY term",
    **corpus_terms("byte_files", 3, IS_BYTE),
)

WEIGHTED_TF = build_query(
    """SELECT label, term, count(*) AS tf, count(*) * weight AS weighted
       FROM seen LEFT JOIN term_weights USING (term) GROUP BY label, term, weight""",
    **corpus_terms("byte_files"),
)

TFIDF_BY_DOCUMENT = build_query(
    "SELECT *, tf * ln((SELECT count(*) FROM corpus) / count(*) OVER (PARTITION BY term)) AS tfidf FROM frequencies",
    corpus="SELECT doc_id AS path, doc_id, text FROM documents",
    occ=occurrences(),
    frequencies=_DOCUMENT_COUNTS,
)

DOCUMENT_LIKELIHOODS = build_query(
    """SELECT doc_id, term, tf / total AS likelihood, (tf + 1) / (total + 256) AS smoothed, 1 / (total + 256) AS unseen
       FROM (SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS total FROM frequencies)""",
    **corpus_terms("byte_files", 1, IS_BYTE),
    frequencies=_DOCUMENT_COUNTS,
)

INFORMATIVE_TERMS = build_query(
    "SELECT * FROM informations ORDER BY round(information, 9) DESC, term LIMIT 500",
    **corpus_terms("byte_files", 4, IS_BYTE),
    sizes="""
        SELECT model, label, count(*) AS size, sum(count(*)) OVER () AS everyone
        FROM trained SEMI JOIN corpus USING (doc_id) GROUP BY model, label""",
    cells="""
        SELECT term, df, size, everyone, coalesce(hits, 0) AS has, size - coalesce(hits, 0) AS lacks
        FROM (SELECT model, term, count(DISTINCT doc_id) AS df FROM seen GROUP BY ALL) JOIN sizes USING (model)
        LEFT JOIN (SELECT label, term, count(DISTINCT doc_id) AS hits FROM seen GROUP BY ALL) USING (label, term)""",
    informations="""
        SELECT term, df, fsum(
            CASE WHEN has > 0 THEN has / everyone * ln(has * everyone / (df * size)) ELSE 0 END
            + CASE WHEN lacks > 0 THEN lacks / everyone * ln(lacks * everyone / ((everyone - df) * size)) ELSE 0 END
        ) AS information
        FROM cells GROUP BY term, df""",
)

UNSEEN_TERM_RATES = build_query(
    """SELECT doc_id, count(*) AS n_occurrences, count(*) FILTER (term NOT IN (SELECT term FROM seen)) AS n_unseen,
              avg((term NOT IN (SELECT term FROM seen))::INT) AS unseen_rate
       FROM tested GROUP BY doc_id""",
    **corpus_terms("asm_files", 2),
)
