"""DuckDB SQL equivalents of the queries in ``text``."""

from gramsieve.queries.sql_parts import (
    IS_BYTE,
    IS_OPCODE,
    corpus_terms,
    files,
    occurrences,
    build_query,
    tokens,
)

DOCUMENT_IDS = f"""
    SELECT folder, file_name, doc_id, count(*) OVER (PARTITION BY doc_id) AS n_files FROM ({files("byte_files")})"""

TOKENIZE = f"""
    SELECT folder, file_name, {tokens("text")} AS tokens, len(tokens) AS n_tokens FROM ({files("asm_files")})"""

FILTER_TOKENS = f"""
    SELECT folder, file_name, [token FOR token IN {tokens("text")} IF {IS_BYTE}] AS tokens,
           len(tokens) AS n_kept, len({tokens("text")}) - len(tokens) AS n_dropped
    FROM ({files("byte_files")})"""

FILTER_TOKENS_CUSTOM = rf"""
    SELECT doc_id, [token FOR token IN {tokens("text")} IF regexp_full_match(token, '\pL\pL\pL+')] AS tokens,
           len(tokens) AS n_kept
    FROM documents"""

NGRAMS = build_query(
    """SELECT doc_id, coalesce(list(term ORDER BY term_pos) FILTER (term IS NOT NULL), []) AS terms,
              count(term) AS n_terms
       FROM documents LEFT JOIN occ USING (doc_id) GROUP BY doc_id""",
    corpus="SELECT doc_id AS path, doc_id, text FROM documents",
    occ=occurrences(3),
)

NGRAM_OCCURRENCES = build_query(
    "SELECT folder, file_name, term_pos, doc_id, term FROM occ JOIN corpus USING (path, doc_id)",
    corpus=files("asm_files"),
    occ=occurrences(2, IS_OPCODE),
)

JOINED_DUMP_LINES = """
    SELECT file_name AS path, file_name AS doc_id, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM (SELECT DISTINCT * FROM dump_lines) GROUP BY file_name"""

NGRAM_COUNTS_ACROSS_LINES = build_query(
    "SELECT path AS file_name, term, count(*) AS tf FROM occ GROUP BY ALL",
    corpus=JOINED_DUMP_LINES,
    occ=occurrences(3, IS_BYTE),
)

RELABEL = build_query("SELECT label, term FROM seen", **corpus_terms("asm_files"))
