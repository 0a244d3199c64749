"""SQL fragments for the DuckDB reference queries used to test the Spark queries.

The fragments implement the definitions directly, joining every term occurrence to every class, and
share no code with the Spark implementation. Every model-related CTE has a ``model`` column so that
a single query can cover multiple folds or months.
"""

_WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

IS_BYTE = "regexp_full_match(token, '[0-9A-F]{2}')"
IS_OPCODE = "token IN (SELECT token FROM opcodes)"
ORDER_BY_SCORE = "ORDER BY round(score, 9) DESC, label"
ACCURACY = """
    count(*) FILTER (prediction = expected) AS matches, count(prediction) AS total,
    count(*) FILTER (prediction = expected) / nullif(count(prediction), 0) AS accuracy"""

_IDF_EXPRESSIONS = {
    "class": "ln((SELECT count(*) FROM seen s WHERE s.model = seen.model) / count(DISTINCT label))",
    "document": """ln(
        (SELECT count(*) FROM trained t WHERE t.model = seen.model AND t.doc_id IN (SELECT doc_id FROM corpus))
        / count(DISTINCT doc_id))""",
    "none": "1::DOUBLE",
}


def trim(expr: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def stem(path: str) -> str:
    """Return a SQL expression that extracts the document ID (the file stem) from ``path``."""
    basename = f"string_split({path}, '/')[-1]"
    return rf"regexp_replace({trim(basename)}, '\.[^.]*$', '')"


def tokens(text: str) -> str:
    """Return a SQL expression that splits ``text`` on whitespace into a list of tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_WHITESPACE_CHARS}]+')"


def build_query(select_sql: str, **ctes: str) -> str:
    """Prefix ``select_sql`` with materialized CTEs, each of which may reference earlier ones."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items())
        + f"\n{select_sql}"
    )


def files(table: str) -> str:
    """Return SQL that deduplicates a file table and adds ``path`` and ``doc_id``."""
    return f"SELECT DISTINCT *, folder || '/' || file_name AS path, {stem('file_name')} AS doc_id FROM {table}"


def occurrences(n: int = 1, token_filter: str = "true", corpus: str = "corpus") -> str:
    """Return SQL selecting ``path, doc_id, term_pos, term`` for each n-gram of tokens matching ``token_filter``."""
    term_expr = " || ' ' || ".join(
        f"lead(token, {offset}) OVER in_file" for offset in range(n)
    )
    return f"""
        SELECT path, doc_id, row_number() OVER in_file AS term_pos, {term_expr} AS term
        FROM (SELECT path, doc_id, unnest(list) AS token, generate_subscripts(list, 1) AS place
              FROM (SELECT path, doc_id, {tokens("text")} AS list FROM {corpus}))
        WHERE {token_filter}
        WINDOW in_file AS (PARTITION BY path ORDER BY place)
        QUALIFY term IS NOT NULL"""


def corpus_terms(
    table: str, n: int = 1, token_filter: str = "true", labels: str = "train_labels"
) -> dict[str, str]:
    """Return CTEs for ``corpus``, its term occurrences ``occ``, and their train/test :func:`split` by ``labels``."""
    return {"corpus": files(table), "occ": occurrences(n, token_filter)} | split(labels)


def split(labels: str) -> dict[str, str]:
    """Return the train/test split CTEs for a single model trained on ``labels``.

    ``trained`` holds the training labels; ``seen`` and ``tested`` hold the training and test term occurrences.
    """
    return {
        "trained": f"SELECT 0 AS model, doc_id, label FROM {labels} WHERE label IS NOT NULL",
        "seen": "SELECT * FROM occ JOIN trained USING (doc_id)",
        "tested": "SELECT 0 AS model, * FROM occ ANTI JOIN trained USING (doc_id)",
    }


def model(
    vocab_size: str = "256",
    alpha: float = 1.0,
    idf: str = "class",
    log_prior: bool = False,
) -> dict[str, str]:
    """Return CTEs that fit a Naive Bayes model on ``trained`` and ``seen`` and score ``tested``.

    The outputs are ``classes``, ``terms``, ``addends``, ``scores`` and ``predictions``.
    """
    return {
        "idfs": f"SELECT model, term, {_IDF_EXPRESSIONS[idf]} AS idf FROM seen GROUP BY model, term",
        "weights": """
            SELECT model, label, term, count(*) AS tf, idf, count(*) * idf AS weight
            FROM seen JOIN idfs USING (model, term) GROUP BY model, label, term, idf""",
        "shares": """
            SELECT model, label, count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
            FROM trained GROUP BY model, label""",
        "classes": f"""
            SELECT model, label, {"ln(share)" if log_prior else "share"} AS prior, fsum(weight) AS total_weight,
                   fsum(weight) + {alpha}::DOUBLE * ({vocab_size}) AS divisor
            FROM weights JOIN shares USING (model, label) GROUP BY model, label, share""",
        "terms": f"""
            SELECT *, ln((weight + {alpha}) / divisor) AS log_likelihood
            FROM weights JOIN classes USING (model, label)""",
        "addends": f"""
            SELECT model, doc_id, label, term, prior, times * ln((coalesce(weight, 0) + {alpha}) / divisor) AS addend
            FROM (SELECT model, doc_id, term, count(*) AS times FROM tested GROUP BY ALL)
            JOIN classes USING (model) LEFT JOIN weights USING (model, label, term)""",
        "scores": f"""
            SELECT *, row_number() OVER (PARTITION BY model, doc_id {ORDER_BY_SCORE})::INT AS rank_no
            FROM (SELECT model, doc_id, label, prior, prior + fsum(addend) AS score
                  FROM addends GROUP BY model, doc_id, label, prior)""",
        "predictions": "SELECT model, doc_id, label AS prediction, score FROM scores WHERE rank_no = 1",
    }


def outcomes(labels: str = "expected_labels") -> str:
    """Return SQL that left-joins ``predictions`` to ``labels`` to add the ``expected`` label."""
    return f"SELECT p.*, e.label AS expected FROM predictions p LEFT JOIN {labels} e USING (doc_id)"


def entries(folder: str, extension: str, list_filter: str = "true") -> str:
    """Return SQL for non-blank manifest lines matching ``list_filter``, with ``path``, ``doc_id`` and ``label``."""
    return f"""
        SELECT list_name, line_no, '{folder}/' || {trim("m.line")} || '{extension}' AS path, {stem("path")} AS doc_id,
               {trim("l.line")} AS label
        FROM manifest_lines m LEFT JOIN label_lines l USING (list_name, line_no)
        WHERE {trim("m.line")} <> '' AND {list_filter}"""


def latest_entries(relation: str) -> str:
    """Return SQL that keeps the last entry for each document in each manifest."""
    return f"SELECT * FROM {relation} QUALIFY line_no = max(line_no) OVER (PARTITION BY list_name, doc_id)"


OBSERVED_VOCABULARY = "SELECT count(DISTINCT term) FROM seen"

VERDICTS = f"""(
    SELECT {trim("fields[1]")} AS doc_id, arg_max({trim("fields[2]")}, line_no) AS label, max(line_no) AS line_no
    FROM (SELECT line_no, string_split(line, ',') AS fields FROM label_csv_lines)
    WHERE len(fields) = 2 GROUP BY 1)"""

REQUESTED_OBJECTS = f"""
    SELECT DISTINCT name, file_type, file_type || '/' || name || '.' || file_type AS object_key
    FROM (SELECT {trim("line")} AS name, unnest(['bytes', 'asm']) AS file_type
          FROM manifest_lines WHERE list_name = 'fetch')
    WHERE name <> ''"""


def latest_objects(condition: str) -> str:
    """Return SQL for the key, timestamp, size and SHA-256 of each object's latest version matching ``condition``."""
    return f"""
        SELECT DISTINCT object_key, modified_at, octet_length(content) AS n_bytes, sha256(content) AS sha256
        FROM bucket_objects WHERE {condition}
        QUALIFY modified_at = max(modified_at) OVER (PARTITION BY object_key)"""
