"""DuckDB reference SQL for the queries in ``runs``."""

from gramsieve.queries import sql_parts as parts
from gramsieve.queries.sql_parts import build_query


def _manifest_run_ctes(table: str, n: int, training: str, test: str) -> dict[str, str]:
    return {
        "corpus": parts.files(table),
        "occ": parts.occurrences(n),
        "training": training,
        "test": test,
        "trained": f"SELECT 0 AS model, doc_id, label FROM ({parts.latest_entries('training')}) WHERE label IS NOT NULL",
        "seen": "SELECT * FROM occ JOIN trained USING (doc_id) WHERE path IN (SELECT path FROM training)",
        "tested": "SELECT 0 AS model, * FROM occ WHERE path IN (SELECT path FROM test)",
    }


CLASSIFY_CORPUS = build_query(
    "SELECT doc_id, prediction FROM predictions",
    **_manifest_run_ctes(
        "byte_files",
        n=1,
        training=parts.entries("data/bytes", ".bytes", "list_name = 'train'"),
        test=parts.entries("data/bytes", ".bytes", "list_name = 'test'"),
    ),
    **parts.model(),
)

CLASSIFY_AND_EVALUATE = build_query(
    f"SELECT {parts.ACCURACY} FROM outcomes",
    **_manifest_run_ctes(
        "asm_files",
        n=2,
        training=parts.entries("data/asm", ".asm", "list_name = 'asm_train'"),
        test=parts.entries("holdout/asm", ".asm", "list_name = 'asm_test'"),
    ),
    **parts.model("65536", alpha=0.5),
    outcomes=parts.outcomes(f"({parts.latest_entries('test')})"),
)

CLASSIFY_WITH_CSV_LABELS = build_query(
    "SELECT doc_id, prediction FROM predictions",
    **parts.corpus_terms("byte_files", 2, parts.IS_BYTE, labels=parts.VERDICTS),
    **parts.model("65536"),
)

FETCH_CORPUS = build_query(
    """SELECT name, file_type,
              CASE WHEN modified_at IS NULL THEN 'absent'
                   WHEN n_bytes IS NULL THEN 'unreadable' ELSE 'copied' END AS status,
              n_bytes, sha256
       FROM wanted LEFT JOIN latest USING (object_key)""",
    wanted=parts.REQUESTED_OBJECTS,
    latest=parts.latest_objects("true"),
)

# Match valid 2- to 4-byte UTF-8 sequences in DuckDB's escaped BLOB representation.
_UTF8_CONTINUATION_BYTE = r"\\x[89AB]."
_UTF8_SEQUENCE = (
    rf"\\x(C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|\\x(E0\\x[AB].|ED\\x[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}"
    rf"|\\x(F0\\x[9AB].|F4\\x8.|F[1-3]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
)
_DECODED_TEXT = rf"""
    decode(array_to_string([
        if(regexp_full_match(piece, '\\x[89A-F].'), '\xEF\xBF\xBD', piece)
        FOR piece IN regexp_extract_all(content::VARCHAR, '{_UTF8_SEQUENCE}|\\x..|[^\\]+')], '')::BLOB)"""

FETCH_AND_CLASSIFY = build_query(
    """SELECT name, status, prediction, score
       FROM outcomes LEFT JOIN predictions ON doc_id = name WHERE file_type = 'bytes'""",
    outcomes=FETCH_CORPUS,
    fetched=f"""
        SELECT DISTINCT name AS path, name AS doc_id, {_DECODED_TEXT} AS text
        FROM bucket_objects JOIN ({parts.REQUESTED_OBJECTS}) USING (object_key) WHERE file_type = 'bytes'
        QUALIFY modified_at = max(modified_at) OVER (PARTITION BY object_key)""",
    **parts.corpus_terms("byte_files")
    | {"tested": f"SELECT 0 AS model, * FROM ({parts.occurrences(corpus='fetched')})"},
    **parts.model(),
)

_CORRECTED_LABELS = f"""(
    SELECT doc_id, coalesce(verdict.label, given.label) AS label
    FROM train_labels given FULL JOIN {parts.VERDICTS} verdict USING (doc_id))"""


def _published_predictions_sql(labels: str, alias: str) -> str:
    ctes = parts.corpus_terms("byte_files", labels=labels) | parts.model()
    return build_query(f"SELECT doc_id, prediction AS {alias} FROM predictions", **ctes)


REPUBLISH_PREDICTIONS = f"""
    SELECT * FROM ({_published_predictions_sql("train_labels", "old_prediction")})
    FULL JOIN ({_published_predictions_sql(_CORRECTED_LABELS, "new_prediction")}) USING (doc_id)"""

REFRESH_CORPUS_STORE = build_query(
    """SELECT now.*,
              CASE WHEN earlier.modified_at IS NULL THEN 'added'
                   WHEN earlier.modified_at < now.modified_at THEN 'replaced' ELSE 'kept' END AS outcome
       FROM now JOIN wanted USING (object_key) LEFT JOIN earlier USING (object_key) WHERE file_type = 'bytes'""",
    wanted=parts.REQUESTED_OBJECTS,
    earlier=parts.latest_objects(
        "content IS NOT NULL AND modified_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'"
    ),
    now=parts.latest_objects("content IS NOT NULL"),
)
