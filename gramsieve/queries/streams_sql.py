"""DuckDB reference SQL for the final states of the queries in ``streams``."""

from gramsieve.queries import sql_parts as parts
from gramsieve.queries.prediction_sql import DEFAULT_MODEL
from gramsieve.queries.sql_parts import build_query

STREAM_FETCH = build_query(
    "SELECT * FROM latest SEMI JOIN wanted USING (object_key)",
    wanted=parts.REQUESTED_OBJECTS,
    latest=parts.latest_objects("content IS NOT NULL"),
)

STREAM_CLASS_PRIORS = f"""
    SELECT label, count(*) AS n_docs, count(*) / sum(count(*)) OVER () AS prior FROM {parts.VERDICTS} GROUP BY label"""

STREAM_TRAIN = build_query(
    "SELECT label, term, tf, log_likelihood FROM terms",
    **parts.corpus_terms("asm_files", 2, parts.IS_OPCODE),
    **parts.model("65536"),
)

STREAM_TRAIN_LATE_LABELS = build_query(
    "SELECT label, term, count(*) AS tf FROM seen GROUP BY ALL",
    **parts.corpus_terms("byte_files", 1, parts.IS_BYTE, labels=parts.VERDICTS),
)

STREAM_PREDICTIONS = build_query(
    "SELECT doc_id, prediction, score FROM predictions", **DEFAULT_MODEL
)

STREAM_DAILY_ACCURACY = build_query(
    f"SELECT file_day, {parts.ACCURACY} FROM outcomes GROUP BY file_day",
    **DEFAULT_MODEL
    | {
        "tested": "SELECT 0 AS model, path AS doc_id, term FROM occ ANTI JOIN trained USING (doc_id)"
    },
    outcomes="""
        SELECT make_timestamp(epoch_us(modified_at))::DATE AS file_day, prediction, e.label AS expected
        FROM predictions p JOIN corpus c ON c.path = p.doc_id LEFT JOIN expected_labels e ON e.doc_id = c.doc_id""",
)

PREDICTIONS_FROM_ALL_VERDICTS = build_query(
    f"""SELECT doc_id, label AS prediction, score, verdict FROM scored_without_own
        QUALIFY row_number() OVER (PARTITION BY doc_id {parts.ORDER_BY_SCORE}) = 1""",
    **parts.corpus_terms("byte_files", 1, parts.IS_BYTE, labels=parts.VERDICTS),
    **parts.model(),
    pairs="""
        SELECT doc_id, t.label AS verdict, c.label, prior, divisor, times, coalesce(weight, 0) AS weight,
               if(t.label = c.label, times * idf, 0) AS own_weight
        FROM (SELECT 0 AS model, doc_id, term, count(*) AS times FROM occ GROUP BY ALL)
        JOIN classes c USING (model) LEFT JOIN weights USING (model, label, term) LEFT JOIN trained t USING (doc_id)""",
    scored_without_own="""
        SELECT doc_id, verdict, label,
               prior + fsum(times * ln(weight - own_weight + 1)) - sum(times) * ln(divisor - fsum(own_weight)) AS score
        FROM pairs JOIN (SELECT label, count(*) AS class_size FROM seen GROUP BY label) USING (label)
        GROUP BY doc_id, verdict, label, prior, divisor, class_size
        HAVING verdict IS DISTINCT FROM label OR sum(times) < class_size""",
)
