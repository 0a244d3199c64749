"""DuckDB reference SQL for the queries in ``prediction``."""

from gramsieve.queries.sql_parts import (
    ORDER_BY_SCORE,
    IS_BYTE,
    IS_OPCODE,
    OBSERVED_VOCABULARY,
    corpus_terms,
    files,
    model,
    occurrences,
    split,
    build_query,
)
from gramsieve.queries.text_sql import JOINED_DUMP_LINES

DEFAULT_MODEL = corpus_terms("byte_files") | model()

_PREDICTIONS = "SELECT doc_id, prediction, score FROM predictions"
_TOP_TWO_CLASSES = """
    SELECT doc_id, prediction, p.score, s.label AS runner_up, s.score AS runner_up_score
    FROM predictions p JOIN scores s USING (doc_id) WHERE rank_no = 2"""

CLASS_SCORES = build_query("SELECT doc_id, label, score FROM scores", **DEFAULT_MODEL)

TOP_CLASSES = build_query(
    """SELECT doc_id, rank_no, label, score, CASE WHEN ratio < 1e-12 THEN 0 ELSE ratio END AS posterior
       FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY doc_id) AS ratio FROM shifted) WHERE rank_no <= 3""",
    **DEFAULT_MODEL,
    shifted="SELECT *, exp(score - max(score) OVER (PARTITION BY doc_id)) AS odds FROM scores",
)

UNCERTAIN_PREDICTIONS = build_query(
    f"{_TOP_TWO_CLASSES} AND p.score - s.score < 2", **DEFAULT_MODEL
)

EXPLAIN_PREDICTIONS = build_query(
    """SELECT b.doc_id, won.term, prediction, runner_up, won.addend - lost.addend AS contribution
       FROM best_two b JOIN addends won ON won.doc_id = b.doc_id AND won.label = prediction
       JOIN addends lost ON lost.doc_id = b.doc_id AND lost.label = runner_up AND lost.term = won.term
       QUALIFY row_number() OVER (PARTITION BY b.doc_id ORDER BY round(contribution, 6) DESC, won.term) <= 5""",
    **DEFAULT_MODEL,
    best_two=_TOP_TWO_CLASSES,
)

PREDICT_DOCUMENTS = build_query(
    "SELECT doc_id, prediction FROM predictions", **DEFAULT_MODEL
)

EXPORT_PREDICTION_OBJECT = PREDICT_DOCUMENTS

PREDICT_WITH_ESTIMATOR = build_query(
    """SELECT folder, file_name, doc_id, prediction
       FROM corpus ANTI JOIN trained USING (doc_id) LEFT JOIN predictions USING (doc_id)""",
    **corpus_terms("byte_files", labels="train_labels SEMI JOIN corpus USING (doc_id)"),
    **model(OBSERVED_VOCABULARY, idf="none", log_prior=True),
)

PREDICT_BYTE_4GRAMS = build_query(
    _PREDICTIONS, **corpus_terms("byte_files", 4, IS_BYTE), **model("pow(256, 4)")
)

PREDICT_MULTINOMIAL = build_query(
    _PREDICTIONS,
    **corpus_terms("byte_files", 2, IS_BYTE),
    **model(OBSERVED_VOCABULARY, idf="none", log_prior=True),
)

PREDICT_OPCODE_TRIGRAMS = build_query(
    _PREDICTIONS, **corpus_terms("asm_files", 3, IS_OPCODE), **model("pow(256, 3)")
)

PREDICT_TFIDF = build_query(
    _PREDICTIONS,
    **corpus_terms("asm_files"),
    **model(OBSERVED_VOCABULARY, idf="document", log_prior=True),
)

PREDICT_PRUNED_VOCABULARY = build_query(
    _PREDICTIONS,
    corpus=files("asm_files"),
    unpruned=occurrences(),
    occ="""
        SELECT * FROM unpruned WHERE term IN (
            SELECT term FROM unpruned JOIN train_labels USING (doc_id) WHERE label IS NOT NULL
            GROUP BY term HAVING count(DISTINCT doc_id) >= 5)""",
    **split("train_labels"),
    **model(OBSERVED_VOCABULARY),
)


def _view_scores_sql(table: str) -> str:
    select_sql = """
        SELECT doc_id, label, prior, score - prior AS evidence FROM scores
        UNION ALL SELECT NULL, label, prior, NULL FROM classes"""
    return build_query(select_sql, **corpus_terms(table), **model())


PREDICT_BYTES_AND_ASM = build_query(
    f"""SELECT doc_id, label AS prediction, score FROM sums
        QUALIFY row_number() OVER (PARTITION BY doc_id {ORDER_BY_SCORE}) = 1""",
    dumps=_view_scores_sql("byte_files"),
    listings=_view_scores_sql("asm_files"),
    sums="""
        SELECT doc_id, label, prior + sum(evidence) AS score FROM (FROM dumps UNION ALL FROM listings)
        WHERE doc_id IS NOT NULL AND label IN (SELECT label FROM dumps INTERSECT SELECT label FROM listings)
        GROUP BY doc_id, label, prior""",
)

PREDICT_FROM_LINES = build_query(
    "SELECT doc_id AS file_name, prediction, score FROM predictions",
    joined=JOINED_DUMP_LINES,
    **corpus_terms("byte_files", 2, IS_BYTE)
    | {"tested": f"SELECT 0 AS model, * FROM ({occurrences(2, IS_BYTE, 'joined')})"},
    **model("65536"),
)

PREDICT_LANGUAGE = build_query(
    f"{_PREDICTIONS} WHERE doc_id % 5 = 0",
    corpus="SELECT doc_id AS path, doc_id, text FROM documents",
    occ=occurrences(),
    **split("(SELECT doc_id, lang AS label FROM documents WHERE doc_id % 5 <> 0)"),
    **model(),
)
