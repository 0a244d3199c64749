"""DuckDB reference SQL for the queries in ``evaluation`` and the objectives that its parameter searches optimise."""

from gramsieve.queries.prediction_sql import DEFAULT_MODEL
from gramsieve.queries.sql_parts import (
    ACCURACY,
    ORDER_BY_SCORE,
    IS_BYTE,
    OBSERVED_VOCABULARY,
    corpus_terms,
    model,
    outcomes,
    build_query,
)

_NUMBERED_LABELS = """
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_id) AS place,
           count(*) OVER (PARTITION BY label) AS size
    FROM train_labels WHERE label IS NOT NULL"""


def _accuracy_sql(config_cols: str, ctes: dict[str, str]) -> str:
    return (
        "("
        + build_query(
            f"SELECT {config_cols}, {ACCURACY} FROM outcomes",
            **ctes,
            outcomes=outcomes(),
        )
        + ")"
    )


HOLDOUT_ACCURACY = build_query(
    f"SELECT {ACCURACY} FROM outcomes", **DEFAULT_MODEL, outcomes=outcomes()
)

CONFUSION_MATRIX = build_query(
    "SELECT expected, prediction, count(*) AS n_docs FROM outcomes WHERE expected IS NOT NULL GROUP BY ALL",
    **DEFAULT_MODEL,
    outcomes=outcomes(),
)

PER_CLASS_METRICS = build_query(
    """SELECT label, count(*) FILTER (expected = label) AS n_expected,
              count(*) FILTER (prediction = label) AS n_predicted,
              count(*) FILTER (expected = prediction) AS matches, matches / nullif(n_predicted, 0) AS label_precision,
              matches / nullif(n_expected, 0) AS label_recall, 2 * matches / (n_expected + n_predicted) AS f1
       FROM (SELECT expected AS label FROM judged UNION SELECT prediction FROM judged)
       JOIN judged ON label IN (expected, prediction) GROUP BY label""",
    **DEFAULT_MODEL,
    judged=f"{outcomes()} WHERE e.label IS NOT NULL",
)

COMPARE_PROFILES = " UNION ALL ".join(
    _accuracy_sql(f"'{profile}' AS profile", corpus_terms("byte_files") | ctes)
    for profile, ctes in {
        "compat": model(),
        "tfidf": model(OBSERVED_VOCABULARY, idf="document", log_prior=True),
        "multinomial": model(OBSERVED_VOCABULARY, idf="none", log_prior=True),
    }.items()
)

TUNE_ORDER_AND_ALPHA = " UNION ALL ".join(
    _accuracy_sql(
        f"{n} AS n, {alpha}::DOUBLE AS alpha",
        corpus_terms("byte_files", n, IS_BYTE) | model(f"pow(256, {n})", alpha),
    )
    for n in (1, 2, 3)
    for alpha in (0.01, 0.1, 1.0, 10.0)
)

CROSS_VALIDATE = build_query(
    f"SELECT model AS fold, {ACCURACY} FROM models LEFT JOIN outcomes USING (model) GROUP BY model",
    models="SELECT unnest([0, 1, 2, 3, 4]) AS model",
    folds=f"SELECT *, (place - 1) % 5 AS fold FROM ({_NUMBERED_LABELS})",
    **DEFAULT_MODEL
    | {
        "trained": "SELECT model, doc_id, label FROM folds JOIN models ON fold <> model",
        "tested": "SELECT fold AS model, doc_id, term FROM occ JOIN folds USING (doc_id)",
    },
    outcomes=outcomes("train_labels"),
)

LEARNING_CURVE = build_query(
    f"SELECT model AS train_pct, {ACCURACY} FROM models LEFT JOIN outcomes USING (model) GROUP BY model",
    models="SELECT unnest([10, 25, 50, 100]) AS model",
    **DEFAULT_MODEL
    | {
        "trained": f"""
            SELECT model, doc_id, label FROM ({_NUMBERED_LABELS}) JOIN models ON place <= ceil(size * model / 100)""",
        "tested": "SELECT unnest([10, 25, 50, 100]) AS model, * FROM occ ANTI JOIN trained USING (doc_id)",
    },
    outcomes=outcomes(),
)

BACKTEST_BY_MONTH = build_query(
    f"SELECT model AS test_month, {ACCURACY} FROM outcomes GROUP BY model",
    **{
        "corpus": DEFAULT_MODEL["corpus"],
        "dated": """
            SELECT doc_id, label, strftime(make_timestamp(epoch_us(min(modified_at))), '%Y-%m') AS arrival
            FROM corpus JOIN train_labels USING (doc_id) WHERE label IS NOT NULL GROUP BY doc_id, label""",
    }
    | DEFAULT_MODEL
    | {
        "trained": """
            SELECT model, doc_id, label
            FROM dated JOIN (SELECT DISTINCT arrival AS model FROM dated) ON arrival < model""",
        "tested": "SELECT arrival AS model, doc_id, term FROM occ JOIN dated USING (doc_id)",
    },
    outcomes=outcomes("train_labels"),
)

LEAVE_ONE_OUT = build_query(
    f"""SELECT doc_id, own AS label, rival AS prediction, score
        FROM (SELECT *, label AS rival FROM scores QUALIFY row_number() OVER (PARTITION BY doc_id {ORDER_BY_SCORE}) = 1)""",
    **corpus_terms("byte_files", 1, IS_BYTE),
    left_out="""
        SELECT model, doc_id, label AS own, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS size
        FROM seen GROUP BY model, doc_id, label, term""",
    classes="""
        SELECT model, label, total, entries FROM (SELECT model, label, count(*) AS total FROM seen GROUP BY ALL)
        JOIN (SELECT label, count(*) AS entries FROM trained GROUP BY ALL) USING (label)""",
    remainders="""
        SELECT doc_id, own, label, tf, coalesce(c, 0) - tf * (own = label)::INT AS c,
               total - size * (own = label)::INT AS total, entries - (own = label)::INT AS entries
        FROM left_out JOIN classes USING (model)
        LEFT JOIN (SELECT label, term, count(*) AS c FROM seen GROUP BY ALL) USING (label, term)""",
    scores="""
        SELECT doc_id, own, label,
               ln(entries / (SELECT count(*) - 1 FROM trained)) + fsum(tf * ln((c + 1) / (total + 256))) AS score
        FROM remainders WHERE total > 0 GROUP BY doc_id, own, label, entries""",
)

HELD_OUT_WEIGHTS = build_query(
    """SELECT coalesce(weight, 0) AS weight, total_weight
       FROM tested JOIN expected_labels USING (doc_id) JOIN classes USING (label)
       LEFT JOIN weights USING (label, term)""",
    **corpus_terms("byte_files", 2, IS_BYTE),
    **model("65536"),
)

HELD_OUT_SCORES = build_query(
    """SELECT list(score) AS scores, max(score) FILTER (s.label = e.label) AS own_score
       FROM scores s JOIN expected_labels e USING (doc_id) GROUP BY doc_id HAVING own_score IS NOT NULL""",
    **DEFAULT_MODEL,
)
