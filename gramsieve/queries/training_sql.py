"""DuckDB SQL equivalents of the queries in ``training``."""

from gramsieve.queries.sql_parts import (
    ORDER_BY_SCORE,
    IS_BYTE,
    VERDICTS,
    corpus_terms,
    files,
    model,
    occurrences,
    split,
    build_query,
)

TRAIN_MODEL = build_query(
    "SELECT label, term, tf, idf, weight, log_likelihood FROM terms",
    **corpus_terms("byte_files"),
    **model(),
)

UPDATE_MODEL = build_query(
    "SELECT label, term, tf_before, tf, log_likelihood FROM terms JOIN earlier USING (label, term)",
    **corpus_terms("byte_files", 2, IS_BYTE),
    **model("65536"),
    earlier="""
        SELECT label, term, count(*) FILTER (modified_at < TIMESTAMPTZ '2025-06-01 00:00:00+00') AS tf_before
        FROM seen JOIN corpus USING (path) GROUP BY ALL""",
)

RETRAIN_AFTER_CORRECTIONS = build_query(
    """SELECT label, term, count(*) FILTER (NOT is_new) AS tf_before, count(*) FILTER (is_new) AS tf_after
       FROM occ JOIN both_maps USING (doc_id) GROUP BY label, term HAVING tf_before <> tf_after""",
    **corpus_terms("byte_files", 2, IS_BYTE),
    both_maps=f"""
        SELECT doc_id, label, false AS is_new FROM trained
        UNION ALL
        SELECT doc_id, coalesce(v.label, t.label), true FROM trained t FULL JOIN {VERDICTS} v USING (doc_id)""",
)

UNSEEN_LIKELIHOODS = build_query(
    """SELECT label, count(*) AS n_terms, total_weight, ln(1 / divisor) AS unseen,
              fsum((weight + 1) / divisor) AS seen_mass
       FROM terms GROUP BY label, total_weight, divisor""",
    **corpus_terms("asm_files"),
    **model(),
)

LOOKUP_LIKELIHOODS = build_query(
    """SELECT label, term, weight IS NOT NULL AS seen, ln((coalesce(weight, 0) + 1) / divisor) AS log_likelihood
       FROM (SELECT DISTINCT model, term FROM tested) JOIN classes USING (model)
       LEFT JOIN weights USING (model, label, term)""",
    **corpus_terms("asm_files"),
    **model(),
)

TOP_TERMS_PER_CLASS = build_query(
    """SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(lift, 6) DESC, term)::INT AS rank_no,
              term, lift
       FROM lifts QUALIFY rank_no <= 20""",
    **corpus_terms("byte_files", 2, IS_BYTE),
    **model("65536"),
    lifts="""
        SELECT t.label, t.term, min(t.log_likelihood - ln((coalesce(w.weight, 0) + 1) / c.divisor)) AS lift
        FROM terms t JOIN classes c ON c.label <> t.label LEFT JOIN weights w ON w.label = c.label AND w.term = t.term
        GROUP BY t.label, t.term""",
)


def _self_training_sql(max_passes: int) -> str:
    label_ctes = {
        "map_0": "SELECT doc_id, label, 0 AS round_no FROM train_labels WHERE label IS NOT NULL"
    }
    for iteration in range(max_passes):
        label_ctes[f"map_{iteration + 1}"] = build_query(
            f"""SELECT * FROM map_{iteration} UNION ALL
                SELECT doc_id, prediction, {iteration + 1} FROM predictions p JOIN scores s USING (doc_id)
                WHERE rank_no = 2 AND p.score - s.score >= 20""",
            **split(f"map_{iteration}"),
            **model(),
        )
    select_sql = f"SELECT * FROM map_{max_passes} WHERE round_no > 0"
    return build_query(
        select_sql,
        corpus=files("byte_files"),
        occ=occurrences(1, IS_BYTE),
        **label_ctes,
    )


SELF_TRAINING = _self_training_sql(max_passes=5)


def _build_em_sql(n_passes: int) -> str:
    fit_ctes = {}
    memberships_sql = "SELECT * FROM anchors"
    for iteration in range(n_passes + 1):
        fit_ctes[f"fit_{iteration}"] = build_query(
            """SELECT doc_id, label, ln(p) + fsum(ln((coalesce(c, 0) + 1) / (total + 256))) AS score
               FROM tested JOIN classes USING (model) LEFT JOIN counts USING (label, term) GROUP BY doc_id, label, p""",
            members=memberships_sql,
            counts="SELECT label, term, fsum(share) AS c FROM occ JOIN members USING (doc_id) GROUP BY ALL",
            classes="""
                SELECT 0 AS model, label, p, fsum(c) AS total FROM counts
                JOIN (SELECT label, fsum(share) / sum(fsum(share)) OVER () AS p FROM members GROUP BY label)
                USING (label)
                GROUP BY label, p""",
        )
        memberships_sql = f"""
            SELECT * FROM anchors UNION ALL
            SELECT doc_id, label, odds / sum(odds) OVER (PARTITION BY doc_id)
            FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY doc_id)) AS odds FROM fit_{iteration})"""
    return build_query(
        f"""SELECT doc_id, label AS prediction, score FROM fit_{n_passes}
            QUALIFY row_number() OVER (PARTITION BY doc_id {ORDER_BY_SCORE}) = 1""",
        **corpus_terms("byte_files", 1, IS_BYTE),
        anchors="SELECT DISTINCT doc_id, label, 1::DOUBLE AS share FROM seen",
        **fit_ctes,
    )


SEMI_SUPERVISED_EM = _build_em_sql(n_passes=5)
