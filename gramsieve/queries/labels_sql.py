"""DuckDB reference SQL for the queries in ``labels``."""

from gramsieve.queries.sql_parts import (
    VERDICTS,
    entries,
    files,
    latest_entries,
    build_query,
    tokens,
    trim,
)

_RUN_LISTS = "list_name IN ('train', 'test')"

SCAN_MANIFEST = build_query(
    """SELECT list_name, path, e.doc_id, count(*) AS times_listed, file_name IS NOT NULL AS found,
              length(text) AS n_chars
       FROM entries e LEFT JOIN corpus USING (path) GROUP BY ALL""",
    entries=entries("data/bytes", ".bytes", _RUN_LISTS),
    corpus=files("byte_files"),
)

_EARLIER_LINE_EXISTS = "EXISTS (SELECT 1 FROM entries o WHERE o.list_name = e.list_name AND o.line_no < e.line_no AND {})"
_PROBLEM_CONDITIONS = {
    "absent": "path NOT IN (SELECT path FROM corpus)",
    "no_tokens": f"path IN (SELECT path FROM corpus WHERE len({tokens('text')}) = 0)",
    "unlabelled": "coalesce(label, '') = ''",
    "repeated": _EARLIER_LINE_EXISTS.format("o.path = e.path"),
    "label_conflict": _EARLIER_LINE_EXISTS.format(
        "o.doc_id = e.doc_id AND o.label NOT IN (e.label, '') AND e.label <> ''"
    ),
    "leaked": "list_name = 'test' AND doc_id IN (SELECT doc_id FROM entries WHERE list_name = 'train')",
}

AUDIT_RUN_INPUTS = build_query(
    f"SELECT list_name, line_no, 'blank' AS problem FROM manifest_lines WHERE {_RUN_LISTS} AND {trim('line')} = ''"
    + "".join(
        f"\nUNION ALL SELECT list_name, line_no, '{name}' FROM entries e WHERE {condition}"
        for name, condition in _PROBLEM_CONDITIONS.items()
    ),
    entries=entries("data/bytes", ".bytes", _RUN_LISTS),
    corpus=files("byte_files"),
)

LINE_COUNTS = """
    SELECT list_name, coalesce(m.n, 0) AS n_names, coalesce(l.n, 0) AS n_labels, n_names = n_labels AS same_length
    FROM (SELECT list_name, count(*) AS n FROM manifest_lines GROUP BY ALL) m
    FULL JOIN (SELECT list_name, count(*) AS n FROM label_lines GROUP BY ALL) l USING (list_name)"""

ALIGN_LABELS = build_query(
    f"SELECT list_name, doc_id, line_no, label FROM ({latest_entries('entries')})",
    entries=entries("data/bytes", ".bytes"),
)

_POSITIONS = "SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY line_no) AS line_pos FROM {}"

MERGE_LABEL_FILES = build_query(
    f"""SELECT list_name, line_pos, {trim("m.line")} || ', ' || {trim("l.line")} AS merged
        FROM m JOIN l USING (list_name, line_pos) JOIN lengths USING (list_name) WHERE same_length""",
    m=_POSITIONS.format("manifest_lines"),
    l=_POSITIONS.format("label_lines"),
    lengths=LINE_COUNTS,
)

SCAN_LABEL_CSV = f"SELECT * FROM {VERDICTS}"

MATCH_LABELS = f"""
    SELECT count(*) AS total, count(*) FILTER (t.label = v.label) AS matches,
           count(*) FILTER (v.doc_id IS NULL) AS absent, total - matches - absent AS differing
    FROM train_labels t LEFT JOIN {VERDICTS} v ON t.doc_id = v.doc_id"""

UPSERT_LABELS = f"""
    SELECT coalesce(t.doc_id, v.doc_id) AS doc_id, coalesce(v.label, t.label) AS label, t.label AS old_label,
           CASE WHEN t.doc_id IS NULL THEN 'inserted'
                WHEN v.label IS NOT NULL AND v.label IS DISTINCT FROM t.label THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM train_labels t FULL JOIN {VERDICTS} v ON t.doc_id = v.doc_id"""

CLASS_PRIORS = """
    SELECT label, count(*) AS n_docs, count(*) / sum(count(*)) OVER () AS prior, ln(prior) AS log_prior
    FROM train_labels WHERE label IS NOT NULL GROUP BY label"""
