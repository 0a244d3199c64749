"""Tests for the pipeline stages on a synthetic corpus with known corrupted, toxic and duplicate documents."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from gramsieve.plans.staging import stage_table
from tests.helpers import make_arrow_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    make_corrupted_text,
    prose,
    make_document_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_tables(folder, rows, label_rows):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, label_rows), folder / "labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = [
        (
            make_corrupted_text(i)
            if i % 10 == 0
            else make_toxic_text(i) if i % 10 == 1 else prose(i)
        )
        for i in range(300)
    ]
    rows = (
        make_document_rows(
            [*texts, texts[2], texts[3].lower(), texts[3].replace(" ", "  ")]
        )
        + EDGE_CASE_ROWS
    )
    data_dir = write_tables(
        tmp_path, rows, [(i, int(i % 10 != 0), int(i % 10 == 1)) for i in range(200)]
    )

    docs, counts_by_stage = documents(spark, rows, clashing=True), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage_table(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs = result
        counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    retained_ids = [
        {doc_id for doc_id in counts if doc_id in range(303)}
        for counts in counts_by_stage
    ]
    assert retained_ids[0] == {i for i in range(303) if i % 10 or i >= 300}
    assert retained_ids[1] == {i for i in range(303) if i % 10 > 1 or i >= 300}
    assert retained_ids[2] == {i for i in range(300) if i % 10 > 1}
    assert (counts_by_stage[1][9100], counts_by_stage[2][9100]) == (3, 1)
    assert (
        counts_by_stage[3].keys() < counts_by_stage[2].keys()
        and 1 < max(counts_by_stage[3][doc_id] for doc_id in retained_ids[3]) <= 3
    )
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == counts_by_stage[3]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
