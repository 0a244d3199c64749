"""Test that task retries do not change results and that files from failed attempts are not committed."""

import numpy as np
import pytest
from pyspark import TaskContext

from gramsieve.llm.common import tasks
from gramsieve.llm.common.tokenizer import TokenEncoder
from gramsieve.llm.formats import archive_writer, token_store
from gramsieve.llm.formats.archive_reader import read_index, read_records
from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import (
    documents,
    prose,
    make_document_rows,
    reference_token_ids,
    tokenizer_path,
)


@pytest.fixture(autouse=True)
def first_attempts_fail_after_writing(monkeypatch):
    def map_batches_with_failure(df, function, schema):
        def fail_on_first_attempt(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failure made up for the test")

        return tasks.map_batches(df, fail_on_first_attempt, schema)

    for writer in (archive_writer, token_store):
        monkeypatch.setattr(writer, "map_batches", map_batches_with_failure)


def test_token_store_excludes_shards_from_failed_attempts(spark, tmp_path):
    rows = make_document_rows([prose(i) for i in range(20)])
    token_store.write_token_store(
        documents(spark, rows),
        TokenEncoder.load(spark, tokenizer_path(), 2),
        str(tmp_path),
    )
    expected = [
        (row[0], np.array(reference_token_ids(row[1], 2), "<u4").tobytes())
        for row in rows
    ]
    assert_rows_equal(
        token_store.read_token_store(spark, str(tmp_path)).select("doc_id", "ids"),
        expected,
    )
    assert len(list(tmp_path.rglob("*.zids"))) >= 2


def test_archive_excludes_packages_from_failed_attempts(spark, tmp_path):
    rows = [(i, f"https://example.org/{i}", prose(i)) for i in range(20)]
    pages_df = frame(spark, "page_id bigint, url string, html string", rows)
    packages_df = archive_writer.write_archives(pages_df, str(tmp_path))
    records_df = read_records(read_index(packages_df))
    assert_rows_equal(
        records_df.select("url", "payload"),
        [(url, html.encode()) for _, url, html in rows],
    )
    assert len(list(tmp_path.rglob("*.wacz"))) == 2 * packages_df.count()
