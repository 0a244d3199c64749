"""Test token store round trips, the file format and shared-dictionary compression."""

import hashlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from gramsieve.llm.common.tokenizer import TokenEncoder
from gramsieve.llm.formats.token_store import (
    INDEX,
    MAGIC,
    read_token_store,
    write_token_store,
)
from gramsieve.sources.store import VersionedStore
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    make_document_rows,
    reference_token_ids,
    tokenizer_path,
)


def stored(spark, path, predicate="true"):
    rows = sorted(
        read_token_store(spark, str(path), predicate).collect(),
        key=lambda row: row.start,
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def write(spark, rows, path, end_id=2):
    encoder = TokenEncoder.load(spark, tokenizer_path(), end_id)
    write_token_store(documents(spark, rows, clashing=True), encoder, str(path))


@pytest.mark.parametrize("end_id", [2, 2**32 - 1])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    write(spark, EDGE_CASE_ROWS, tmp_path, end_id)
    doc_ids, start_offsets, token_id_lists = zip(*stored(spark, tmp_path))
    assert list(doc_ids) == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert list(start_offsets) == [0, *accumulate(map(len, token_id_lists[:-1]))]
    assert_rows_equal(
        zip(doc_ids, token_id_lists),
        [(row[0], reference_token_ids(row[1], end_id)) for row in EDGE_CASE_ROWS],
    )


def test_short_document_is_stored_as_single_dictionary_compressed_frame(
    spark, tmp_path
):
    rows = make_document_rows([f"{prose(i % 7, 40)} {prose(i, 8)}" for i in range(400)])
    write(spark, rows, tmp_path)
    token_ids = reference_token_ids(rows[123][1], 2)
    assert stored(spark, tmp_path, "doc_id = 123") == [
        (123, sum(len(reference_token_ids(row[1], 2)) for row in rows[:123]), token_ids)
    ]

    (shard_dir,) = (tmp_path / "shards").iterdir()
    entry = (
        VersionedStore(spark, str(tmp_path))
        .current()
        .read(INDEX)
        .filter("doc_id = 123")
        .first()
    )
    shard = (shard_dir / entry.shard).read_bytes()
    dictionary = (shard_dir / "dictionary.zdict").read_bytes()
    assert shard.startswith(MAGIC + b"\x02" + hashlib.sha256(dictionary).digest())
    compressed = shard[entry.offset : entry.offset + entry.n_bytes]
    uncompressed = np.array(token_ids, "<u2").tobytes()
    assert (
        zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress(compressed)
        == uncompressed
    )
    assert len(compressed) < len(zstandard.compress(uncompressed)) / 2

    (shard_dir / entry.shard).write_bytes(shard[:9] + bytes(32) + shard[41:])
    with pytest.raises(PythonException, match="dictionary"):
        stored(spark, tmp_path, "doc_id = 123")


def test_empty_write_overwrites_store_too_small_for_dictionary(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stored(spark, tmp_path)
    write(spark, make_document_rows(["one text"]), tmp_path)
    assert stored(spark, tmp_path) == [(0, 0, reference_token_ids("one text", 2))]
    write(spark, [], tmp_path)
    assert stored(spark, tmp_path) == []
