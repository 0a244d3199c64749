"""Read and write tests for raw files, line files, JSON exports and versioned stores."""

import gzip
import io
import json
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gramsieve import InputError, Reporter, read_corpus
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.queries import prediction
from gramsieve.sources import transport
from gramsieve.sources.files import write_files_to_new_folder
from gramsieve.sources.hadoop import HadoopPath
from gramsieve.sources.lines import (
    read_line_files,
    read_lines,
    read_written_lines,
    write_lines,
)
from gramsieve.sources.predictions import (
    read_prediction_object,
    read_predictions,
    write_prediction_object,
    write_predictions,
)
from gramsieve.sources.published import get_published_files
from gramsieve.sources.store import BUCKET_SETTING, VersionedStore, Table, summed_by
from tests.helpers import (
    assert_rows_equal,
    get_final_plan,
    frame,
    make_lines_df,
    read_part_files,
    collect_rows,
    write_tree,
)

PREDICTIONS_SCHEMA = "doc_id string, prediction string"
EDGE_CASE_PREDICTIONS = {
    'say "hi"\\': "1",
    "caf\xe9 \N{SNOWMAN}": "03",
    "": "",
    "a\nb": "null",
}
COUNTERS = Table(
    "counters", "key string, n bigint", summed_by("key", drop_zero="n"), key="key"
)


def test_directory_tree_round_trips_excluding_hidden_files(spark, tmp_path):
    visible_files = {
        "a.bytes": "\N{ZERO WIDTH NO-BREAK SPACE}00\r\nFF\r",
        "deep/er/empty.bytes": "",
        'odd +%20/caf\xe9 [1]: "q".v2.bytes ': "\N{SNOWMAN}",
    }
    contents = {**visible_files, ".hidden": "x", "_tmp/a.bytes": "x"}
    files_df = frame(
        spark,
        "path string, content binary",
        [(path, text.encode()) for path, text in contents.items()],
    )
    root = write_files_to_new_folder(files_df, str(tmp_path / "with space"))
    doc_ids = ["a", "empty", 'caf\xe9 [1]: "q".v2']
    expected = [
        (f"{root}/{path}", doc_id, visible_files[path])
        for path, doc_id in zip(visible_files, doc_ids)
    ]
    assert_rows_equal(read_corpus(spark, root), expected)


def test_lists_all_files_in_wide_and_deep_tree(spark, tmp_path):
    names = [f"wide/{i}/x/f{i}" for i in range(150)] + ["d/" * 150 + "deepest"]
    write_tree(tmp_path, dict.fromkeys(names, ""))
    assert_rows_equal(
        read_corpus(spark, str(tmp_path)).select("path"),
        [(f"file:{tmp_path}/{name}",) for name in names],
    )


def test_reads_corpus_from_path_list(spark, tmp_path):
    # x/b contains a synthetic invalid byte to simulate a non-UTF-8 file.
    write_tree(
        tmp_path,
        {
            "x/a": "1",
            "x/b": b"2\xff",
            "y/_c": "3",
            "y/d.gz": gzip.compress(b"4"),
            "y/e": "5",
        },
    )
    paths = [str(tmp_path / name) for name in ("x", "x/a", "y/_c", "y/d.gz")]
    corpus_df = read_corpus(spark, paths, decompress=True)
    assert_rows_equal(
        corpus_df.drop("path"),
        [("a", "1"), ("b", "2\N{REPLACEMENT CHARACTER}"), ("_c", "3"), ("d", "4")],
    )
    assert "ArrowEvalPython" not in get_final_plan(corpus_df.select("doc_id"))


def test_reads_globs_and_comma_separated_paths_from_session_mount(
    spark, tmp_path, mount
):
    names = [
        "a/1.x",
        "a/2.X",
        "a/_3.x",
        "a/4.x/5",
        "a/4.x/deep/6",
        "b/7",
        "b/[c]/8",
        "b/.d/9",
        "e,f/10",
    ]
    write_tree(tmp_path, {name: name for name in names} | {"a/empty.x": ""})
    source = ",".join(
        f"{mount}/{pattern}" for pattern in ("a/*.x", "a/1.?", "b/*", "gone/*")
    )
    reporter = Reporter()
    corpus_df = read_corpus(spark, source, recursive=False, reporter=reporter).drop(
        "doc_id"
    )
    expected_nonempty = [
        (f"{mount}/{name}", name) for name in ("a/1.x", "a/4.x/5", "b/7", "b/[c]/8")
    ]
    assert_rows_equal(corpus_df, [*expected_nonempty, (f"{mount}/a/empty.x", "")])
    assert_rows_equal(
        reporter.findings["source_faults"].rows, [("unmatched", f"{mount}/gone/*")]
    )
    assert_rows_equal(read_corpus(spark, f"{mount}/e,f").select("text"), [("e,f/10",)])
    with pytest.raises(FileNotFoundError, match="gone"):
        read_corpus(spark, source)


def test_unreadable_file_is_not_treated_as_empty(spark, tmp_path):
    # bad.gz is deliberately not valid gzip, despite its extension.
    write_tree(tmp_path, {"good.gz": gzip.compress(b"00"), "bad.gz": "plain"})
    with pytest.raises(InputError, match="unreadable.*bad.gz"):
        read_corpus(
            spark, str(tmp_path), decompress=True, reporter=Reporter(strict=True)
        )
    assert_rows_equal(
        read_corpus(spark, str(tmp_path), decompress=True, reporter=Reporter()).select(
            "text"
        ),
        [("00",)],
    )


def test_write_rejects_path_traversal(spark, tmp_path):
    files_df = frame(spark, "path string, content binary", [("../../../escaped", b"x")])
    with pytest.raises(PySparkException, match="leaves the output folder"):
        write_files_to_new_folder(files_df, str(tmp_path / "out"))
    assert not (tmp_path / "escaped").exists()


def test_fetched_files_are_batched_by_size(tmp_path, monkeypatch):
    monkeypatch.setattr(transport, "_PIECE_BYTES", 10)
    write_tree(tmp_path, {name: "123456" for name in "abcde"})
    paths = pa.array([f"file:{tmp_path}/{name}" for name in "abcde"])
    assert [
        len(batch)
        for batch in transport.fetch_arrow_arrays([paths], transport.Transport.read)
    ] == [2, 2, 1]


def test_downloads_retry_and_distinguish_absent_from_unreadable(monkeypatch):
    # Mock HTTP server: each request consumes the next status code queued for its URL.
    base_url = "https://bucket.invalid"
    statuses = {
        f"{base_url}/a%20b%2B.bytes": [503, 200],
        f"{base_url}/gone": [404],
        f"{base_url}/locked": [403],
    }

    def fake_urlopen(request, timeout):
        status = statuses[request.full_url].pop(0)
        if status != 200:
            raise HTTPError(request.full_url, status, "", None, None)
        return addinfourl(
            io.BytesIO(b"00"),
            {"Last-Modified": "Wed, 01 Jan 2025 00:00:00 GMT"},
            request.full_url,
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr(transport, "_RETRY_PAUSES_SECONDS", (0,))
    client = transport.Transport()
    assert client.read(f"{base_url}/a b+.bytes") == (
        None,
        datetime(2025, 1, 1, tzinfo=timezone.utc),
        b"00",
    )
    assert client.inspect(f"{base_url}/gone").problem == "absent"
    assert client.read(f"{base_url}/locked") == ("unreadable", None, None)


@pytest.mark.parametrize("split_bytes", ["3000", "128m"])
def test_line_numbers_do_not_depend_on_splits(spark, configure, tmp_path, split_bytes):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = ["" if i % 7 == 0 else f" name\r{i % 100}\r" for i in range(4000)]
    write_tree(tmp_path, {"a b+c": "\n".join(lines) + "\n", "z": "last\nwithout end"})
    numbered_lines = list(enumerate([line.strip() for line in lines], start=1))

    per_file_df = read_line_files(spark, [str(tmp_path)]).withColumn(
        "source", F.substring_index("source", "/", -1)
    )
    assert_rows_equal(
        per_file_df,
        [("a b+c", *line) for line in numbered_lines]
        + [("z", 1, "last"), ("z", 2, "without end")],
    )
    assert_rows_equal(
        read_lines(spark, str(tmp_path)),
        [*numbered_lines, (4001, "last"), (4002, "without end")],
    )


@pytest.mark.parametrize(
    "name, end", [("_train.txt", "\n"), ("t[1].txt", ""), (".{a,b}*", "\r\n")]
)
def test_read_line_files_handles_special_filenames_and_preserves_boms(
    spark, tmp_path, name, end
):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    write_tree(tmp_path, {name: f"{bom}a\n{bom}b{end}", "t1.txt": "another list"})
    lines_df = read_line_files(spark, [str(tmp_path / name)])
    assert_rows_equal(
        lines_df,
        [
            (f"file:{tmp_path}/{name}", 1, f"{bom}a"),
            (f"file:{tmp_path}/{name}", 2, f"{bom}b"),
        ],
    )


def test_custom_mapper_overrides_default_trimming(spark, tmp_path):
    write_tree(tmp_path, {"list": " ab \r\n\n", "empty": ""})
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "list"), F.length), [(1, 5), (2, 0)]
    )
    assert read_lines(spark, str(tmp_path / "empty")).collect() == []


def test_write_lines_preserves_order_across_part_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [str(i * 7919 % 1000) for i in range(1000)]
    write_lines(
        make_lines_df(spark, big=lines, small=["", "x"]).repartition(3), str(tmp_path)
    )
    assert len(list(tmp_path.glob("list_name=big/part-*"))) > 1
    assert read_part_files(tmp_path / "list_name=big") == "\n".join(lines) + "\n"
    assert read_part_files(tmp_path / "list_name=small") == "\nx\n"

    second_run_df = make_lines_df(spark, **{"small": [" y"], "a/b+%": ["z"], "": ["w"]})
    write_lines(second_run_df, str(tmp_path))
    assert_rows_equal(read_written_lines(spark, str(tmp_path)), second_run_df)
    assert not (tmp_path / "list_name=big").exists()


def test_write_predictions_overwrites_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    write_predictions(frame(spark, PREDICTIONS_SCHEMA, [("old", "1")]), output_dir)
    write_predictions(
        frame(spark, PREDICTIONS_SCHEMA, EDGE_CASE_PREDICTIONS.items()), output_dir
    )
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("stopped"))
        .otherwise("x")
        .alias("doc_id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_predictions(failing_df, output_dir)
    assert_rows_equal(
        read_predictions(spark, output_dir), EDGE_CASE_PREDICTIONS.items()
    )
    assert_rows_equal(
        spark.read.json(output_dir, recursiveFileLookup=True),
        EDGE_CASE_PREDICTIONS.items(),
    )


@pytest.mark.parametrize("n_moves", [1, 3])
def test_interrupted_publish_recovers_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch, n_moves
):
    def write_run(run_name):
        write_predictions(
            spark.range(2, numPartitions=2).select("id", F.lit(run_name).alias("run")),
            str(tmp_path),
        )

    def move_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    write_tree(tmp_path, {"part-mine.json": ""})
    write_run("first")
    original_move = HadoopPath.move
    remaining_moves = iter(range(n_moves))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopPath, "move", move_or_interrupt)
        write_run("stopped")
    write_run("last")
    assert_rows_equal(spark.read.json(str(tmp_path)), [(0, "last"), (1, "last")])
    assert (tmp_path / "part-mine.json").exists() and len(
        list(tmp_path.rglob("part-0*"))
    ) == 6


@pytest.mark.parametrize(
    "predictions, n_parts",
    [({}, 1), (EDGE_CASE_PREDICTIONS, 1), (EDGE_CASE_PREDICTIONS, 5)],
)
def test_each_exported_part_file_is_valid_json(spark, tmp_path, predictions, n_parts):
    write_prediction_object(
        frame(spark, PREDICTIONS_SCHEMA, predictions.items()), str(tmp_path), n_parts
    )
    parts = [json.loads(part.read_text()) for part in tmp_path.glob("part-*")]
    assert_rows_equal(
        [entry for part in parts for entry in part.items()], predictions.items()
    )
    assert len(parts) == 1 if n_parts == 1 else 1 < len(parts) <= n_parts
    assert_rows_equal(read_prediction_object(spark, str(tmp_path)), predictions.items())


def test_export_query_splits_predictions_across_part_files(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(prediction, "scratch_path", lambda *_: str(tmp_path))
    exported_df = prediction.export_prediction_object(spark, str(data_root / "sf0.001"))
    parts = [
        json.loads(HadoopPath(spark, path).read())
        for path in get_published_files(spark, str(tmp_path))[0]
    ]
    assert sum(map(bool, parts)) > 1
    assert_rows_equal(exported_df, [entry for part in parts for entry in part.items()])


def test_lookup_prunes_buckets_after_many_commits(spark, configure, tmp_path):
    configure({BUCKET_SETTING: "4000"})
    store = VersionedStore(spark, str(tmp_path))
    for batch_id in range(7):
        keys_df = spark.range(batch_id * 100, batch_id * 100 + 150)
        with store.commit() as txn:
            txn.append(COUNTERS, keys_df.selectExpr("string(id) AS key", "1L AS n"))
            txn.compact(COUNTERS, max_folders=3)
    matched_df = store.current().look_up(
        COUNTERS,
        materialize_with_stats(
            frame(spark, "key string", [("7",), ("620",), ("absent",)])
        ),
    )
    assert_rows_equal(matched_df, [("7", 1), ("620", 2)])
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 750 / 3
    assert store.current().read(COUNTERS).count() == 750


def test_store_merges_deltas_and_retains_old_versions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "new"))
    assert store.current().read(COUNTERS).collect() == []
    for delta in ([("a", 1), ("b", 2)], [], [("a", -1)], [("b", 3)]):
        with store.commit() as txn:
            txn.append(COUNTERS, frame(spark, COUNTERS.schema, delta))
            txn.compact(COUNTERS, max_folders=2)
    assert store.current().number == 3 and len(store.current().folders("counters")) == 1
    assert collect_rows(store.current().read(COUNTERS)) == [("b", 5)]
    assert collect_rows(store.at(2).read(COUNTERS)) == [("b", 2)]


def test_compaction_does_not_rewrite_large_base_folder(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for delta in (
        [(str(key), 1) for key in range(50)],
        [("0", -1)],
        [("1", 2)],
        [("1", -2), ("2", 1)],
    ):
        with store.commit() as txn:
            txn.append(COUNTERS, frame(spark, COUNTERS.schema, delta))
            txn.compact(COUNTERS, max_folders=2)
    base_folder, _ = store.current().folders("counters")
    assert [base_folder] == store.at(1).folders("counters")

    matched_df = store.current().look_up(
        COUNTERS, materialize_with_stats(frame(spark, "key string", ["0", "1", "2"]))
    )
    assert_rows_equal(matched_df, [("1", 1), ("2", 2)])
    assert "PushedFilters: [In(key" in get_final_plan(matched_df)


def test_store_resolves_latest_version_and_rejects_conflicting_commit(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for version in range(1, 14):
        with store.commit() as txn:
            txn.properties["writer"] = version
        assert store.current().number == version
    with pytest.raises(FileExistsError), store.commit() as slow_txn:
        slow_txn.properties["writer"] = "slow"
        with store.commit() as fast_txn:
            fast_txn.properties["writer"] = "fast"
    assert store.current().properties == {"writer": "fast"}
