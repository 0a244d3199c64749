"""End-to-end tests for the batch jobs on real files, via the Python API and the CLI."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gramsieve import InputError, Reporter, classify_files, load_model
from gramsieve.cli import main
from gramsieve.jobs import fetch as fetch_jobs
from gramsieve.jobs import selection, workflows
from gramsieve.jobs.fetch import fetch, fetch_files, refresh_store
from gramsieve.jobs.paste import paste
from gramsieve.jobs.run_inputs import Manifest
from gramsieve.sources import corpus_store
from gramsieve.sources.file_sources import TableFileSource
from gramsieve.sources.store import VersionedStore
from gramsieve.sources.tables import SCHEMAS
from tests.awkward_data import at
from tests.helpers import (
    add_table_file,
    assert_rows_equal,
    make_files_df,
    frame,
    make_labels_df,
    make_lines_df,
    read_part_files,
    write_tree,
)

INPUT_FILES = {
    "bytes/a1.bytes": "00 00 FF",
    "bytes/sub/a.2.bytes": "00 8B",
    "bytes/a3.bytes": "",
    "bytes/_b1.bytes": "FF FF E8",
    "bytes/c1.bytes": "",
    "bytes/t1.bytes": "00 8B",
    "bytes/t2.bytes": "FF E8",
    "bytes/t3.bytes": "CC",
    "bytes/t4.bytes": "",
    "bytes/t5.bytes": "FF",
    "other/t1.bytes": "FF E8",
    "train.txt": "a1\r\nsub/a.2\r\na3\r\n_b1\r\nc1\r\n",
    "train_labels.txt": "1\n1\n1\n2\n3\n",
    "test.txt": "t1\nt2\nt3\nt4\nt5",
    "test_labels.txt": "1\n2\n2\n1\n2\n",
    "faulty.txt": "a1\n\ngone\n_b1\nc1\nt2\n",
}
EXPECTED_PREDICTIONS = {"t1": "1", "t2": "2", "t3": "1", "t5": "2"}
MANIFEST_ARGS_TEMPLATE = "--train-manifest {0}/train.txt --train-labels {0}/train_labels.txt --test-manifest {0}/test.txt"


@pytest.fixture
def tree(tmp_path):
    write_tree(tmp_path, INPUT_FILES)
    return tmp_path


@pytest.fixture
def arguments(tree):
    relative_paths = {
        "train_folder": "bytes",
        "train_manifest": "train.txt",
        "train_labels": "train_labels.txt",
        "test_manifest": "test.txt",
        "output": "out",
    }
    return {option: str(tree / path) for option, path in relative_paths.items()} | {
        "extension": ".bytes"
    }


@pytest.fixture
def command(spark, tree, capsys):
    """Return a CLI runner that replaces ``{0}`` with the input directory and parses the JSON output."""

    def run(command_line):
        assert main(command_line.format(tree).split()) == 0
        return json.loads(capsys.readouterr().out)

    return run


def load_predictions(folder):
    return {
        row["doc_id"]: row["prediction"]
        for row in map(json.loads, read_part_files(folder).splitlines())
    }


def test_classify_with_defaults_skips_evaluation_without_expected_labels(
    spark, arguments
):
    result = classify_files(spark, **arguments, reporter=Reporter(strict=True))
    assert load_predictions(result.folder) == EXPECTED_PREDICTIONS
    assert result.accuracy is None


def test_classify_with_all_options(spark, tree, arguments):
    expected_labels = str(tree / "test_labels.txt")
    options = {
        "test_folder": f"{tree}/other/",
        "n": 2,
        "alpha": 0.5,
        "expected_labels": expected_labels,
    }
    result = classify_files(spark, **arguments, **options)
    assert_rows_equal(result.predictions, [("t1", "2")])
    assert_rows_equal(result.accuracy, [(0, 1, 0.0)])


def test_manifest_errors_are_reported_and_fail_in_strict_mode(spark, tree, arguments):
    arguments["train_manifest"] = str(tree / "faulty.txt")
    reporter = Reporter(strict=True)
    with pytest.raises(InputError, match="manifest_faults: 3 found"):
        classify_files(spark, **arguments, reporter=reporter)
    assert not (tree / "out").exists()
    errors_df = reporter.findings["manifest_faults"].rows.select("line_no", "problem")
    assert_rows_equal(errors_df, [(2, "blank"), (3, "absent"), (6, "unlabelled")])

    non_strict_model = classify_files(spark, **arguments).model
    assert_rows_equal(
        non_strict_model.classes.select("label", "prior"),
        [("1", 0.5), ("2", 0.25), ("3", 0.25)],
    )


def test_unreadable_file_fails_in_strict_mode(spark, tree, arguments):
    write_tree(tree, {"_test.txt": "t1\nsub.x", "bytes/sub.x.bytes/inner": ""})
    with pytest.raises(InputError, match='1 found.*"line_no":2,"problem":"unreadable"'):
        classify_files(
            spark,
            **arguments | {"test_manifest": f"{tree}/_test.txt"},
            reporter=Reporter(strict=True),
        )


def test_classify_runs_entirely_on_session_configured_mount(
    spark, tree, arguments, mount
):
    write_tree(
        tree,
        {
            "bytes/b1.bytes": INPUT_FILES["bytes/_b1.bytes"],
            "train.txt": INPUT_FILES["train.txt"].replace("_", ""),
        },
    )
    mount_args = {
        option: value.replace(str(tree), mount) for option, value in arguments.items()
    }
    classify_files(spark, **mount_args, reporter=Reporter(strict=True))
    assert load_predictions(tree / "out") == EXPECTED_PREDICTIONS


def test_classify_with_glob_patterns_reports_unlabelled_training_files(
    spark, tree, mount
):
    labels_df = make_labels_df(spark, {"a1": "1", "a.2": "1", "t2": "2"})
    job_args = (
        f"{mount}/bytes/a*,{mount}/bytes/sub,{mount}/bytes/t2.bytes",
        f"{mount}/other",
        labels_df,
        f"{tree}/out",
    )
    with pytest.raises(InputError, match="unlabelled_files: 1 found.*a3"):
        workflows.classify_sources(spark, *job_args, reporter=Reporter(strict=True))
    assert not (tree / "out").exists()
    assert_rows_equal(
        workflows.classify_sources(spark, *job_args).drop("score"), [("t1", "2")]
    )


@pytest.mark.parametrize("setting", [{"n": 0}, {"alpha": 0}])
def test_classify_rejects_invalid_settings(spark, arguments, setting):
    with pytest.raises(ValueError, match="must be"):
        classify_files(spark, **arguments, **setting)


def test_model_selection_picks_ngram_order_that_separates_classes(spark, tmp_path):
    # Both classes have the same bytes, so only their order tells them apart.
    patterns = {"up": "00 11 22 " * 4, "down": "22 11 00 " * 4}
    labels = {f"{label}{i}": label for label in patterns for i in range(4)}
    files_df = make_files_df(
        spark,
        {
            f"d/{doc_id}": patterns[label]
            for doc_id, label in (labels | {"x": "up", "y": "down"}).items()
        },
    )
    result = selection.select_and_classify(
        TableFileSource(files_df),
        Manifest(
            "d",
            make_lines_df(spark, train=labels),
            make_lines_df(spark, train=labels.values()),
        ),
        Manifest("d", make_lines_df(spark, test=["x", "y"])),
        output=str(tmp_path / "out"),
        model_path=str(tmp_path / "model"),
        candidates=selection.build_candidate_grid(token_filters=["bytes"]),
        n_folds=2,
    )
    assert result.chosen == selection.Candidate(2, "bytes", "compat", 1.0)
    assert result.cv_accuracy[result.chosen] == 1.0
    assert {
        accuracy
        for candidate, accuracy in result.cv_accuracy.items()
        if candidate.n == 1
    } == {0.5}
    assert_rows_equal(result.classification.predictions, [("x", "up"), ("y", "down")])
    assert load_model(spark, str(tmp_path / "model")).config == result.chosen.config()


def test_paste_skips_lists_with_length_mismatch_and_reports_both_counts(
    spark, tmp_path
):
    names_df = make_lines_df(spark, even=["A", " B\r", ""], uneven=["A", "B"])
    labels_df = make_lines_df(spark, even=["1", "2", ""], uneven=["1"])
    reporter = Reporter()
    paste(names_df, labels_df, str(tmp_path), reporter)
    assert_rows_equal(reporter.findings["unequal_lists"].rows, [("uneven", 2, 1)])
    (partition_dir,) = tmp_path.glob("list_name=*")
    assert read_part_files(partition_dir) == "A, 1\nB, 2\n, \n"


def test_fetch_validates_inputs_before_writing(spark, tmp_path):
    manifest_df = make_lines_df(spark, fetch=["a", "b"])
    output_path = tmp_path / "store"
    bucket_df = frame(
        spark, SCHEMAS["bucket_objects"], [("bytes/a.bytes", at(1), b"00")]
    )
    with pytest.raises(ValueError, match="file_types"):
        fetch(manifest_df, bucket_df, ["exe"], str(output_path))
    with pytest.raises(InputError, match="absent"):
        fetch(
            manifest_df, bucket_df, ["bytes"], str(output_path), Reporter(strict=True)
        )
    assert not output_path.exists()


def test_refresh_writes_only_changed_objects(spark, tmp_path):
    manifest_df = make_lines_df(spark, fetch=["a", "b", "c"])
    store_path = str(tmp_path)
    initial_rows = [
        ("asm/a.asm", at(1), b"a"),
        ("asm/b.asm", at(1), b"b"),
        ("asm/stray.asm", at(1), b"x"),
    ]
    bucket_df = frame(
        spark,
        SCHEMAS["bucket_objects"],
        [*initial_rows, ("asm/b.asm", at(2), b"B"), ("asm/c.asm", at(2), b"")],
    )
    refresh_store(
        manifest_df,
        frame(spark, SCHEMAS["bucket_objects"], initial_rows),
        ["asm"],
        store_path,
    )
    assert_rows_equal(
        refresh_store(manifest_df, bucket_df, ["asm"], store_path).select("outcome"),
        [("kept",), ("replaced",), ("added",)],
    )
    assert_rows_equal(
        refresh_store(manifest_df, bucket_df, ["asm"], store_path).select("outcome"),
        [("kept",)] * 3,
    )
    assert (
        VersionedStore(spark, store_path)
        .current()
        .changes(corpus_store.OBJECTS)
        .count()
        == 4
    )

    corpus_store.compact(spark, store_path)
    stored_df = (
        VersionedStore(spark, store_path)
        .current()
        .changes(corpus_store.OBJECTS)
        .select("file_name", "content")
    )
    assert_rows_equal(stored_df, [("a.asm", b"a"), ("b.asm", b"B"), ("c.asm", b"")])


def test_incremental_fetch_downloads_only_newer_objects(spark, tmp_path):
    manifest_df = make_lines_df(spark, fetch=["a", "b"])
    source_path = str(tmp_path)
    store_path = str(tmp_path / "store")

    def upload(name, content, mtime):
        write_tree(tmp_path, {name: content})
        os.utime(tmp_path / name, (mtime, mtime))

    upload("asm/a.asm", "old", 1_000)
    upload("asm/b.asm", "old", 1_000)
    fetch(manifest_df, source_path, ["asm"], store_path)
    upload("asm/a.asm", "not read again", 1_000)
    upload("asm/b.asm", "newer", 2_000)
    status_df = fetch(manifest_df, source_path, ["asm"], store_path).select(
        "name", "status", "n_bytes"
    )
    assert_rows_equal(status_df, [("a", "copied", 3), ("b", "copied", 5)])


def test_object_without_timestamp_is_rewritten_only_if_changed(
    spark, tmp_path, monkeypatch
):
    def with_null_timestamps(read_fn):
        return lambda paths: read_fn(paths).withColumn(
            "modified_at", F.lit(None).cast("timestamp")
        )

    for name in ("inspect_files", "read_files"):
        monkeypatch.setattr(
            fetch_jobs, name, with_null_timestamps(getattr(fetch_jobs, name))
        )
    manifest_df = make_lines_df(spark, fetch=["a", "b"])
    store_path = str(tmp_path / "store")
    for content in ("old", "newer"):
        write_tree(tmp_path, {"asm/a.asm": "same", "asm/b.asm": content})
        status_df = fetch(manifest_df, str(tmp_path), ["asm"], store_path).select(
            "name", "status", "n_bytes"
        )
    assert_rows_equal(status_df, [("a", "copied", 4), ("b", "copied", 5)])
    assert (
        VersionedStore(spark, store_path)
        .current()
        .changes(corpus_store.OBJECTS)
        .count()
        == 3
    )
    assert_rows_equal(
        corpus_store.read_stored_files(spark, store_path).select("text"),
        [("same",), ("newer",)],
    )


def test_fetch_files_overwrites_only_files_with_the_same_name(spark, tmp_path):
    write_tree(
        tmp_path, {"asm/a.asm": b"\xff", "asm/b.asm/inner": "", "secret.asm": ""}
    )
    write_tree(tmp_path, {"out/a.asm": "old", "out/z": ""})
    fetch_args = (
        make_lines_df(spark, fetch=["a", "b", "gone", "../secret"]),
        str(tmp_path),
        ["asm"],
        f"{tmp_path}/out",
    )
    with pytest.raises(InputError, match="3 found"):
        fetch_files(*fetch_args, Reporter(strict=True))
    assert (tmp_path / "out/a.asm").read_text() == "old"
    status_df = fetch_files(*fetch_args).select("name", "status")
    assert_rows_equal(
        status_df,
        [
            ("a", "copied"),
            ("b", "unreadable"),
            ("gone", "absent"),
            ("../secret", "absent"),
        ],
    )
    assert {file.name: file.read_bytes() for file in (tmp_path / "out").iterdir()} == {
        "a.asm": b"\xff",
        "z": b"",
    }


def test_cli_fetch_and_classify_from_store(command, tree):
    write_tree(
        tree, {"all.txt": INPUT_FILES["train.txt"] + INPUT_FILES["test.txt"] + "\ngone"}
    )
    fetch_summary = command(
        "fetch --manifest {0}/all.txt --source {0} --file-type bytes --output {0}/store --export {0}/x"
    )
    assert fetch_summary["objects"] == {"absent": 1, "copied": 10}
    assert (
        Path(fetch_summary["files"].removeprefix("file:"), "sub/a.2.bytes").read_text()
        == "00 8B"
    )

    summary = command(
        f"classify {MANIFEST_ARGS_TEMPLATE} --corpus-store {{0}}/store --train-folder bytes --extension .bytes "
        "--expected-labels {0}/test_labels.txt --output {0}/out --object-output {0}/object"
    )
    assert (summary["matches"], summary["total"], summary["accuracy"]) == (3, 4, 0.75)
    assert (
        json.loads(read_part_files(summary["prediction_object"]))
        == EXPECTED_PREDICTIONS
    )


def test_cli_paste_train_update_and_predict(command):
    labels_path = command(
        "paste --names {0}/train.txt --labels {0}/train_labels.txt --output {0}/pasted"
    )["lines"]
    assert read_part_files(labels_path) == "a1, 1\nsub/a.2, 1\na3, 1\n_b1, 2\nc1, 3\n"
    command(
        f"train --corpus {{0}}/bytes --labels {labels_path} --tokens bytes --output {{0}}/model"
    )
    assert (
        command(
            f"update --corpus {{0}}/bytes/_b1.bytes --labels {labels_path} --output {{0}}/model"
        )["version"]
        == 2
    )
    summary = command("predict --model {0}/model --corpus {0}/other --output {0}/out")
    assert load_predictions(summary["predictions"]) == {"t1": "2"}

    source_args = "--manifest {0}/test.txt --source {0}"
    assert command(f"download {source_args} --file-type bytes --output {{0}}/loose")[
        "objects"
    ] == {"copied": 5}
    summary = command(
        f"triage {source_args} --corpus-store {{0}}/store --model {{0}}/model --output {{0}}/out"
    )
    assert load_predictions(summary["predictions"]) == EXPECTED_PREDICTIONS


def test_cli_select(command):
    summary = command(
        f"select {MANIFEST_ARGS_TEMPLATE} --train-folder {{0}}/bytes --extension .bytes --output {{0}}/out --model {{0}}/model "
        "--orders 1 --tokens all --profiles compat --alphas 1"
    )
    assert (
        summary["profile"] == "compat"
        and load_predictions(summary["predictions"]) == EXPECTED_PREDICTIONS
    )


def test_cli_audit(command):
    manifest_args = MANIFEST_ARGS_TEMPLATE.replace("train.txt", "faulty.txt")
    summary = command(
        f"audit {manifest_args} --train-folder {{0}}/bytes --extension .bytes --output {{0}}/out"
    )
    assert summary["problems"] == {
        "absent": 1,
        "blank": 1,
        "leaked": 1,
        "no_tokens": 2,
        "unlabelled": 6,
    }


def test_cli_query(spark, command, tree):
    add_table_file(tree / "tables", "train_labels", [("a", "1")])
    summary = command("query labels.class_priors --data {0}/tables --output {0}/result")
    assert_rows_equal(spark.read.parquet(summary["result"]), [("1", 1, 1.0, 0.0)])


def test_cli_failure_prints_error_details(spark, tree, capsys):
    assert (
        main(
            f"paste --names {tree}/faulty.txt --labels {tree}/test.txt --output {tree}/out".split()
        )
        == 1
    )
    assert '"n_names":6,"n_labels":5' in capsys.readouterr().err
    assert not (tree / "out").exists()
