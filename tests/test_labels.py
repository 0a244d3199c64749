"""Tests for manifests, verdict files and label maps."""

import pytest

from gramsieve import InputError, Reporter
from gramsieve.operators import manifests
from gramsieve.operators.labels import compare_label_maps, parse_verdicts
from gramsieve.sources.label_store import upsert_labels
from gramsieve.sources.store import VersionedStore
from tests.helpers import (
    assert_rows_equal,
    make_files_df,
    make_labels_df,
    make_lines_df,
    collect_rows,
)


def test_align_labels_joins_on_line_number_and_keeps_last_duplicate(spark):
    names_df = make_lines_df(
        spark, short=["a", "", "sub/b", "c.d", "a"], long=["a", " a\r"]
    )
    labels_df = make_lines_df(spark, short=["1", "2", " 3\r", ""], long=["1", "2", "3"])
    assert_rows_equal(
        manifests.align_labels(
            manifests.resolve(names_df, "data", ".bytes"), labels_df
        ),
        [
            ("short", "b", 3, "3"),
            ("short", "c.d", 4, ""),
            ("short", "a", 5, None),
            ("long", "a", 2, "2"),
        ],
    )


def test_malformed_verdicts_are_skipped_and_reported_with_line_numbers(spark):
    lines_df = make_lines_df(
        spark, verdicts=["a, 1", "a, 2", "a,3,4", "a", "", '"b" ,']
    )
    reporter = Reporter()
    assert_rows_equal(
        parse_verdicts(lines_df, reporter), [("a", "2", 2), ('"b"', "", 6)]
    )
    assert_rows_equal(
        reporter.findings["malformed_label_lines"].rows,
        [(3, "a,3,4"), (4, "a"), (5, "")],
    )
    with pytest.raises(InputError, match="malformed_label_lines: 3 found"):
        parse_verdicts(lines_df, Reporter(strict=True))


def test_compare_label_maps_ignores_right_only_ids(spark):
    left_df = make_labels_df(spark, {"a": "1", "b": "2", "c": "1", "d": None})
    right_df = make_labels_df(spark, {"a": "1", "b": "1", "z": "1", "d": "1"})
    assert compare_label_maps(left_df, right_df).first().asDict() == {
        "total": 4,
        "matches": 1,
        "absent": 1,
        "differing": 2,
    }


def test_audit_reports_each_problem_type(spark):
    names_df = make_lines_df(
        spark, train=["a", "", "gone", "empty", "a", "a", "x/a"], test=["x/a", "b"]
    )
    labels_df = make_lines_df(
        spark, train=["1", "1", "1", "", "1", "2", "1"], test=["1"]
    )
    files_df = make_files_df(
        spark, {"d/a": "x", "d/x/a": "x", "d/b": "x", "d/empty": None}
    )
    assert_rows_equal(
        manifests.audit(names_df, labels_df, files_df, "d", ""),
        [
            ("train", 2, "blank"),
            ("train", 3, "absent"),
            ("train", 4, "no_tokens"),
            ("train", 4, "unlabelled"),
            ("train", 5, "repeated"),
            ("train", 6, "repeated"),
            ("train", 6, "label_conflict"),
            ("train", 7, "label_conflict"),
            ("test", 1, "leaked"),
            ("test", 2, "unlabelled"),
        ],
    )


def test_upsert_labels_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path / "labels")
    upsert_labels(store_path, make_labels_df(spark, {"a": "1", "b": None, "c": "3"}))
    updates_df = make_labels_df(spark, {"a": "1", "b": "2", "d": "4"})
    assert_rows_equal(
        upsert_labels(store_path, updates_df).drop("label"),
        [
            ("a", "1", "unchanged"),
            ("b", None, "updated"),
            ("c", "3", "unchanged"),
            ("d", None, "inserted"),
        ],
    )
    rerun_rows = collect_rows(upsert_labels(store_path, updates_df))
    assert sorted(rerun_rows) == [
        (doc_id, label, label, "unchanged") for doc_id, label in zip("abcd", "1234")
    ]
    assert VersionedStore(spark, store_path).current().number == 2
