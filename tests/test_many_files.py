"""Tests for the cost of reading a corpus of many small files across many directories."""

from gramsieve import Reporter, read_corpus
from gramsieve.sources.corpus_files import FileListing
from tests.helpers import (
    assert_rows_equal,
    get_final_plan,
    collect_rows,
    capture_stage_metrics,
    write_tree,
)


def test_task_count_does_not_grow_with_file_or_directory_count(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    texts = {f"drop/{i}/f": str(i) for i in range(640)} | {"_kept/f": "spelled out"}
    write_tree(tmp_path, texts)
    source = f"{tmp_path},{tmp_path}/drop/*,{tmp_path}/_kept"
    rows = []
    stages = capture_stage_metrics(
        spark,
        lambda: rows.extend(
            collect_rows(read_corpus(spark, source, reporter=Reporter()))
        ),
    )
    assert_rows_equal(
        rows, [(f"file:{tmp_path}/{name}", "f", text) for name, text in texts.items()]
    )
    assert max(stage.tasks for stage in stages) <= 12
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_paths_are_matched_on_executors_and_files_are_scanned_once(spark, tmp_path):
    write_tree(tmp_path, {"a": "00", "deep/empty": ""})
    listing = FileListing(spark, str(tmp_path))
    assert "LocalTableScan" not in get_final_plan(listing.paths)
    assert get_final_plan(listing.corpus).count("FileScan") == 1
    assert_rows_equal(listing.corpus.drop("path"), [("a", "00"), ("empty", "")])
