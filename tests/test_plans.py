"""Tests for the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gramsieve import (
    ModelConfig,
    PythonPredicate,
    TermSpec,
    load_model,
    save_model,
    train,
)
from gramsieve.model.inspection import explain
from gramsieve.model.validation import cross_validate
from gramsieve.operators.corpus import (
    join_document_metadata,
    deduplicate_files,
    add_file_keys,
    labelled_corpus,
    fetch_text_by_path,
)
from gramsieve.operators.line_terms import line_term_frequencies
from gramsieve.operators.terms import extract_occurrences, term_frequencies
from gramsieve.operators.weighting import tfidf, with_totals
from gramsieve.plans import sizing
from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.sieve import split_by_bloom_filter
from gramsieve.plans.sizing import (
    BROADCAST_SETTING,
    materialize_with_stats,
    materialize_summary,
)
from gramsieve.plans.staging import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    get_staging_dir,
)
from gramsieve.queries import counting, prediction, runs, training
from gramsieve.queries.inputs import Inputs
from gramsieve.sources.store import VersionedStore
from gramsieve.streaming.training import DOCUMENT_COUNTS
from tests.helpers import (
    assert_rows_equal,
    get_final_plan,
    frame,
    capture_query_plans,
    count_shuffled_rows,
)

N_FILES = 9_000


@pytest.fixture
def as_if_huge(configure):
    """Simulate large inputs by disabling broadcasts and treating partitions of a few kilobytes as skewed."""
    configure(
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def hot_files(spark):
    """Return a skewed corpus: a third of the files share one doc_id, and a third of the tokens are one term."""
    return add_file_keys(
        spark.range(N_FILES, numPartitions=4).selectExpr(
            "md5(string(id)) AS folder",
            "if(id % 3 = 0, 'sample', string(id)) AS file_name",
            "concat('00 a', id, ' b', id) AS text",
        )
    )


@pytest.fixture
def labels(spark):
    return spark.range(N_FILES).selectExpr(
        "string(id) AS doc_id", "string(id % 2) AS label"
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_label_join_splits_skewed_document(as_if_huge, hot_files, labels):
    corpus_df = join_document_metadata(hot_files, labels)
    assert "skew=true" in get_final_plan(corpus_df)
    assert max_partition_size(corpus_df) < N_FILES / 15


def test_skewed_term_is_split_when_model_is_too_large_to_broadcast(
    as_if_huge, hot_files, labels
):
    plan = get_final_plan(train(hot_files, labels).predict(hot_files))
    assert re.search(r"SortMergeJoin\(skew=true\) \[term", plan)
    assert "Broadcast" not in plan


def test_skewed_keys_are_split_when_aggregate_is_joined_back(as_if_huge, hot_files):
    assert "skew=true" in get_final_plan(tfidf(hot_files))
    assert "skew=true" in get_final_plan(
        with_totals(term_frequencies(hot_files), "doc_id")
    )


def test_totals_too_large_to_broadcast_use_shuffled_hash_join_without_sort(
    as_if_huge, configure, hot_files
):
    configure({BROADCAST_SETTING: "100000"})
    counts_df = with_totals(term_frequencies(hot_files), "doc_id")
    plan = get_final_plan(counts_df)
    assert "ShuffledHashJoin(skew=true)" in plan and "Sort" not in plan
    assert_rows_equal(
        counts_df.selectExpr("doc_id = 'sample'", "total").distinct(),
        [(True, N_FILES), (False, 3)],
    )


@pytest.mark.parametrize("stored", [True, False], ids=["parquet", "any table"])
def test_deduplication_shuffles_text_only_for_duplicate_paths(
    spark, tmp_path, hot_files, stored
):
    files_df = hot_files.union(hot_files.filter("doc_id IN ('1', '2')"))
    if stored:
        files_df.write.parquet(str(tmp_path / "files"))
        files_df = spark.read.parquet(str(tmp_path / "files"))
    deduplicated_df = deduplicate_files(files_df)
    assert count_shuffled_rows(deduplicated_df, "text") == (0 if stored else 4)
    assert_rows_equal(deduplicated_df, hot_files)
    assert deduplicate_files(files_df.union(files_df)).count() == N_FILES


def test_duplicates_too_large_to_broadcast_are_partially_aggregated_before_shuffle(
    as_if_huge, hot_files
):
    plan = get_final_plan(deduplicate_files(hot_files.union(hot_files)))
    assert re.search(r"Exchange hashpartitioning\(path.*\n.*partial_first\(text", plan)


@pytest.mark.parametrize(
    "limit, most_strays",
    [(100_000, 70), (2_500, 1_200), (1_000, N_FILES), (-1, N_FILES)],
)
def test_bloom_filter_of_any_size_has_no_false_negatives_and_preserves_rows(
    spark, configure, limit, most_strays
):
    configure({BROADCAST_SETTING: str(limit)})
    df = spark.range(N_FILES).selectExpr("nullif(id, 0) AS key", "'own' AS sieve_block")
    lookup_keys = materialize_with_stats(
        spark.range(0, N_FILES, 3).selectExpr("int(nullif(id, 0)) AS key")
    )
    candidate_rows, unmatched_rows = (
        split_df.collect() for split_df in split_by_bloom_filter(df, lookup_keys, "key")
    )
    assert {row.key for row in candidate_rows} >= {None, *range(3, N_FILES, 3)}
    assert len(candidate_rows) <= lookup_keys.n_rows + most_strays
    assert_rows_equal(candidate_rows + unmatched_rows, df)


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5), materialize_with_stats(spark.range(5).filter("id > 9")), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)


def test_lists_too_large_to_broadcast_shuffle_little_unmatched_text(
    configure, hot_files, labels
):
    configure(
        {BROADCAST_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    listed_df = hot_files.filter("doc_id LIKE '%7'").select("path", "doc_id", "text")
    manifest_corpus_df = fetch_text_by_path(
        hot_files, materialize_with_stats(listed_df.drop("text"))
    )
    for corpus_df in (
        manifest_corpus_df,
        labelled_corpus(hot_files, labels.filter("doc_id LIKE '%7'")),
    ):
        # The count includes the manifest or label rows, which go through the same shuffle as the files.
        assert 0 < count_shuffled_rows(corpus_df, "text") < 2.2 * listed_df.count()
        assert_rows_equal(corpus_df.select(listed_df.columns), listed_df)


@pytest.mark.parametrize(
    "query, payload, n_scans",
    [
        (training.train_model, "text", 1),
        (prediction.class_scores, "text", 2),
        (runs.classify_corpus, "text", 2),
        (counting.training_size, "text", 1),
        (runs.fetch_corpus, "content", 3),
    ],
)
def test_queries_never_shuffle_payload_column(
    spark, data_root, query, payload, n_scans
):
    plans = "".join(
        capture_query_plans(
            spark, lambda: query(spark, str(data_root / "sf0.01")).collect()
        )
    )
    assert not re.search(rf"\) Exchange\nInput .*\b({payload}|first)#", plans)
    assert 1 <= len(re.findall(rf"ReadSchema: .*\b{payload}:", plans)) <= n_scans


def test_cross_validation_and_tfidf_tokenize_once_per_term_spec(spark, tmp_path):
    spark.range(60).selectExpr(
        "string(id) AS doc_id", "concat('00 a', id % 7) AS text"
    ).write.parquet(f"{tmp_path}/t")
    corpus_df = spark.read.parquet(f"{tmp_path}/t")
    assert (
        sum(
            "regexp_extract_all" in plan
            for plan in capture_query_plans(spark, lambda: tfidf(corpus_df).collect())
        )
        == 1
    )

    folds_df = corpus_df.selectExpr(
        "doc_id", "string(int(doc_id) % 2) AS label", "int(doc_id) % 3 AS fold"
    )
    configs = [
        ModelConfig.profile(name, terms=TermSpec(n))
        for n in (1, 2)
        for name in ("compat", "tfidf")
    ]
    plans = capture_query_plans(
        spark,
        lambda: cross_validate(
            corpus_df.join(folds_df, "doc_id"), folds_df, 3, configs
        ).collect(),
    )
    assert sum("regexp_extract_all" in plan for plan in plans) == 2


def test_load_model_runs_no_aggregations(spark, tmp_path, hot_files, labels):
    save_model(train(hot_files, labels), str(tmp_path))
    assert "Aggregate" not in "".join(
        capture_query_plans(spark, lambda: load_model(spark, str(tmp_path)))
    )


def test_skewed_document_is_split_in_lookups_and_explanations(
    spark, as_if_huge, tmp_path, hot_files, labels
):
    with VersionedStore(spark, str(tmp_path)).commit() as transaction:
        for _ in range(2):
            transaction.append(DOCUMENT_COUNTS, term_frequencies(hot_files))
    assert "skew=true" in get_final_plan(
        transaction.look_up(
            DOCUMENT_COUNTS,
            materialize_with_stats(hot_files.select("doc_id").distinct()),
        )
    )
    plan = get_final_plan(explain(train(hot_files, labels), hot_files, k=2))
    assert re.search(r"SortMergeJoin\(skew=true\) \[coalesce\(doc_id", plan)


def test_row_numbering_parallelizes_within_a_group(spark, as_if_huge):
    df = spark.range(N_FILES).selectExpr(
        "if(id < 10, 'cold', 'hot') AS list", "-id * 3 AS line_no"
    )
    numbered_df = add_row_numbers(df, ["list"], "line_no")
    assert_rows_equal(
        numbered_df.select("line_no", "position", "group_size"),
        [
            (-3 * i, 10 - i, 10) if i < 10 else (-3 * i, N_FILES - i, N_FILES - 10)
            for i in range(N_FILES)
        ],
    )
    assert "Window" not in get_final_plan(numbered_df)


def test_ngrams_of_long_file_are_counted_without_window_function(spark):
    lines_df = spark.range(5_000).selectExpr(
        "'image' AS file_name", "id AS line_no", "'00 FF' AS line"
    )
    counts_df = line_term_frequencies(lines_df, TermSpec(2))
    assert_rows_equal(counts_df, [("image", "00 FF", 5_000), ("image", "FF 00", 4_999)])
    assert "Window" not in get_final_plan(counts_df)


def test_prediction_with_small_model_scans_text_once_and_shuffles_no_text_or_terms(
    spark, data_root
):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    model = train(inputs.dumps, inputs.labels, ModelConfig(TermSpec(2)))
    predictions_df = model.predict(inputs.unlabelled(inputs.dumps))
    plan = get_final_plan(predictions_df)
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == ["doc_id"]
    assert plan.count("text:string") == 1
    assert (
        predictions_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )
    assert "modified_at" not in plan and "Python" not in plan


def test_table_is_broadcast_only_if_measured_size_is_within_limit(spark, configure):
    table = materialize_with_stats(
        frame(spark, "id bigint, text string", [(1, "x" * 1_000), (2, None)])
    )
    assert table.n_rows == 2 and 1_000 < table.n_bytes < 2_000
    assert "BroadcastHashJoin" in get_final_plan(
        spark.range(9).join(table.side(), "id")
    )
    configure({BROADCAST_SETTING: "1000"})
    assert "Broadcast" not in get_final_plan(spark.range(9).join(table.side(), "id"))


def test_summary_exceeding_local_row_limit_is_not_truncated(spark):
    summary = materialize_summary(spark.range(sizing.MAX_LOCAL_ROWS + 5))
    assert summary.frame.count() == summary.n_rows == sizing.MAX_LOCAL_ROWS + 5
    assert "LocalTableScan" not in get_final_plan(summary.frame)


def test_task_retries_do_not_change_results_or_stats(spark, hot_files, labels):
    def fail_on_first_attempt(token):
        if token.startswith("b77") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")
        return True

    flaky_spec = TermSpec(token_filter=PythonPredicate(fail_on_first_attempt))
    assert (
        materialize_with_stats(extract_occurrences(hot_files, flaky_spec)).n_rows
        == 3 * N_FILES
    )
    model = train(hot_files, labels, ModelConfig(flaky_spec))
    assert_rows_equal(
        model.predict(hot_files), train(hot_files, labels).predict(hot_files)
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in scratch_path(spark, "x")
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_staging_dir_does_not_fall_back_to_local_disk_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_staging_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
