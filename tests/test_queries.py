"""Check each built-in query against its reference SQL or its error bounds."""

import inspect
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import numpy as np
import pytest

from gramsieve.queries import (
    evaluation,
    evaluation_sql,
    labels_sql,
    prediction,
    runs,
    sketches,
    sketches_sql,
    streams,
    streams_sql,
)
from tests import awkward_data
from tests.helpers import (
    MODEL_SIZE_SETTINGS,
    add_table_file,
    assert_rows_equal,
    override_settings,
    connect_duckdb,
    collect_rows,
)

TOPICS = (
    "text",
    "counting",
    "labels",
    "training",
    "prediction",
    "evaluation",
    "runs",
    "streams",
)


def iter_queries_with_sql():
    for topic in TOPICS:
        query_module, sql_module = (
            import_module(f"gramsieve.queries.{name}")
            for name in (topic, f"{topic}_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(
    scope="module",
    params=[
        ("awkward", "small model"),
        ("awkward", "many classes"),
        ("sf0.001", "small model"),
    ],
    ids=" as ".join,
)
def data_dir(request, spark, data_root, tmp_path_factory):
    dataset, model_size = request.param
    dataset_dir = data_root / dataset
    if dataset == "awkward":
        dataset_dir = tmp_path_factory.mktemp("awkward")
        for name, rows in awkward_data.TABLES.items():
            add_table_file(dataset_dir, name, rows)
    with override_settings(spark, MODEL_SIZE_SETTINGS[model_size]):
        yield str(dataset_dir)


@pytest.fixture(scope="module")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since single-threaded planning dominates on tables this small."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return (
            result_df.columns,
            collect_rows(result_df),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(params["query"] for params in selected_params)
        }


@pytest.mark.parametrize("query, statement", list(iter_queries_with_sql()))
def test_query_matches_reference_sql(results, database, query, statement):
    columns, rows, plan = results[query].result()
    expected = database.sql(statement)
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir, database):
    exact = {
        (label, n): rest
        for label, n, *rest in database.sql(
            sketches_sql.EXACT_VOCABULARY_SIZES
        ).fetchall()
    }
    estimates = collect_rows(sketches.approx_vocabulary_size(spark, data_dir))
    assert len(estimates) == len(exact)
    for label, n, n_occurrences, approx_terms in estimates:
        assert n_occurrences == exact[label, n][0]
        assert approx_terms == pytest.approx(exact[label, n][1], rel=0.05, abs=2)


def test_approx_frequent_terms_includes_all_frequent_and_no_rare_terms(
    spark, data_dir, database
):
    exact = {
        (label, term): rest
        for label, term, *rest in database.sql(
            sketches_sql.EXACT_6GRAM_COUNTS
        ).fetchall()
    }
    estimates = {
        (label, term): rest
        for label, term, *rest in collect_rows(
            sketches.approx_frequent_terms(spark, data_dir)
        )
    }
    assert {
        key for key, (tf, total) in exact.items() if tf * 5000 >= total
    } <= estimates.keys()
    for key, (approx_tf, n_occurrences) in estimates.items():
        tf, total = exact[key]
        assert n_occurrences == total
        assert abs(approx_tf - tf) <= total / 10_000 <= tf


def test_document_frequency_estimates_are_within_ten_percent(spark, data_dir, database):
    exact = {
        term: rest
        for term, *rest in database.sql(
            sketches_sql.EXACT_DOCUMENT_FREQUENCIES
        ).fetchall()
    }
    estimates = collect_rows(sketches.approx_idf(spark, data_dir))
    assert len(estimates) == len(exact)
    for term, approx_df, approx_idf in estimates:
        doc_freq, n_docs = exact[term]
        assert 1 <= approx_df <= n_docs and abs(approx_df - doc_freq) <= max(
            2, doc_freq / 10
        )
        assert math.isclose(approx_idf, math.log(n_docs / approx_df))


def test_length_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, database
):
    lengths_by_label = defaultdict(list)
    for label, length in database.sql(sketches_sql.EXACT_DOCUMENT_LENGTHS).fetchall():
        lengths_by_label[label].append(length)
    quantiles = collect_rows(sketches.approx_length_quantiles(spark, data_dir))
    assert len(quantiles) == 3 * len(lengths_by_label)
    for label, pct, n_docs, length in quantiles:
        exact_lengths = np.array(lengths_by_label[label])
        assert n_docs == len(exact_lengths) and length in exact_lengths
        assert (
            100 * np.mean(exact_lengths < length) - 0.5
            <= pct
            <= 100 * np.mean(exact_lengths <= length) + 0.5
        )


def test_fitted_alpha_is_at_least_as_good_as_grid_search(spark, data_dir, database):
    weights, totals = np.array(
        database.sql(evaluation_sql.HELD_OUT_WEIGHTS).fetchall()
    ).T

    def mean_log_likelihood(alpha):
        return np.log((weights + alpha) / (totals + alpha * 65536)).mean()

    fitted = evaluation.fit_alpha(spark, data_dir).first()
    assert fitted.n_occurrences == len(weights) and 0.001 <= fitted.alpha <= 1000
    assert fitted.mean_log_likelihood == pytest.approx(
        mean_log_likelihood(fitted.alpha), rel=1e-10
    )
    assert (
        fitted.mean_log_likelihood
        >= max(map(mean_log_likelihood, np.geomspace(0.001, 1000, 5000))) - 1e-9
    )


def test_fitted_temperature_is_at_least_as_good_as_grid_search(
    spark, data_dir, database
):
    held_out = database.sql(evaluation_sql.HELD_OUT_SCORES).fetchall()
    score_margins = np.array(
        [np.array(scores) - true_class_score for scores, true_class_score in held_out]
    )

    def log_loss(temperature):
        return np.logaddexp.reduce(score_margins / temperature, axis=1).mean()

    fitted = evaluation.calibrate_confidence(spark, data_dir).first()
    assert fitted.n_docs == len(held_out) and 1 <= fitted.temperature <= 10_000
    assert (fitted.loss_before, fitted.loss_after) == pytest.approx(
        (log_loss(1), log_loss(fitted.temperature)), rel=1e-8
    )
    assert fitted.loss_after <= min(map(log_loss, np.geomspace(1, 10_000, 5000))) + 1e-9


def test_compact_classifier_outperforms_majority_class_baseline(spark, data_root):
    rows = (
        prediction.compact_classifier(spark, str(data_root / "sf0.01"))
        .dropna()
        .collect()
    )
    majority_count = max(Counter(row.expected for row in rows).values())
    assert sum(
        row.prediction == row.expected for row in rows
    ) >= majority_count + 0.25 * len(rows)


def test_selected_model_test_accuracy_is_close_to_cv_accuracy(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    rows = runs.select_and_classify(spark, dataset_dir).collect()
    test_labels = (
        connect_duckdb(dataset_dir)
        .sql(labels_sql.ALIGN_LABELS)
        .filter("list_name = 'test'")
    )
    expected = dict(test_labels.select("doc_id, label").fetchall())
    accuracy = sum(row.prediction == expected[row.doc_id] for row in rows) / len(rows)
    assert accuracy > 2 * max(Counter(expected.values()).values()) / len(expected)
    assert accuracy == pytest.approx(rows[0].cv_accuracy, abs=0.1)


def test_single_batch_online_learning_excludes_each_documents_own_counts(
    spark, data_root
):
    dataset_dir = str(data_root / "sf0.001")
    expected = (
        connect_duckdb(dataset_dir)
        .sql(streams_sql.PREDICTIONS_FROM_ALL_VERDICTS)
        .fetchall()
    )
    assert_rows_equal(
        streams.stream_predict_while_learning(spark, dataset_dir),
        [(*row, 1) for row in expected],
    )
