"""Model validation: estimate accuracy on unseen documents.

Counts are additive, so a set of models (one per fold, month or training percentage) is trained in a
single pass over the training text and scored in a second pass.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.dates import utc_month
from gramsieve.model.classifier import Model, score_variants
from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import (
    ClassCounts,
    count_label_entries,
    build_partial_counts,
    build_partial_class_sizes,
    aggregate_counts,
)
from gramsieve.operators.corpus import (
    join_document_metadata,
    labelled_corpus,
    unlabelled_corpus,
)
from gramsieve.operators.document_counts import (
    document_term_frequencies,
    partial_frequencies,
)
from gramsieve.operators.labels import drop_null_labels
from gramsieve.operators.metrics import (
    accuracy,
    accuracy_over_grid,
    with_expected_labels,
)
from gramsieve.operators.ranking import select_best_class
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.sizing import create_literal_df, with_join_hint
from gramsieve.plans.staging import materialize, stage_table

# Minimum fraction of term occurrences that a shared broadcast must cover for its models to be scored together.
_MIN_JOINT_SHARE = 0.97


def compare_on_holdout(
    files: DataFrame,
    labels: DataFrame,
    expected_labels: DataFrame,
    configs: Sequence[ModelConfig],
) -> DataFrame:
    """Train each config on ``labels`` and evaluate it on the remaining documents.

    Returns ``config_no, matches, total, accuracy``.
    """
    corpus = join_document_metadata(files, labels)
    labelled = corpus.dropna(subset="label")
    holdout = corpus.filter(F.col("label").isNull())

    def prepare_inputs(
        config: ModelConfig, n_variants: int
    ) -> tuple[ClassCounts, DataFrame]:
        partial_counts, sizes = build_partial_counts(
            labelled, labels, config.terms, config.counts_documents
        )
        counts = aggregate_counts(partial_counts, sizes, min_docs=config.min_docs)
        return counts, counts.scoring_rows(
            holdout, config.terms, ["doc_id"], n_variants
        )

    predictions = _predict_per_config(configs, prepare_inputs, ["doc_id"])
    grid = create_literal_df(
        files.sparkSession,
        [{"config_no": config_no} for config_no in range(len(configs))],
        "config_no int",
    )
    return accuracy_over_grid(grid, with_expected_labels(predictions, expected_labels))


def assign_folds(labels: DataFrame, n_folds: int) -> DataFrame:
    """``doc_id, label, fold``: each class's documents, in id order, are dealt to the folds in turn."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds!r}")
    fold = ((F.col("position") - 1) % n_folds).cast("int")
    return add_row_numbers(drop_null_labels(labels), ["label"], "doc_id").select(
        "doc_id", "label", fold.alias("fold")
    )


def cross_validate(
    labelled: DataFrame, folds: DataFrame, n_folds: int, configs: Sequence[ModelConfig]
) -> DataFrame:
    """Run k-fold cross-validation, predicting each fold with a model trained only on the other folds.

    ``folds`` comes from :func:`assign_folds`, and ``labelled`` is a corpus with its columns. The text is
    tokenized once per term configuration, and the per-document counts are reused for training and scoring.

    Returns ``config_no, fold, matches, total, accuracy``.
    """
    other_folds = F.array_remove(F.lit(list(range(n_folds))), F.col("fold"))

    def prepare_inputs(
        config: ModelConfig, n_variants: int
    ) -> tuple[ClassCounts, DataFrame]:
        doc_term_counts = document_term_frequencies(
            labelled, config.terms, ["doc_id", "fold", "label"]
        )
        frequencies = stage_table(doc_term_counts, "frequencies")
        partial_counts = frequencies.drop("doc_id").withColumns(
            {"n_docs": F.lit(1)} if config.counts_documents else {}
        )
        sizes = build_partial_class_sizes(
            labelled, folds, config.counts_documents, ["fold"]
        )
        counts = _aggregate_counts_per_model(
            partial_counts, sizes, config, "fold", other_folds, "fold"
        )
        return counts, frequencies.withColumnRenamed("label", "expected")

    # Scores are sorted by these keys, which is fastest with the highest-cardinality key first.
    outcomes = _predict_per_config(
        configs, prepare_inputs, ["doc_id", "fold", "expected"]
    )
    grid_rows = [
        {"config_no": config_no, "fold": fold}
        for config_no in range(len(configs))
        for fold in range(n_folds)
    ]
    return accuracy_over_grid(
        create_literal_df(labelled.sparkSession, grid_rows, "config_no int, fold int"),
        outcomes,
    )


def learning_curve(
    files: DataFrame,
    labels: DataFrame,
    expected_labels: DataFrame,
    percents: Sequence[int],
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Compute accuracy on the unlabelled documents after training on each percentage of the label map.

    Each training subset takes that percentage of every class (at least one document), smallest ids first.

    Returns ``train_pct, matches, total, accuracy``.
    """
    train_pcts = F.lit(list(percents))
    eligible_pcts = F.filter(
        train_pcts,
        lambda pct: (F.col("position") - 1) * 100 < pct * F.col("group_size"),
    )
    numbered = add_row_numbers(drop_null_labels(labels), ["label"], "doc_id")
    tiers = numbered.select("doc_id", "label", F.array_min(eligible_pcts).alias("tier"))
    target_pcts = F.filter(train_pcts, lambda pct: pct >= F.col("tier"))
    counts = _count_corpus_per_model(
        labelled_corpus(files, tiers), tiers, config, "tier", target_pcts, "train_pct"
    )

    keys = ["train_pct", "doc_id"]
    scoring_rows = partial_frequencies(unlabelled_corpus(files, labels), config.terms)
    scores = Model(config, counts).score_terms(
        scoring_rows.withColumn("train_pct", F.explode(train_pcts)), keys
    )
    grid = create_literal_df(
        files.sparkSession, [{"train_pct": pct} for pct in percents], "train_pct int"
    )
    return accuracy_over_grid(
        grid, with_expected_labels(select_best_class(scores, keys), expected_labels)
    )


def backtest(
    files: DataFrame, labels: DataFrame, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Run an expanding-window backtest, predicting each UTC month with a model trained on all earlier months.

    A document belongs to the month of its earliest ``modified_at``.

    Returns ``test_month, matches, total, accuracy``.
    """
    first_seen = files.groupBy("doc_id").agg(
        utc_month(F.min("modified_at")).alias("month")
    )
    dated_labels = materialize(drop_null_labels(labels).join(first_seen, "doc_id"))
    # Safe to collect: one row per calendar month, regardless of the number of documents.
    months = F.lit(
        [row.month for row in dated_labels.select("month").distinct().collect()]
    ).cast("array<string>")
    labelled = labelled_corpus(files, dated_labels)
    later_months = F.filter(months, lambda month: month > F.col("month"))
    model = Model(
        config,
        _count_corpus_per_model(
            labelled, dated_labels, config, "month", later_months, "test_month"
        ),
    )
    holdout = labelled.withColumnsRenamed({"month": "test_month", "label": "expected"})
    return accuracy(
        model.predict(holdout, ["test_month", "doc_id", "expected"]), ["test_month"]
    )


def leave_one_out(
    files: DataFrame, labels: DataFrame, spec: TermSpec, alpha: float = 1.0
) -> DataFrame:
    """``doc_id, label, prediction, score``: each training document as classified by all the others.

    The model has raw counts, log priors and the byte vocabulary. Leaving a document out then changes
    only its own class, whose score is worked out by subtraction; nothing is trained twice.
    """
    frequencies = materialize(
        document_term_frequencies(
            labelled_corpus(files, labels), spec, ["doc_id", "label"]
        )
    )
    counts = aggregate_counts(frequencies.drop("doc_id"), count_label_entries(labels))
    model = Model(ModelConfig(spec, alpha, idf_mode="none", prior_mode="log"), counts)

    other_class_scores = (
        model.score_terms(
            frequencies.withColumnRenamed("label", "own"), ["doc_id", "own"]
        )
        .filter(F.col("label") != F.col("own"))
        .join(model.candidates("n_entries"), "label")
        .select("doc_id", "own", "label", "evidence", "n_entries")
    )
    class_counts = counts.layout.cells().select(
        "label", "term", F.col("tf").alias("class_tf")
    )
    remaining_occurrences = F.col("n_occurrences") - F.col("length")
    log_likelihood = F.col("numerators") - F.col("length") * F.log(
        remaining_occurrences + alpha * model.vocab_size
    )
    own_class_scores = (
        frequencies.join(
            with_join_hint(class_counts, counts.cell_bytes), ["label", "term"]
        )
        .groupBy("doc_id", "label")
        .agg(
            F.sum("tf").alias("length"),
            F.sum(F.col("tf") * F.log(F.col("class_tf") - F.col("tf") + alpha)).alias(
                "numerators"
            ),
        )
        .join(model.candidates("n_entries", "n_occurrences"), "label")
        .filter(remaining_occurrences > 0)
        .select(
            "doc_id",
            F.col("label").alias("own"),
            "label",
            log_likelihood,
            F.col("n_entries") - 1,
        )
    )
    score = (
        F.col("evidence")
        + F.log("n_entries")
        - F.log(F.lit(counts.overall("n_entries") - 1))
    )
    scores = other_class_scores.union(own_class_scores).withColumn("score", score)
    return select_best_class(scores, ["doc_id", "own"]).withColumnRenamed(
        "own", "label"
    )


def score_leave_one_out(model: Model, frequencies: DataFrame) -> DataFrame:
    """Compute leave-one-out scores from ``doc_id, own, term, tf`` rows that are unique per document and term.

    ``own`` is the document's training class in the model, or null. That class is scored without the document's
    weights, and skipped if it has no other weights. The model's IDF values and priors are not adjusted.

    Returns ``doc_id, own, label, score``.
    """
    other_class_scores = model.score_terms(frequencies, ["doc_id", "own"]).filter(
        ~F.col("label").eqNullSafe(F.col("own"))
    )
    weights = with_join_hint(
        model.terms.select("label", "term", "idf", "weight"), model.counts.cell_bytes
    )
    alpha = model.config.alpha
    own_weight = F.col("tf") * F.col("idf")
    denominator = F.col("total_weight") - F.col("own_weight") + alpha * model.vocab_size
    own_class_scores = (
        frequencies.withColumn("label", F.col("own"))
        .join(weights, ["label", "term"])
        .groupBy("doc_id", "own", "label")
        .agg(
            F.sum("tf").alias("length"),
            F.sum(own_weight).alias("own_weight"),
            F.sum(F.col("tf") * F.log(F.col("weight") - own_weight + alpha)).alias(
                "numerators"
            ),
        )
        .join(model.candidates("prior", "total_weight", "n_occurrences"), "label")
        .filter(F.col("length") < F.col("n_occurrences"))
        .withColumn(
            "score",
            F.col("prior") + F.col("numerators") - F.col("length") * F.log(denominator),
        )
    )
    columns = ["doc_id", "own", "label", "score"]
    return other_class_scores.select(columns).union(own_class_scores.select(columns))


def _count_corpus_per_model(
    labelled: DataFrame,
    labels: DataFrame,
    config: ModelConfig,
    split_col: str,
    target_models: Column,
    model_col: str,
) -> ClassCounts:
    """Count terms once per ``split_col`` value and add the counts to every model in the ``target_models`` array."""
    partial_counts, sizes = build_partial_counts(
        labelled, labels, config.terms, config.counts_documents, [split_col]
    )
    return _aggregate_counts_per_model(
        partial_counts, sizes, config, split_col, target_models, model_col
    )


def _aggregate_counts_per_model(
    partial_counts: DataFrame,
    sizes: DataFrame,
    config: ModelConfig,
    split_col: str,
    target_models: Column,
    model_col: str,
) -> ClassCounts:
    group_keys = [split_col, "label", "term"]
    partial_counts = partial_counts.groupBy(*group_keys).agg(
        *[
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in group_keys
        ]
    )

    def explode_by_model(counts: DataFrame) -> DataFrame:
        return counts.select(
            *[name for name in counts.columns if name != split_col],
            F.explode(target_models).alias(model_col),
        )

    return aggregate_counts(
        explode_by_model(partial_counts),
        explode_by_model(sizes),
        [model_col],
        config.min_docs,
    )


def _predict_per_config(
    configs: Sequence[ModelConfig],
    prepare_inputs: Callable[[ModelConfig, int], tuple[ClassCounts, DataFrame]],
    keys: Sequence[str],
) -> DataFrame:
    """Return predictions for every config, tagged with ``config_no``.

    Configs with the same ``terms`` and ``min_docs`` share the counts and scoring rows from ``prepare_inputs``.
    """
    config_nos_by_terms = defaultdict(list)
    for config_no, config in enumerate(configs):
        config_nos_by_terms[config.terms, config.min_docs].append(config_no)

    predictions = []
    for config_nos in config_nos_by_terms.values():
        variants = [configs[config_no] for config_no in config_nos]
        counts, scoring_rows = prepare_inputs(
            max(variants, key=lambda config: config.counts_documents), len(variants)
        )
        variant_predictions = _predict_variants(counts, variants, scoring_rows, keys)
        predictions.append(
            variant_predictions.withColumn(
                "config_no", F.lit(config_nos)[F.col("variant")]
            ).drop("variant")
        )
    return reduce(DataFrame.union, predictions)


def _predict_variants(
    counts: ClassCounts,
    variants: Sequence[ModelConfig],
    scoring_rows: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return predictions tagged with ``variant``. Models too large to share a broadcast are scored sequentially."""

    def predict(model_counts: ClassCounts, model_rows: DataFrame) -> DataFrame:
        return select_best_class(
            score_variants(model_counts, variants, model_rows, keys), [*keys, "variant"]
        )

    if (
        len(counts.totals) < 2
        or not 0 < counts.broadcast_share(len(variants)) < _MIN_JOINT_SHARE
    ):
        return predict(counts, scoring_rows)
    predictions = [
        stage_table(
            predict(model_counts, scoring_rows.filter(model_filter)), "predictions"
        )
        for model_filter, model_counts in counts.each_model()
    ]
    return reduce(DataFrame.union, predictions)
