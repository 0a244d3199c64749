"""Training and prediction. The model is stored as two distributed tables, regardless of its size.

Scoring avoids a cross join of term occurrences and classes. A seen term's log-likelihood exceeds the class's
unseen-term log-likelihood by a gain of ln(1 + weight / alpha), so

    score = prior + occurrences * unseen + the sum of gains over the terms seen in the class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import ClassCounts, build_partial_counts, aggregate_counts
from gramsieve.model.formulas import Formulas
from gramsieve.operators.corpus import labelled_corpus
from gramsieve.operators.ranking import select_best_class
from gramsieve.plans.sizing import with_join_hint


@dataclass(frozen=True)
class Model:
    """A trained classifier: the training counts and the config used to compute scores from them."""

    config: ModelConfig
    counts: ClassCounts

    @property
    def vocab_size(self) -> float:
        """The vocabulary size used for smoothing."""
        return self.config.fixed_vocab_size or float(
            round(self.counts.overall("vocabulary"))
        )

    @property
    def training_size(self) -> int:
        """The number of term occurrences in the training data."""
        return int(self.counts.overall("n_occurrences"))

    @property
    def classes(self) -> DataFrame:
        """One row per class with its counts, ``total_weight``, ``unseen`` and ``prior``.

        A class without terms keeps its prior but is never a candidate; its ``unseen`` is null.
        """
        formulas = Formulas(self.config)
        classes = self.counts.with_totals(self.counts.classes.frame).selectExpr(
            "*",
            f"{formulas.total_weight} AS total_weight",
            f"{formulas.unseen} AS unseen",
            f"{formulas.prior} AS prior",
        )
        return classes.drop(
            "class_spread", "doc_spread", "vocabulary", "key_bytes", "totals"
        )

    @property
    def idfs(self) -> DataFrame:
        """One row per term with ``class_df``, ``doc_df`` (if documents were counted) and ``idf``."""
        return self._with_idf(self.counts.layout.vocabulary())

    @property
    def terms(self) -> DataFrame:
        """One row per observed (class, term) pair with ``tf, idf, weight, log_likelihood``."""
        return (
            self._with_idf(self.counts.layout.cells())
            .withColumn("weight", F.col("tf") * F.col("idf"))
            .join(self.candidates("unseen"), [*self.counts.by, "label"])
            .withColumn(
                "log_likelihood",
                F.col("unseen") + F.log1p(F.col("weight") / self.config.alpha),
            )
            .drop("class_df", "doc_df", "unseen")
        )

    def describe(self) -> str:
        """Return a summary of the config, training size and a hash of all counts that is stable across save/load."""
        config = self.config
        settings = f"alpha {config.alpha:g}, {config.idf_mode} IDF, {config.prior_mode} priors, V {self.vocab_size:g}"
        cell_hashes = self.counts.layout.cells().select(
            F.xxhash64("label", "term", "tf").alias("hash")
        )
        hashes = cell_hashes.union(
            self.counts.classes.frame.select(F.xxhash64("label", "n_entries"))
        )
        fingerprint = hashes.agg(F.hex(F.bit_xor("hash"))).first()[0]
        return f"model {fingerprint} of {self.training_size} {config.terms.describe()} ({settings})"

    def candidates(self, *columns: str) -> DataFrame:
        """Select ``columns`` from the classes that have terms, hinted as the lookup side of a join on ``label``."""
        non_empty_classes = self.classes.filter(F.col("n_terms") > 0).select(
            *self.counts.by, "label", *columns
        )
        return with_join_hint(non_empty_classes, self.counts.classes.n_bytes)

    def scores(self, corpus: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return ``<keys>, label, prior, evidence, score`` for every document with terms and every candidate class.

        ``evidence`` is the score without the prior, so it can be summed across a document's files.
        """
        return self.score_terms(
            self.counts.scoring_rows(corpus, self.config.terms, keys), keys
        )

    def score_terms(
        self, frequencies: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Like :meth:`scores`, but for precomputed term frequencies with the columns ``<keys>, term, tf``."""
        return score_variants(self.counts, [self.config], frequencies, keys).drop(
            "variant"
        )

    def predict(
        self, corpus: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``<keys>, prediction, score`` for every document with terms."""
        return select_best_class(self.scores(corpus, keys), keys)

    def _with_idf(self, df: DataFrame) -> DataFrame:
        return (
            self.counts.with_totals(df)
            .selectExpr("*", f"{Formulas(self.config).idf} AS idf")
            .drop("totals")
        )


def train(
    files: DataFrame, labels: DataFrame, config: ModelConfig = ModelConfig()
) -> Model:
    """Train on the files whose ``doc_id`` has a label. Priors use all labels, even those without a matching file."""
    return fit(labelled_corpus(files, labels), labels, config)


def fit(
    labelled_df: DataFrame, labels: DataFrame, config: ModelConfig = ModelConfig()
) -> Model:
    """Train on a corpus that already has a ``label`` column from the label map ``labels``."""
    partial_counts, sizes = build_partial_counts(
        labelled_df, labels, config.terms, config.counts_documents
    )
    return Model(
        config, aggregate_counts(partial_counts, sizes, min_docs=config.min_docs)
    )


def score_variants(
    counts: ClassCounts,
    configs: Sequence[ModelConfig],
    frequencies: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Score ``<keys>, term, tf`` rows under several configs that share the same counts, using a single join.

    Returns the columns of :meth:`Model.scores` plus ``variant``, the index into ``configs``. All configs
    must have the same ``terms`` and ``min_docs``, and ``keys`` must include ``counts.by``.
    """
    variant_formulas = [Formulas(config) for config in configs]
    layout = counts.scoring_layout(len(variant_formulas))
    scales = [formulas.gain_scale for formulas in variant_formulas]
    gains = layout.gains(
        frequencies,
        keys,
        scales,
        counts.lookup_bytes(len(scales)),
        configs[0].min_docs is not None,
    )

    baselines = counts.with_totals(
        counts.classes.frame.filter(F.col("n_terms") > 0)
    ).selectExpr(
        *counts.by,
        "label",
        *[
            f"{formulas.prior} AS prior_{i}"
            for i, formulas in enumerate(variant_formulas)
        ],
        *[
            f"{formulas.unseen} AS unseen_{i}"
            for i, formulas in enumerate(variant_formulas)
        ],
    )
    variants = [
        F.expr(
            f"struct({i} AS variant, prior_{i} AS prior, length * unseen_{i} + gain_{i} AS evidence)"
        )
        for i in range(len(variant_formulas))
    ]
    return (
        gains.join(
            with_join_hint(baselines, counts.classes.n_bytes), [*counts.by, "label"]
        )
        .select(*keys, "label", F.inline(F.array(*variants)))
        .withColumn("score", F.col("prior") + F.col("evidence"))
    )
