"""Training statistics for a corpus: counts per class and term, and their totals.

Smoothing, IDF and priors are all derived from these counts, so changing them needs no extra pass over the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gramsieve.model.layouts import WideLayout, Layout, build_layout
from gramsieve.operators.document_counts import (
    partial_frequencies,
    partial_term_and_document_counts,
)
from gramsieve.operators.labels import class_sizes
from gramsieve.operators.terms import TermSpec, extract_occurrences
from gramsieve.plans.sizing import (
    ROW_OVERHEAD_BYTES,
    Pinned,
    fits_broadcast,
    materialize_summary,
)

# Scoring common terms separately scans the documents twice, so it only pays off if they cover most occurrences.
_MIN_COMMON_SHARE = 0.5


@dataclass(frozen=True)
class ClassCounts:
    """Aggregated counts for one model, or for several (e.g. folds) keyed by the ``by`` columns.

    Attributes:
        layout: the counts per class and term.
        classes: one row per class with ``n_entries`` (in the label map), ``n_terms``, ``n_occurrences``
            and ``class_spread``, the sum of ln(class_df) over its occurrences. If documents were
            counted, also ``n_documents`` (entries with a file) and ``doc_spread``.
        totals: one row per model with the sums of those columns, and ``vocabulary``, its distinct term count.
    """

    layout: Layout
    classes: Pinned
    totals: Sequence[Row]

    @property
    def by(self) -> Sequence[str]:
        """The key columns that identify each model; empty for a single model."""
        return self.layout.by

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Add a ``totals`` column, a struct of doubles holding the totals of each row's model."""
        return df.withColumn("totals", self._totals_column)

    def overall(self, field_name: str) -> float:
        """Sum one field of ``totals`` across all models."""
        return sum(row[field_name] for row in self.totals)

    @property
    def cell_bytes(self) -> float:
        """The estimated size in bytes of the table with one row per class and term."""
        return self.overall("key_bytes") + self.overall("n_terms") * ROW_OVERHEAD_BYTES

    def lookup_bytes(self, n_scales: int) -> float:
        """Estimate the size in bytes of the lookup table joined to the documents during scoring."""
        n_cells = self.overall("n_terms")
        mean_key_bytes = self.overall("key_bytes") / max(n_cells, 1)
        return self.layout.lookup_bytes(
            self.overall("vocabulary"), n_cells, mean_key_bytes, n_scales
        )

    def scoring_rows(
        self, corpus: DataFrame, spec: TermSpec, keys: Sequence[str], n_scales: int = 1
    ) -> DataFrame:
        """Convert a corpus to ``<keys>, term, tf`` rows in the form that is cheapest to score.

        If the model or its common terms can be broadcast, occurrences are left unaggregated. Otherwise they
        are pre-aggregated, so that a hot term is shuffled only once per file.
        """
        if self.broadcast_share(n_scales) >= _MIN_COMMON_SHARE:
            return _unit_count_rows(corpus, spec, keys)
        return partial_frequencies(corpus, spec, keys)

    def scoring_layout(self, n_scales: int) -> Layout:
        """Return the layout with ``totals``, setting ``common_band`` if a partial broadcast is worthwhile."""
        layout = replace(self.layout, table=self.with_totals(self.layout.table))
        min_band, coverage = self._common_terms(n_scales)
        return (
            layout
            if min_band is None or coverage < _MIN_COMMON_SHARE
            else replace(layout, common_band=min_band)
        )

    def broadcast_share(self, n_scales: int) -> float:
        """Return the fraction of training occurrences whose terms fit in one broadcast, at one row per term."""
        return self._common_terms(n_scales)[1]

    def each_model(self) -> Iterator[tuple[Column, "ClassCounts"]]:
        """Yield each model's filter predicate on the ``by`` columns, together with its counts."""
        for row in self.totals:
            predicate = self._same_model(row)
            layout = replace(self.layout, table=self.layout.table.filter(predicate))
            yield predicate, ClassCounts(
                layout, self.classes.part(self.classes.frame.filter(predicate)), [row]
            )

    def _common_terms(self, n_scales: int) -> tuple[int | None, float]:
        """Return the lowest broadcastable band (None if all or none fit) and the fraction of occurrences covered."""
        spark = self.layout.table.sparkSession
        if not isinstance(self.layout, WideLayout):
            return None, 0.0
        if fits_broadcast(spark, self.lookup_bytes(n_scales)):
            return None, 1.0
        min_band, coverage, n_bytes = None, 0.0, 0.0
        for band in self._bands if fits_broadcast(spark, ROW_OVERHEAD_BYTES) else []:
            n_bytes += self.layout.lookup_bytes(
                band.n_terms, 0, (band.key_bytes or 0) / band.n_terms, n_scales
            )
            if not fits_broadcast(spark, n_bytes):
                break
            min_band = band.band
            coverage = coverage + band.n_occurrences / self.overall("n_occurrences")
        return min_band, coverage

    def _same_model(self, totals: Row) -> Column:
        return reduce(and_, [F.col(key) == totals[key] for key in self.by], F.lit(True))

    @cached_property
    def _bands(self) -> list[Row]:
        return self.layout.bands()

    @cached_property
    def _totals_column(self) -> Column:
        field_names = [
            name
            for name in self.classes.frame.columns
            if name not in (*self.by, "label")
        ]
        column = F.lit(None).cast(
            f"struct<{', '.join(f'{name}: double' for name in field_names)}>"
        )
        for row in self.totals:
            model_totals = F.expr(
                f"struct({', '.join(f'{float(row[name])}D AS {name}' for name in field_names)})"
            )
            column = F.when(self._same_model(row), model_totals).otherwise(column)
        return column


def aggregate_counts(
    counts_df: DataFrame,
    sizes: DataFrame,
    by: Sequence[str] = (),
    min_docs: int | None = None,
) -> ClassCounts:
    """Aggregate partial counts into per-class counts and totals.

    Args:
        counts_df: ``<by>, label, term, tf[, n_docs]``. Label-term pairs may repeat, and ``tf`` may be
            negative (to subtract a document) or fractional (to split one across classes).
        sizes: ``<by>, label, n_entries[, n_documents]``, also partial. Must cover every label in ``counts_df``.
        by: the key columns that identify each model. Intended for a small number of models.
        min_docs: drop terms whose document frequency is below this threshold.
    """
    summed_sizes = materialize_summary(
        sizes.groupBy(*by, "label")
        .agg(*_build_sum_columns(sizes, by))
        .filter(F.col("n_entries") > 0)
    )
    layout = build_layout(counts_df, summed_sizes, by, min_docs)

    components_df = _project_class_stat_components(layout.cells(), by).unionByName(
        summed_sizes.frame, allowMissingColumns=True
    )
    summary = materialize_summary(
        components_df.groupingSets([[*by, "label"], [*by]], *by, "label").agg(
            *_build_sum_columns(components_df, by)
        )
    )
    is_total = F.col("label").isNull()
    return ClassCounts(
        layout,
        summary.part(summary.frame.filter(~is_total)),
        summary.frame.filter(is_total).collect(),
    )


def build_partial_counts(
    labelled_df: DataFrame,
    labels: DataFrame,
    spec: TermSpec,
    count_documents: bool = False,
    keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Build ``counts_df`` and ``sizes`` for :func:`aggregate_counts` from a labelled corpus and its label map."""
    count_fn = partial_term_and_document_counts if count_documents else _unit_count_rows
    return count_fn(labelled_df, spec, [*keys, "label"]), build_partial_class_sizes(
        labelled_df, labels, count_documents, keys
    )


def build_partial_class_sizes(
    labelled_df: DataFrame,
    labels: DataFrame,
    count_documents: bool,
    keys: Sequence[str],
) -> DataFrame:
    """Build the ``sizes`` output of :func:`build_partial_counts` without reading any text."""
    if not count_documents:
        return count_label_entries(labels, keys)
    doc_counts_df = labelled_df.groupBy(*keys, "label").agg(
        F.count_distinct("doc_id").alias("n_documents")
    )
    return count_label_entries(labels, keys).unionByName(
        doc_counts_df, allowMissingColumns=True
    )


def count_label_entries(labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count label map entries per class, for use as ``sizes`` in :func:`aggregate_counts`."""
    return class_sizes(labels, keys).withColumnRenamed("n_docs", "n_entries")


def _unit_count_rows(
    corpus: DataFrame, spec: TermSpec, keys: Sequence[str]
) -> DataFrame:
    return extract_occurrences(corpus, spec).select(
        *keys, "term", F.lit(1).cast("long").alias("tf")
    )


def _project_class_stat_components(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    component_exprs = [
        "1L AS n_terms",
        "tf AS n_occurrences",
        "if(class_df > 1, tf * ln(class_df), 0D) AS class_spread",
        "1 / class_df AS vocabulary",
        "octet_length(string(term)) + octet_length(string(label)) AS key_bytes",
    ]
    if "doc_df" in cells_df.columns:
        component_exprs.append("if(doc_df > 1, tf * ln(doc_df), 0D) AS doc_spread")
    return cells_df.selectExpr(*by, "label", *component_exprs)


def _build_sum_columns(df: DataFrame, by: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in df.columns
        if name not in (*by, "label")
    ]
