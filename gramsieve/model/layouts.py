"""Wide and long table layouts for per-class term counts. Both produce the same results.

The wide layout suits few classes and has one row per term with a column per class: training takes one
shuffle, and scoring takes one lookup per occurrence. With many classes, most of those columns would be
zero, so the long layout stores one row per term and class that contains it.

Both layouts include ``class_df``, the number of classes containing the term. If the input counts have
``n_docs``, they also include ``doc_df``, the term's document frequency.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.sizing import (
    FIELD_BYTES,
    MAX_LOCAL_ROWS,
    ROW_OVERHEAD_BYTES,
    Pinned,
    fits_broadcast,
    with_join_hint,
    materialize_with_stats,
)
from gramsieve.plans.staging import materialize

CLASS_COLUMNS_SETTING = "spark.gramsieve.maxClassColumns"
DEFAULT_CLASS_COLUMNS = 40

_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Layout(ABC):
    """Term counts for one model, or for several keyed by the ``by`` columns."""

    table: DataFrame
    by: Sequence[str]

    @abstractmethod
    def cells(self) -> DataFrame:
        """Return one row per class and term with a positive count."""

    @abstractmethod
    def vocabulary(self) -> DataFrame:
        """Return one row per term."""

    @abstractmethod
    def with_each_label(self, df: DataFrame) -> DataFrame:
        """Repeat every row once per ``label``."""

    @abstractmethod
    def lookup_bytes(
        self, n_terms: float, n_cells: float, term_bytes: float, n_scales: int
    ) -> float:
        """Estimate the size in bytes of the lookup table that :meth:`gains` joins to the documents."""

    @abstractmethod
    def gains(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scales: Sequence[str],
        n_bytes: float,
        known_only: bool,
    ) -> DataFrame:
        """Aggregate ``<keys>, term, tf`` rows to one row per key and label.

        ``length`` is the number of occurrences for the key. ``gain_<i>`` sums ln(1 + count * scales[i]) over
        those occurrences, where count is the term's count in the class, so unseen terms contribute zero.
        With ``known_only``, out-of-vocabulary terms are also excluded from ``length``.
        """

    def _term_columns(self) -> list[str]:
        return [
            name
            for name in (*self.by, "term", "class_df", "doc_df")
            if name in self.table.columns
        ]


def build_layout(
    counts_df: DataFrame, sizes: Pinned, by: Sequence[str], min_docs: int | None
) -> Layout:
    """Aggregate ``<by>, label, term, tf[, n_docs]`` rows into the layout suited to the class count in ``sizes``."""
    measures = [name for name in ("tf", "n_docs") if name in counts_df.columns]
    frequency_filter = (
        F.col("doc_df") >= min_docs if min_docs else F.col("class_df") > 0
    )
    labels = _collect_pivot_labels(sizes)
    if not labels:
        return LongLayout(
            materialize(
                _aggregate_long(counts_df, by, measures).filter(frequency_filter)
            ),
            by,
            sizes.frame,
        )
    label_array = _label_array(labels, sizes.frame)
    indexed_df = counts_df.withColumn(
        "slot", F.array_position(label_array, F.col("label")) - 1
    )
    table = materialize(
        _aggregate_wide(indexed_df, by, measures, len(labels)).filter(frequency_filter)
    )
    return WideLayout(table, by, label_array, len(labels))


def restore_layout(table: DataFrame, classes: DataFrame) -> Layout:
    """Restore a single model's layout from its saved ``table``, inferring wide or long from the schema."""
    if "label" in table.columns:
        return LongLayout(table, (), classes)
    labels = sorted(row.label for row in classes.select("label").collect())
    return WideLayout(table, (), _label_array(labels, classes), len(labels))


@dataclass(frozen=True)
class WideLayout(Layout):
    """One row per term, where ``tf_<slot>`` is the term's count in class ``labels[slot]``.

    If ``common_band`` is set, terms in that frequency band or higher (see :meth:`bands`) are broadcast for
    scoring, and only the rarer terms go through a shuffle join with the documents.
    """

    labels: Column
    width: int
    common_band: int | None = None

    def bands(self) -> list[Row]:
        """Return ``band, n_terms, key_bytes, n_occurrences`` for each term frequency band, most frequent first."""
        band_stats_df = self.table.groupBy(self._band().alias("band")).agg(
            F.count("*").alias("n_terms"),
            F.sum(F.octet_length(F.col("term").cast("string"))).alias("key_bytes"),
            F.sum(self._occurrences()).alias("n_occurrences"),
        )
        # Safe to collect: the bands are logarithmic, so there are a few hundred at most.
        return sorted(band_stats_df.collect(), reverse=True)

    def cells(self) -> DataFrame:
        columns = [
            *self.by,
            self.labels[F.col("slot")].alias("label"),
            "term",
            "tf",
            "class_df",
        ]
        if "doc_df" in self.table.columns:
            columns += [self._array("n_docs")[F.col("slot")].alias("n_docs"), "doc_df"]
        exploded_df = self.table.select(
            "*", F.posexplode(self._array("tf")).alias("slot", "tf")
        )
        return exploded_df.filter(F.col("tf") > 0).select(*columns)

    def vocabulary(self) -> DataFrame:
        return self.table.select(*self._term_columns())

    def with_each_label(self, df: DataFrame) -> DataFrame:
        return df.withColumn("label", F.explode(self.labels))

    def lookup_bytes(
        self, n_terms: float, n_cells: float, term_bytes: float, n_scales: int
    ) -> float:
        return n_terms * (
            ROW_OVERHEAD_BYTES + term_bytes + FIELD_BYTES * self.width * n_scales
        )

    def gains(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scales: Sequence[str],
        n_bytes: float,
        known_only: bool,
    ) -> DataFrame:
        summed_gains = _array_of(
            f"sum(tf * get(gains, {index}))"
            for index in range(self.width * len(scales))
        )
        class_gain_exprs = [
            f"coalesce(gains[{i * self.width} + slot], 0D) AS gain_{i}"
            for i in range(len(scales))
        ]
        return (
            self._look_up(df, keys, scales, n_bytes, known_only)
            .groupBy(*keys)
            .agg(F.sum("length").alias("length"), summed_gains.alias("gains"))
            .select("*", F.posexplode(self.labels).alias("slot", "label"))
            .select(*keys, "label", "length", *map(F.expr, class_gain_exprs))
        )

    def _look_up(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scales: Sequence[str],
        n_bytes: float,
        known_only: bool,
    ) -> DataFrame:
        """Return ``<keys>, tf, length, gains`` rows, counting each occurrence once in ``gains`` and ``length``."""
        join_keys = [*self.by, "term"]
        join_type = "inner" if known_only else "left"
        tf_columns = [f"tf_{slot}" for slot in range(self.width)]
        scaled_df = self.table.selectExpr(
            *join_keys,
            *tf_columns,
            *[f"{scale} AS scale_{i}" for i, scale in enumerate(scales)],
        )
        gains = _array_of(
            f"if({tf} > 0, log1p({tf} * scale_{i}), 0D)"
            for i in range(len(scales))
            for tf in tf_columns
        )

        def broadcast_join(terms_df: DataFrame) -> DataFrame:
            lookup_df = F.broadcast(terms_df.select(*join_keys, gains.alias("gains")))
            return df.join(lookup_df, join_keys, join_type).select(
                *keys, "tf", F.col("tf").alias("length"), "gains"
            )

        def shuffle_join(
            doc_terms_df: DataFrame, terms_df: DataFrame, join_type: str
        ) -> DataFrame:
            joined_df = doc_terms_df.join(terms_df.hint("merge"), join_keys, join_type)
            if len(scales) > 1:
                # Repartition by document first, to shuffle the compact counts rather than a gain per scale.
                joined_df = joined_df.hint("rebalance", *keys)
            return joined_df.select(
                *keys, "tf", F.col("tf").alias("length"), gains.alias("gains")
            )

        if fits_broadcast(df.sparkSession, n_bytes):
            return broadcast_join(scaled_df)
        if self.common_band is None:
            return shuffle_join(df, scaled_df, join_type)
        is_common = self._band() >= self.common_band
        common_terms_df = scaled_df.filter(is_common)
        rare_gains_df = shuffle_join(
            df.join(F.broadcast(common_terms_df), join_keys, "left_anti"),
            scaled_df.filter(~is_common),
            "inner",
        )
        return broadcast_join(common_terms_df).union(
            rare_gains_df
            if known_only
            else rare_gains_df.withColumn("length", F.lit(0))
        )

    def _occurrences(self) -> Column:
        return F.expr(
            " + ".join(f"greatest(tf_{slot}, 0)" for slot in range(self.width))
        )

    def _band(self) -> Column:
        return F.floor(F.log2(self._occurrences()) * _BANDS_PER_DOUBLING)

    def _array(self, prefix: str) -> Column:
        return _array_of(f"{prefix}_{slot}" for slot in range(self.width))


@dataclass(frozen=True)
class LongLayout(Layout):
    """One row per term and class that contains it. Makes no assumption about the number of classes."""

    classes: DataFrame

    def cells(self) -> DataFrame:
        return self.table

    def vocabulary(self) -> DataFrame:
        return self.table.select(*self._term_columns()).distinct()

    def with_each_label(self, df: DataFrame) -> DataFrame:
        labels_df = (
            self.classes.select("label").distinct().withColumn("list", F.lit("labels"))
        )
        numbered_labels = materialize_with_stats(
            add_row_numbers(labels_df, ["list"], "label").select(
                "label", F.col("position").alias("class_no")
            )
        )
        class_numbers = F.explode(
            F.sequence(F.lit(1), F.lit(numbered_labels.n_rows).cast("long"))
        )
        return (
            df.withColumn("class_no", class_numbers)
            .join(numbered_labels.side(), "class_no")
            .drop("class_no")
        )

    def lookup_bytes(
        self, n_terms: float, n_cells: float, term_bytes: float, n_scales: int
    ) -> float:
        return n_cells * (ROW_OVERHEAD_BYTES + term_bytes + FIELD_BYTES * n_scales)

    def gains(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scales: Sequence[str],
        n_bytes: float,
        known_only: bool,
    ) -> DataFrame:
        if known_only:
            df = df.join(
                materialize_with_stats(self.vocabulary()).side(),
                [*self.by, "term"],
                "left_semi",
            )
        df = materialize(df)
        gain_columns = {
            f"gain_{i}": F.expr(f"log1p(tf * ({scale}))")
            for i, scale in enumerate(scales)
        }
        lookup_df = self.table.withColumns(gain_columns).select(
            *self.by, "term", "label", *gain_columns
        )
        gain_sums_df = (
            df.join(with_join_hint(lookup_df, n_bytes), [*self.by, "term"])
            .groupBy(*keys, "label")
            .agg(
                *[F.sum(F.col("tf") * F.col(name)).alias(name) for name in gain_columns]
            )
        )
        lengths_df = df.groupBy(*keys).agg(F.sum("tf").alias("length"))
        return (
            self.with_each_label(lengths_df)
            .join(gain_sums_df.hint("merge"), [*keys, "label"], "left")
            .fillna(0.0, list(gain_columns))
        )


def _array_of(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _label_array(labels: list, classes: DataFrame) -> Column:
    return F.lit(labels).cast(ArrayType(classes.schema["label"].dataType))


def _collect_pivot_labels(sizes: Pinned) -> list:
    """Return the sorted labels, or an empty list if there are too many to pivot into columns."""
    if sizes.n_rows > MAX_LOCAL_ROWS:
        return []
    labels = sorted({row.label for row in sizes.frame.select("label").collect()})
    max_columns = int(
        sizes.frame.sparkSession.conf.get(
            CLASS_COLUMNS_SETTING, str(DEFAULT_CLASS_COLUMNS)
        )
    )
    return labels if len(labels) <= max_columns else []


def _aggregate_wide(
    counts_df: DataFrame, by: Sequence[str], measures: Sequence[str], width: int
) -> DataFrame:
    slots = range(width)
    sum_columns = [
        F.expr(f"sum(if(slot = {slot}, {name}, 0)) AS {name}_{slot}")
        for name in measures
        for slot in slots
    ]
    frequency_exprs = [
        " + ".join(f"bigint(tf_{slot} > 0)" for slot in slots) + " AS class_df"
    ]
    if "n_docs" in measures:
        frequency_exprs.append(
            " + ".join(f"n_docs_{slot}" for slot in slots) + " AS doc_df"
        )
    return (
        counts_df.groupBy(*by, "term")
        .agg(*sum_columns)
        .selectExpr("*", *frequency_exprs)
    )


def _aggregate_long(
    counts_df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    term_window = Window.partitionBy(*by, "term")
    frequency_columns = {"class_df": F.count("*").over(term_window)}
    if "n_docs" in measures:
        frequency_columns["doc_df"] = F.sum("n_docs").over(term_window)
    cells_df = counts_df.groupBy(*by, "label", "term").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return cells_df.filter(F.col("tf") > 0).withColumns(frequency_columns)
