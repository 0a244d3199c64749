"""Mix sources to target weights by balanced sampling.

A source's *sampling rate* is its target divided by its size. The integer part of the rate is the guaranteed number
of copies of each document, and the fractional part is the probability of one extra copy. The cube method samples
the extra copies so that both their word count and their document count match the expected values, which
independent sampling would not. The expected copies of duplicate rows are summed first, so at most one copy per
group of duplicates is random.

To scale to any size, each source is hash-partitioned into blocks. The flight phase decides all but a few documents
per block, the undecided documents of many blocks are merged into a block at the next level, and the landing phase
runs on the source's final block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.assembly import cube
from gramsieve.llm.common.rows import join_decisions, row_hash
from gramsieve.llm.common.tasks import apply_text_udf, ship_package
from gramsieve.llm.common.words import split_words
from gramsieve.plans.numbering import add_row_numbers
from gramsieve.plans.sizing import (
    create_literal_df,
    materialize_with_stats,
    materialize_summary,
)
from gramsieve.plans.staging import stage_table

BLOCK_UNITS = 4096
_CARRIED_UNITS = 64

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The number of copies of each document in a mix.

    Duplicate rows (same ``doc_id``, ``source`` and ``text``) all count towards their source's size. They share one
    decision, whose ``copies`` are distributed as evenly as possible across its ``n_rows`` rows.
    """

    measured: DataFrame
    decisions: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` for every row; sizes are in words."""
        return _distribute_copies(
            self.measured, F.col("row_hash"), self.decisions
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row that the mix was planned for by its number of copies, preserving the input schema."""
        selected_df = self.decisions.filter(F.col("copies") > 0).select(
            "doc_id", "row_hash", "n_rows", "copies"
        )
        copies_df = _distribute_copies(docs, _content_hash(), selected_df)
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> MixPlan:
    """Allocate ``share`` of the total word count across ``source`` values by weight, and sample documents to match.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a list that is cycled
    over the sources in code-point order. Null is a valid source and sorts last. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources by weight. Null
    text has no words, and nothing is sampled from a source without words. A source deviates from its target by at
    most half a document, usually a short one. The result is deterministic for the same rows and ``seed``,
    regardless of partitioning.
    """
    if share < 0 or max_repeats < 1 or block_units < 2 * _CARRIED_UNITS:
        raise ValueError(
            f"Need share >= 0, max_repeats >= 1 and block_units >= {2 * _CARRIED_UNITS}"
        )
    word_count = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(np.diff(split_words(texts)[1])),
        "bigint",
    )
    sizes_df = docs.select(
        "doc_id",
        _content_hash(),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    sizes_df = stage_table(sizes_df, "sizes")
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_stats = materialize_summary(
        _with_weights(materialize_summary(totals_df).frame, weights)
    )

    target = _target_word_count(source_stats.frame, share, max_repeats)
    # Round off floating-point error so that an integer rate leaves no fractional part to sample.
    sampling_rate = F.zeroifnull(
        F.rint(F.try_divide("target", "source_size") * 2**30) / 2**30
    )
    expected_copies = sampling_rate * F.col("n_rows")
    units_df = (
        sizes_df.groupBy(*sizes_df.columns)
        .agg(F.count("*").alias("n_rows"))
        .join(
            source_stats.side().withColumnRenamed("source", "named"),
            F.col("source").eqNullSafe(F.col("named")),
        )
        .withColumns(
            {"target": target, "n_blocks": F.ceil(F.col("n_docs") / block_units)}
        )
        .withColumns(
            {
                "sure": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
            }
        )
        .drop("named", "n_docs", "weight")
    )
    max_source_docs = source_stats.frame.agg(F.max("n_docs")).first()[0] or 0
    sampled_df = _draw_balanced_sample(
        units_df,
        -(-max_source_docs // block_units),
        block_units // _CARRIED_UNITS,
        seed,
    )
    copies = F.col("sure") + F.col("chance").cast("bigint")
    return MixPlan(
        sizes_df,
        sampled_df.withColumn("copies", copies).drop("sure", "chance", "n_blocks"),
    )


def _content_hash() -> Column:
    return row_hash("doc_id", "source", "text")


def _distribute_copies(
    df: DataFrame, content_hash: Column, decisions: DataFrame
) -> DataFrame:
    """Apply :func:`join_decisions` with per-row ``copies``. Row numbers are only computed for uneven splits."""
    base_copies = F.expr("int(copies DIV n_rows)")
    remainder = F.col("copies") % F.col("n_rows")
    even_df = join_decisions(
        df, content_hash, decisions.filter(remainder == 0)
    ).withColumn("copies", base_copies)
    uneven_decisions_df = decisions.filter(remainder > 0)
    if uneven_decisions_df.isEmpty():
        return even_df
    # Break ties by partition id so that many duplicate rows do not skew a single range partition.
    sort_key = F.struct(
        F.xxhash64(F.col("row").cast("string")).alias("whole"),
        F.spark_partition_id().alias("origin"),
    )
    duplicates_df = join_decisions(
        df, content_hash, materialize_with_stats(uneven_decisions_df).side()
    )
    keyed_df = duplicates_df.withColumns(
        {"unit": F.struct("doc_id", "row_hash"), "order": sort_key}
    )
    uneven_df = add_row_numbers(keyed_df, ["unit"], "order").withColumn(
        "copies", base_copies + (F.col("position") <= remainder).cast("int")
    )
    return even_df.unionByName(uneven_df.select(even_df.columns))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < np.inf for weight in values):
        raise ValueError("Need at least one weight, and all finite and not negative")
    if isinstance(weights, Mapping):
        rows = [
            {"named": source, "weight": weight}
            for source, weight in zip(weights, values)
        ]
        weights_df = F.broadcast(
            create_literal_df(sources.sparkSession, rows, "named string, weight double")
        )
        joined_df = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
        return joined_df.drop("named").fillna({"weight": 0.0})
    numbered_df = add_row_numbers(
        sources.withColumn("order", F.struct(F.col("source").isNull(), "source")),
        [],
        "order",
    )
    weight_idx = ((F.col("position") - 1) % len(values)).cast("int")
    return numbered_df.select(
        *sources.columns, F.get(F.lit(values), weight_idx).alias("weight")
    )


def _target_word_count(sources: DataFrame, share: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until no further source is capped."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_words = F.sum(
            F.col("source_size") * share - F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(cap, weight * level)
        level = next_level


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the units with every inclusion probability (``chance``) resolved to 0 or 1."""
    ship_package(units.sparkSession)
    is_decided = F.col("chance").isin(0, 1)
    decided_dfs = []
    while True:
        blocks = units.groupBy("source", F.pmod("row_hash", "n_blocks").alias("block"))
        units = blocks.applyInArrow(
            _make_block_flight_fn(seed, len(decided_dfs)), units.schema
        )
        if max_blocks <= 1:
            return stage_table(reduce(DataFrame.unionByName, decided_dfs, units), "mix")
        units = stage_table(units, "flight")
        decided_dfs.append(units.filter(is_decided))
        units = units.filter(~is_decided).withColumn(
            "n_blocks", F.ceil(F.col("n_blocks") / fan_in)
        )
        max_blocks = -(-max_blocks // fan_in)


def _make_block_flight_fn(seed: int, level: int):
    def sample_block(block: pa.Table) -> pa.Table:
        word_counts = block["size"].to_numpy()
        hashes = block["row_hash"].to_numpy()
        order = np.lexsort((hashes, -word_counts))
        balancing_vars = np.column_stack([word_counts[order], np.ones(len(order))])
        probs = block["chance"].to_numpy()[order]
        rng = np.random.default_rng([seed, level, int(hashes.view(np.uint64).min())])
        cube.run_flight_phase(probs, balancing_vars, _CARRIED_UNITS, rng)
        if block["n_blocks"][0].as_py() == 1:
            cube.run_landing_phase(probs, balancing_vars, rng)
        return block.take(order).set_column(
            block.schema.get_field_index("chance"), "chance", [probs]
        )

    return sample_block
