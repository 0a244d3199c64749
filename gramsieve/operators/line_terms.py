"""Term frequencies for files that are ingested line by line and may be far too large for one task.

Lines are grouped into blocks of adjacent line numbers, and each block emits the terms contained in
it. A term that crosses a block boundary can only use the block's first or last ``n - 1`` tokens, so
the block is trimmed to those, with a null separator between them. The trimmed blocks are then merged
into parent blocks, which emit exactly the terms that cross the boundaries. Four levels cover every
64-bit line number, and group sizes are bounded regardless of file size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.terms import TermSpec, explode_terms
from gramsieve.plans.staging import materialize

_LINE_BITS = 10
_BLOCK_BITS = 18


def line_term_frequencies(
    lines: DataFrame, spec: TermSpec, key: str = "file_name"
) -> DataFrame:
    """Compute ``tf`` per key and term, treating each key's ``line`` values as one text in ``line_no`` order.

    Rows with the same key and ``line_no`` are duplicates and count once. A null line is treated as empty.
    """
    block_text = F.array_join(
        F.sort_array(F.collect_set(F.struct("line_no", "line")))["line"], "\n"
    )
    blocks = spec.token_filter.tokenize(
        lines.groupBy(key, F.shiftright("line_no", _LINE_BITS).alias("block")).agg(
            block_text.alias("text")
        )
    )
    levels = [blocks]
    if spec.n > 1:
        trimmed_blocks = materialize(_trim_to_boundary_tokens(blocks, spec.n))
        shifted_block_id = F.shiftright("block", _BLOCK_BITS)
        for parent_id in (shifted_block_id, shifted_block_id, F.lit(0).cast("long")):
            levels.append(_merge_blocks(trimmed_blocks, key, parent_id))
            trimmed_blocks = _trim_to_boundary_tokens(levels[-1], spec.n)
    terms = explode_terms(reduce(DataFrame.unionByName, levels), spec)
    return terms.groupBy(key, "term").agg(F.count("*").alias("tf"))


def _trim_to_boundary_tokens(blocks: DataFrame, n: int) -> DataFrame:
    tokens = F.col("tokens")
    separator = F.array(F.lit(None).cast("string"))
    boundary_tokens = F.concat(
        F.slice(tokens, 1, n - 1), separator, F.slice(tokens, -(n - 1), n - 1)
    )
    return blocks.withColumn(
        "tokens", F.when(F.size(tokens) >= n, boundary_tokens).otherwise(tokens)
    )


def _merge_blocks(blocks: DataFrame, key: str, parent_id: Column) -> DataFrame:
    ordered_tokens = F.flatten(
        F.sort_array(F.collect_list(F.struct("block", "tokens")))["tokens"]
    )
    merged = blocks.groupBy(key, parent_id.alias("parent")).agg(
        ordered_tokens.alias("tokens")
    )
    return merged.withColumnRenamed("parent", "block")
