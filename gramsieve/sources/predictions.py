"""Read and write predictions as JSON at a fixed output path. Each export replaces the previous one."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.sources.hadoop import escape_glob
from gramsieve.sources.published import publish_files, get_published_files


def write_predictions(predictions: DataFrame, output: str) -> None:
    """Write the predictions as JSON Lines part files in the ``output`` directory."""
    publish_files(
        predictions.sparkSession,
        output,
        predictions.write.json,
        schema=predictions.schema.toDDL(),
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest :func:`write_predictions` output with its original schema; valid until the next write."""
    paths, properties = get_published_files(spark, output)
    return spark.read.json(
        [escape_glob(path) for path in paths], properties["schema"], mode="FAILFAST"
    )


def write_prediction_object(
    predictions: DataFrame, output: str, n_parts: int = 1
) -> None:
    """Write part files to ``output``, each a complete JSON object mapping ``doc_id`` to ``prediction``.

    The layout is set by the caller and does not depend on data size: a single object, or up to ``n_parts`` objects
    with the documents split across them. Each part is streamed by one task, so raise ``n_parts`` if one is too slow.
    """

    def wrap_in_json_object(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": ["{"]})
        separator = " "
        for batch in batches:
            separators = pa.array([separator] + [","] * (len(batch) - 1))
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(separators, batch["member"], "")}
            )
            separator = ","
        yield pa.record_batch({"line": ["}"]})

    spark = predictions.sparkSession
    doc_id = F.col("doc_id").cast("string")
    entry_json = F.to_json(F.create_map(doc_id, "prediction"))
    members = predictions.select(
        F.substring(entry_json, 2, F.length(entry_json) - 2).alias("member")
    )
    # Empty partitions are skipped, so add a null row to get an object even with no predictions. It sorts last.
    placeholder = spark.range(1).select(F.lit(None).cast("string"))
    partitioned = (
        members.union(placeholder)
        .repartition(n_parts, "member")
        .sortWithinPartitions(F.asc_nulls_last("member"))
    )
    lines = partitioned.mapInArrow(wrap_in_json_object, "line string").dropna()
    publish_files(spark, output, lambda folder: lines.write.text(folder, lineSep="\n"))


def read_prediction_object(spark: SparkSession, output: str) -> DataFrame:
    """Read ``doc_id, prediction`` from the latest :func:`write_prediction_object` output (one member per line)."""
    paths, _ = get_published_files(spark, output)
    members = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).filter(~F.col("value").isin("{", "}"))
    entry_json = F.concat(
        F.lit("{"), F.substring("value", 2, F.length("value")), F.lit("}")
    )
    entry_map = F.from_json(entry_json, "map<string, string>", {"mode": "FAILFAST"})
    return members.select(F.explode(entry_map).alias("doc_id", "prediction"))
