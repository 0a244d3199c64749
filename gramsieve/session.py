"""SparkSession builder with the recommended configuration for gramsieve jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Processing 1 MB of text takes about a second, so avoid coalescing small scans and shuffles into one task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative jobs and micro-batches reuse more generated code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings; later calls to ``config`` override them."""
    return SparkSession.builder.appName("gramsieve").config(map=RECOMMENDED_SETTINGS)
