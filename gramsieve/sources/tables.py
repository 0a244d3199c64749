"""Read the Parquet tables in a data folder, each named ``<table>.parquet`` (a single file or a directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_FILES_SCHEMA = "file_name string, folder string, modified_at timestamp, text string"
_LIST_LINES_SCHEMA = "list_name string, line_no bigint, line string"
_LABELS_SCHEMA = "doc_id string, label string"

SCHEMAS = {
    "byte_files": _FILES_SCHEMA,
    "asm_files": _FILES_SCHEMA,
    "dump_lines": "file_name string, line_no bigint, line string",
    "bucket_objects": "object_key string, modified_at timestamp, content binary",
    "manifest_lines": _LIST_LINES_SCHEMA,
    "label_lines": _LIST_LINES_SCHEMA,
    "label_csv_lines": "line_no bigint, line string",
    "train_labels": _LABELS_SCHEMA,
    "expected_labels": _LABELS_SCHEMA,
    "term_weights": "term string, weight double",
    "opcodes": "token string",
    "documents": "doc_id bigint, text string, lang string",
}

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


@dataclass(frozen=True)
class TableReader:
    """Reads the tables under ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. By default, the micro-batch size scales with the cluster's cores."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is None:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory, so use a glob, which can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
