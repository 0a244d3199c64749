"""Apply a stream's micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gramsieve.operators.document_counts import count_terms_per_chunk
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import create_literal_df, materialize_with_stats
from gramsieve.plans.staging import materialize
from gramsieve.sources.store import Transaction, VersionedStore, Table, Version

SEEN_PATHS = Table("seen_paths", "path string", key="path")


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that applies each micro-batch to the store at ``output``.

    A batch's changes to all tables are committed atomically, and ``apply_batch`` skips data that is
    already in the store. Replays are therefore idempotent, whether Spark retries one batch after a
    restart or reprocesses the whole stream after its checkpoint is lost.

    Attributes:
        compacted: tables to compact to at most ``max_folders`` folders each.
        settings: the configuration that the stored results depend on. A job with different settings is rejected.
    """

    stream: DataFrame
    output: str
    apply_batch: Callable[[Transaction, DataFrame], object]
    compacted: Sequence[Table] = ()
    settings: str | None = None
    max_folders: int = 32

    def run_available(self) -> Version:
        """Process all available data, then stop and return the store's latest version."""
        self.start().awaitTermination()
        return VersionedStore(self.stream.sparkSession, self.output).current()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. With a trigger ``interval`` such as ``"1 minute"``, it keeps polling for new data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(lambda batch, _: self.publish(batch))
            .option("checkpointLocation", f"{self.output}/_stream")
            .trigger(**trigger)
            .start()
        )

    def publish(self, batch: DataFrame) -> None:
        """Commit one batch, from the stream or a backfill, as a new version of the store."""
        spark = self.stream.sparkSession
        # The union rebinds the batch to the caller's session, where adaptive query execution handles skewed joins.
        batch_df = create_literal_df(spark, [], batch.schema.toDDL()).union(batch)
        with VersionedStore(spark, self.output).commit() as txn:
            if (
                self.settings
                and txn.properties.setdefault("settings", self.settings)
                != self.settings
            ):
                raise ValueError(
                    f"{self.output} was built with {txn.properties['settings']}, not {self.settings}"
                )
            self.apply_batch(txn, batch_df)
            for table in self.compacted:
                txn.compact(table, self.max_folders)


def count_new_files(
    txn: Transaction, corpus: DataFrame, spec: TermSpec, keys: Sequence[str]
) -> DataFrame:
    """Return partial term counts ``path, <keys>, term, tf`` for the files not seen in an earlier batch."""
    return count_new_file_chunks(txn, corpus, spec, keys).select(
        "path", *keys, F.inline("counts")
    )


def count_new_file_chunks(
    txn: Transaction, corpus: DataFrame, spec: TermSpec, keys: Sequence[str]
) -> DataFrame:
    """Return the counts of :func:`count_new_files` as ``path, <keys>, counts``, with one array per file chunk.

    Only the counts are materialized for downstream steps, not the text. New paths are added to ``SEEN_PATHS``.
    This avoids a stateful ``dropDuplicates``, which would shuffle all copies of a file to one task and keep
    an unbounded set of paths in executor state.
    """
    chunks = materialize(count_terms_per_chunk(corpus, spec, ["path", *keys]))
    if txn.folders(SEEN_PATHS.name):
        seen_paths = materialize_with_stats(
            txn.look_up(SEEN_PATHS, materialize_with_stats(chunks.select("path")))
        )
        chunks = chunks.join(seen_paths.side(), "path", "left_anti")
    txn.append(SEEN_PATHS, chunks.filter("stretch_no = 0").select("path"))
    return chunks.filter(F.size("counts") > 0).drop("stretch_no")
