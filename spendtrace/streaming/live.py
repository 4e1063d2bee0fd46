"""Base classes for all streaming jobs.

Job state is held by Spark's stateful operators in RocksDB, so a micro-batch only accesses its own keys regardless of
history size. There is no watermark, because rows can arrive weeks late and must not be dropped. Each batch's changed
rows are committed to a versioned table under its batch id, which makes replays after a failure idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.streaming import StreamingQuery

from spendtrace.session import clone_session
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources, read_table
from spendtrace.sources.files import SharedPath
from spendtrace.sources.reader import stream_parquet
from spendtrace.sources.scratch import new_scratch_path
from spendtrace.sources.tables import VersionedTable

BATCH_BYTES = 64 * 2**30
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_NOT_RETRACTED_FILTER = "retracted IS NOT TRUE"


class LiveTable(ABC):
    """A result table with the given `schema`, and the streaming query that upserts into it by `key`.

    Every micro-batch appends a layer to the table. The stream compacts the table once it exceeds `max_layers`, so
    that read and commit times do not grow with the number of batches.

    Args:
        spark: The Spark session.
        data_dir: The directory of raw tables. New files in the `inputs` tables are ingested as they appear.
        settings: The agency's configuration.
        folder: The directory for the table and the stream checkpoint. Pass the same directory to resume.
    """

    inputs: tuple[str, ...]
    key: tuple[str, ...]
    schema: str
    mode = "update"
    max_layers = 128

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        folder: str | None = None,
    ):
        self.spark = clone_session(spark, STATE_STORE_CONF)
        self.data_dir = data_dir
        self.settings = settings
        self.folder = folder or new_scratch_path(spark, type(self).__name__)
        self.table = VersionedTable(
            spark,
            f"{self.folder}/result",
            f"{self.schema}, batch_id bigint, retracted boolean",
        )
        self.queries: list[StreamingQuery] = []

    @abstractmethod
    def changes(self, sources: Sources) -> DataFrame:
        """Build the stateful stream over `inputs`, with output mode `mode`. All other sources are static."""

    def rows_of(self, changes: DataFrame) -> DataFrame:
        """Convert one micro-batch's output to result rows. A `retracted` row is a tombstone that deletes its key."""
        return changes

    def current(self, rows: DataFrame) -> DataFrame:
        """Return each key's stored rows from the latest batch that changed it."""
        batch_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("batch_id"))
        )
        return rows.withColumn("age", batch_rank).filter("age = 1").drop("age")

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        stored_df = self.table.read()
        latest_df = (
            self.current(stored_df)
            if len(self.table.version().layers) > 1
            else stored_df
        )
        return latest_df.filter(_NOT_RETRACTED_FILTER).drop("batch_id", "retracted")

    def compact(self) -> None:
        """Rewrite the table without superseded rows to speed up reads. Only call this while the stream is stopped."""
        self.table.replace(
            self.current(self.table.read()).filter(_NOT_RETRACTED_FILTER)
        )

    def start(
        self, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `"5 minutes"`, or with `availableNow` if none is given."""
        return self._run(
            self.changes(self._sources(batch_bytes)),
            self.mode,
            self._commit,
            "state",
            every,
        )

    def stop(self) -> None:
        """Stop all of this job's queries."""
        for query in self.queries:
            query.stop()

    def catch_up(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Process all available input and return the result."""
        self.start(batch_bytes=batch_bytes).awaitTermination()
        return self.read()

    def _sources(self, batch_bytes: int) -> Sources:
        def load_table(table_name: str) -> DataFrame:
            if table_name in self.inputs:
                return stream_parquet(
                    self.spark, self.data_dir, table_name, batch_bytes
                )
            return read_table(self.spark, self.data_dir, table_name)

        return Sources(load_table)

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        sink: Callable[[DataFrame, int], None],
        checkpoint_name: str,
        every: str | None,
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .trigger(**trigger)
        )
        self.queries.append(
            writer.option(
                "checkpointLocation", f"{self.folder}/{checkpoint_name}"
            ).start()
        )
        return self.queries[-1]

    def _commit(self, changes: DataFrame, batch_id: int) -> None:
        self.table.append(
            self.rows_of(changes).withColumn("batch_id", lit(batch_id)), batch_id
        )
        # Compacting between batches is safe because the stream is the table's only writer.
        if len(self.table.version().layers) > self.max_layers:
            self.compact()


class TwoStageLiveTable(LiveTable):
    """A job with a second stateful stage, which Spark does not allow after an aggregation without a watermark.

    The first query appends its `changes` to a staging directory that the second reads as a stream. Delivery is
    at-least-once, so the second stage must tolerate duplicate changes after a failure.
    """

    second_mode: str

    @abstractmethod
    def second_step(self, changes: DataFrame, sources: Sources) -> DataFrame:
        """Build the second-stage stream, which is written to the result table with output mode `second_mode`."""

    def start(
        self, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start both queries and return the second. Use `stop` to stop both."""
        changes = self.changes(self._sources(batch_bytes))
        staging_dir = f"{self.folder}/relay"
        SharedPath(self.spark, staging_dir).make_folder()
        first_query = self._run(
            changes,
            "update",
            lambda batch_df, _: batch_df.write.parquet(staging_dir, "append"),
            "first-state",
            every,
        )
        if not every:
            first_query.awaitTermination()
        staged_df = self.spark.readStream.schema(changes.schema).parquet(staging_dir)
        output_df = self.second_step(staged_df, self._sources(batch_bytes))
        return self._run(
            output_df, self.second_mode, self._commit, "second-state", every
        )
