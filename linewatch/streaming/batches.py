"""Run streaming queries that commit each micro-batch to a database exactly once."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from linewatch.operators.keyed import union_all
from linewatch.sources.database import Change, Database
from linewatch.sources.telemetry import Telemetry


class CheckpointMismatchError(RuntimeError):
    """The target's checkpoint doesn't match its tables, so new batches would be mistaken for retries."""


@dataclass(frozen=True)
class BatchStream:
    """A stream that passes each micro-batch to `apply` and commits its writes atomically with the batch ID.

    Spark may replay the last batch after a restart; it is skipped if already committed. If `rows` is an
    aggregation, each batch contains the updated groups, and `apply` must consume all of them for the state to be saved.
    """

    rows: DataFrame
    database: Database
    apply: Callable[[DataFrame, Change], None]
    is_aggregated: bool = False

    @contextmanager
    def running(self, every: str | None) -> Iterator[StreamingQuery]:
        """Start the query and stop it when the block exits. Exceptions from `apply` are re-raised unwrapped."""
        database, errors = self.database, []
        if database.stream_id not in (None, self._checkpoint_id()):
            raise CheckpointMismatchError(
                f"{self._checkpoint} is missing or belongs to another stream."
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if batch_id < database.last_batch:
                    raise CheckpointMismatchError(
                        f"{self._checkpoint} is older than its tables."
                    )
                if batch_id > database.last_batch:
                    with database.change(batch_id, self._checkpoint_id()) as change:
                        self.apply(batch_df, change)
                elif self.is_aggregated:
                    batch_df.write.format("noop").mode("append").save()
            except Exception as error:
                errors.append(error)
                raise

        writer = self.rows.writeStream.outputMode(
            "update" if self.is_aggregated else "append"
        ).foreachBatch(commit_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", self._checkpoint).start()
        try:
            yield query
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()

    @property
    def _checkpoint(self) -> str:
        return f"{self.database.location}/_checkpoint"

    def _checkpoint_id(self) -> str | None:
        fs = self.database.files
        path = f"{self._checkpoint}/metadata"
        return json.loads(fs.read_text(path))["id"] if fs.exists(path) else None


def run_streams(*streams: BatchStream, every: str | None = None) -> None:
    """Run the streams to completion in sequence or, with trigger interval `every`, concurrently until one terminates."""
    with ExitStack() as stack:
        queries = []
        for stream in streams:
            queries.append(stack.enter_context(stream.running(every)))
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass


def build_table_stream(
    tables: Telemetry,
    table_names: Sequence[str],
    database: Database,
    process_batch: Callable[..., None],
    files_per_batch: int | None,
) -> BatchStream:
    """Build a stream over source tables. `process_batch` receives each table's new rows, then the `Change` to write to."""

    def dispatch_batch(batch_df: DataFrame, change: Change) -> None:
        process_batch(
            *(
                tables.arrived(name, batch_df.where(col("table") == name))
                for name in table_names
            ),
            change,
        )

    tagged_streams = (
        tables.stream(name, files_per_batch).withColumn("table", lit(name))
        for name in table_names
    )
    return BatchStream(union_all(*tagged_streams), database, dispatch_batch)


def run_table_stream(
    tables: Telemetry,
    table_names: Sequence[str],
    database: Database,
    process_batch: Callable[..., None],
    files_per_batch: int | None,
    every: str | None,
) -> None:
    run_streams(
        build_table_stream(
            tables, table_names, database, process_batch, files_per_batch
        ),
        every=every,
    )
