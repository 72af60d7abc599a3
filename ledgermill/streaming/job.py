"""Base class for streaming jobs: output directory, checkpointing and exactly-once commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgermill.scratch import materialize, scratch_scope
from ledgermill.session import short_arrow_batches
from ledgermill.sinks.store import Transaction, TableStore


class StreamingJob(ABC):
    """A streaming query with a dedicated output directory. Restarting it there resumes from the checkpoint.

    By default a job processes all available input and then stops. With a `trigger_interval`, such as '1 minute',
    it keeps running.
    """

    # Input tables passed to `start`, in order: streaming DataFrames first, then static ones.
    STREAMED: tuple[str, ...]
    STATIC: tuple[str, ...] = ()
    # Maximum rows per Arrow batch sent to Python, for jobs whose rows are too large for the session's setting.
    ARROW_BATCH_ROWS: int | None = None

    def __init__(self, store: TableStore, trigger_interval: str | None = None):
        self.store, self.every = store, trigger_interval

    @abstractmethod
    def start(self, *tables: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the latest commit."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.store.root}/_checkpoint"
        )
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )

    def _publish(
        self, stream: DataFrame, write_batch: Callable[[Transaction, DataFrame], None]
    ) -> StreamingQuery:
        """Start an update-mode query with one transaction per micro-batch. `write_batch` gets a materialized batch.

        The batch id is committed together with the tables, so a batch replayed after a restart is not written twice.
        """
        job_name = type(self).__name__

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = self.store.current().progress.get(job_name, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint in {self.store.root} is older than the tables beside it."
                )
            with scratch_scope(), self.store.transaction() as txn:
                # A replayed batch must still be evaluated so that Spark saves its state. Read it back in the job's own
                # session, because a stateful stream's session has adaptive query execution disabled.
                materialized_df = materialize(batch_df, reader=self.store.spark)
                if batch_id > last_batch_id:
                    write_batch(txn, materialized_df)
                    txn.progress[job_name] = batch_id

        writer = self._writer(stream).outputMode("update").foreachBatch(commit_batch)
        if self.ARROW_BATCH_ROWS is None:
            return writer.start()
        with short_arrow_batches(stream.sparkSession, self.ARROW_BATCH_ROWS):
            return writer.start()
