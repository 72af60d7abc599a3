"""Streaming jobs for the extraction model's message log."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.replies import is_json
from ledgermill.operators.records import (
    OK,
    get_assistant_replies,
    get_latest_assistant_replies,
    parse_replies,
    rejected,
)
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import FIELDS
from ledgermill.scratch import materialize
from ledgermill.sinks.gold import QUARANTINE_TABLE
from ledgermill.sinks.partitioned import PartitionedTable, id_run
from ledgermill.sinks.store import Transaction
from ledgermill.streaming.job import StreamingJob


class RecordLoader(StreamingJob):
    """Upserts each filing's latest reply as an accepted, rejected or unparsable record.

    A newer reply replaces an older one even if it is invalid. Rejected replies are also quarantined.
    """

    STREAMED = ("model_messages",)
    RECORDS = PartitionedTable("reply_records", ("filing_id",), id_run("filing_id"))
    REJECTED = PartitionedTable(QUARANTINE_TABLE, ("message_id",), id_run("message_id"))

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._publish(get_latest_assistant_replies(messages), self._write_batch)

    def result(self) -> DataFrame:
        return self.RECORDS.read(self.store.current())

    def quarantine(self) -> DataFrame:
        """Return every rejected reply that was at some point its filing's latest, with the rejection reason."""
        return self.REJECTED.read(self.store.current())

    def _write_batch(self, txn: Transaction, replies: DataFrame) -> None:
        records = materialize(parse_replies(replies))
        is_valid = isnull("reason")
        status = col("extraction_status")
        state = (
            when(status != OK, status).when(is_valid, "accepted").otherwise("rejected")
        )
        fields = [when(is_valid, col(field)).alias(field) for field in FIELDS]
        self.RECORDS.upsert(
            txn,
            records.select("filing_id", "message_id", state.alias("state"), *fields),
        )
        self.REJECTED.upsert(
            txn, rejected(records).select("filing_id", "message_id", "reason", "reply")
        )


class ExtractionHealthMonitor(StreamingJob):
    """Counts the model's replies per UTC hour, and how many of them were not valid JSON."""

    STREAMED = ("model_messages",)
    HOURS = PartitionedTable(
        "extraction_health", ("hour_start",), "unix_seconds(hour_start) div (7 * 86400)"
    )

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start the hourly aggregation. A reply counts toward its event-time window, however late it arrives."""
        is_json_col = is_json(col("reply")).alias("is_json")
        replies = get_assistant_replies(messages).select(
            "message_id", "created_at", is_json_col
        )
        hourly_stats = (
            replies.dropDuplicates(["message_id", "created_at"])
            .groupBy(window("created_at", "1 hour"))
            .agg(
                count("*").alias("replies"),
                count_if(~col("is_json")).alias("unparsable"),
            )
            .select(col("window.start").alias("hour_start"), "replies", "unparsable")
            .withColumn("failure_rate", col("unparsable") / col("replies"))
        )
        return self._publish(hourly_stats, self.HOURS.upsert)

    def result(self) -> DataFrame:
        return self.HOURS.read(self.store.current())


class OverdueRequestTracker(StreamingJob):
    """Tracks requests with no reply within the deadline. A late-arriving reply that met the deadline clears them.

    Event time is bucketed into slots as long as the deadline. A request is answered on time if and only if the last
    reply in its slot is not before it, or the first reply in the next slot is within the deadline. State is therefore
    just two timestamps per filing and slot, and requests are never joined to individual replies.
    """

    STREAMED = ("model_messages",)
    SLOT = ("filing_id", "slot")
    OVERDUE = PartitionedTable("overdue_requests", ("message_id",), id_run("filing_id"))

    def start(
        self, messages: DataFrame, deadline: timedelta = timedelta(minutes=10)
    ) -> StreamingQuery:
        """Start or resume the stream. `deadline` must not change for a given output directory."""
        slot = floor(
            unix_micros("created_at") / (deadline // timedelta(microseconds=1))
        )
        bucketed_df = messages.select(
            "message_id", "filing_id", "turn", "role", "created_at", slot.alias("slot")
        )
        requests = bucketed_df.filter("role = 'user'").drop("role")
        replies = bucketed_df.filter("role = 'assistant'").selectExpr(
            "filing_id",
            "stack(2, slot, created_at, NULL, slot - 1, NULL, created_at) AS (slot, last_own, first_next)",
        )
        # A request does not change its slot's aggregate, but including it makes update mode emit that slot.
        by_slot = replies.unionByName(
            requests.select(*self.SLOT), allowMissingColumns=True
        ).groupBy(*self.SLOT)
        slots = by_slot.agg(
            F.max("last_own").alias("last_own"), F.min("first_next").alias("first_next")
        )
        requests_and_slots = requests.unionByName(slots, allowMissingColumns=True)
        return self._publish(
            requests_and_slots, partial(self._write_batch, deadline=deadline)
        )

    def result(self) -> DataFrame:
        return (
            self.OVERDUE.read(self.store.current())
            .drop("slot")
            .withColumnRenamed("created_at", "requested_at")
        )

    def _write_batch(
        self, txn: Transaction, batch_df: DataFrame, deadline: timedelta
    ) -> None:
        """Check new requests against the deadline, and recheck overdue ones in the slots this batch touched."""
        slots = batch_df.filter("message_id IS NULL").select(
            *self.SLOT, "last_own", "first_next"
        )
        requests = batch_df.filter("message_id IS NOT NULL").drop(
            "last_own", "first_next"
        )
        requested_at = col("created_at")
        if self.OVERDUE.name in txn:
            requests = requests.unionByName(self.OVERDUE.read(txn, slots))
        is_on_time = (col("last_own") >= requested_at) | (
            col("first_next") <= requested_at + lit(deadline)
        )
        joined_df = materialize(skew_join(requests.distinct(), slots, self.SLOT))
        self.OVERDUE.upsert(
            txn,
            joined_df.filter(~is_on_time.eqNullSafe(True)).select(requests.columns),
            replacing=joined_df,
        )
