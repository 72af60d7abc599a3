"""Streaming jobs for filings and their tagged elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from ledgermill.filesystem import literal_path
from ledgermill.operators.facts import (
    best_candidate_aggregates,
    extract_facts,
    with_field_candidates,
)
from ledgermill.operators.filings import get_latest_per_file_name
from ledgermill.schemas import (
    METRICS,
    NUMERIC_TAG,
    SMALL_ROW_GROUP_OPTIONS,
    TABLE_SCHEMAS,
    TEXT_TAG,
)
from ledgermill.sinks.partitioned import PartitionedTable
from ledgermill.streaming.job import StreamingJob


class FilingRegistry(StreamingJob):
    """Tracks the latest filing and the filing count for each file name. File contents are never kept in state."""

    STREAMED = ("raw_filings",)
    REGISTRY = PartitionedTable("filing_registry", ("file_name",), "hash(file_name)")

    def start(self, filings: DataFrame) -> StreamingQuery:
        latest_df = get_latest_per_file_name(filings, "path", "size_bytes").drop(
            "first_filing_id"
        )
        return self._publish(latest_df, self.REGISTRY.upsert)

    def result(self) -> DataFrame:
        return self.REGISTRY.read(self.store.current())


class FactAppender(StreamingJob):
    """Appends facts from HTML filings as they arrive. The job is stateless, and Spark's file sink is exactly-once."""

    STREAMED = ("html_filings",)

    def start(self, html_filings: DataFrame) -> StreamingQuery:
        writer = self._writer(extract_facts(html_filings)).options(
            **SMALL_ROW_GROUP_OPTIONS
        )
        return writer.start(f"{self.store.root}/facts", "parquet")

    def result(self) -> DataFrame:
        return self.store.spark.read.schema(TABLE_SCHEMAS["facts"]).parquet(
            literal_path(f"{self.store.root}/facts")
        )

    def facts_per_concept(self) -> DataFrame:
        """Summarize the appended facts per file and concept: counts, first position and maximum numeric value."""
        by_concept = self.result().groupBy("file_name", "name")
        return by_concept.agg(
            count_if(col("tag") == NUMERIC_TAG).alias("numeric_facts"),
            count_if(col("tag") == TEXT_TAG).alias("text_facts"),
            F.min("position").alias("first_position"),
            F.max("value_num").alias("max_value"),
        )


class RecordAssembler(StreamingJob):
    """Aggregates each filing's nine metrics and element count from partial, late and duplicate element deliveries.

    Elements are deduplicated by file name and position, which distributes even a huge file across all tasks. State
    holds only that key per element, plus the element count and best candidate for each metric per file.
    """

    STREAMED, STATIC = ("tagged_elements",), ("concept_map",)
    RECORDS = PartitionedTable("fact_records", ("file_name",), "hash(file_name)")

    def start(self, elements: DataFrame, concept_map: DataFrame) -> StreamingQuery:
        candidates = with_field_candidates(elements, concept_map)
        projected_df = candidates.select(
            "file_name", "position", "field", "amount", "precedence"
        )
        by_file = projected_df.dropDuplicates(["file_name", "position"]).groupBy(
            "file_name"
        )
        records = by_file.agg(
            count("*").alias("elements"), *best_candidate_aggregates(METRICS)
        )
        return self._publish(records, self.RECORDS.upsert)

    def result(self) -> DataFrame:
        return self.RECORDS.read(self.store.current())
