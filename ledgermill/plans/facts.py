"""Jobs that process inline XBRL filings and their tagged elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.functions.markup import ElementSelection
from ledgermill.functions.numbers import RELATIVE_TOLERANCE
from ledgermill.operators import (
    companies,
    concepts,
    continuations,
    fact_checks,
    facts,
    sketches,
)
from ledgermill.schemas import (
    CONTINUATION_TAG,
    FACT_TAGS,
    SMALL_ROW_GROUP_OPTIONS,
    TABLE_SCHEMAS,
)
from ledgermill.sinks.store import TableStore
from ledgermill.sources.tables import read_table, read_tables

_WITH_CONTEXTS_AND_MAP = ("tagged_elements", "fact_contexts", "concept_map")


def html_to_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all facts from the HTML filings and return them sorted by file, with numeric facts before text facts."""
    facts_df = facts.extract_facts(read_table(spark, data_dir, "html_filings"))
    published_df = TableStore(spark, output_dir).publish(
        "facts", facts_df, **SMALL_ROW_GROUP_OPTIONS
    )
    return published_df.orderBy("file_name", "tag", "position")


def html_to_tagged_elements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw tagged elements of the HTML filings, including continuations, for downstream jobs."""
    filings = read_table(spark, data_dir, "html_filings")
    elements = facts.extract_elements(
        filings, ElementSelection((*FACT_TAGS, CONTINUATION_TAG), raw=True)
    )
    schema = StructType.fromDDL(TABLE_SCHEMAS["tagged_elements"])
    return TableStore(spark, output_dir).publish(
        "tagged_elements", elements.select(schema.names), **SMALL_ROW_GROUP_OPTIONS
    )


def html_to_fact_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the period and segment of each context in the filing headers, used to disambiguate facts."""
    contexts = facts.extract_contexts(read_table(spark, data_dir, "full_html_filings"))
    return TableStore(spark, output_dir).publish(
        "fact_contexts", contexts, **SMALL_ROW_GROUP_OPTIONS
    )


def publish_annual_history(
    html_filings: DataFrame, concept_map: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `annual_history` table with the history derived from the given filings and return it."""
    history = facts.annual_history(html_filings, concept_map)
    return TableStore(html_filings.sparkSession, output_dir).publish(
        "annual_history", history
    )


def html_to_annual_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each filer's annual statements as most recently reported, including comparatives and restatements."""
    return publish_annual_history(
        *read_tables(spark, data_dir, "full_html_filings", "concept_map"), output_dir
    )


def normalize_to_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize numeric facts to millions so they are comparable."""
    return facts.normalize_to_millions(read_table(spark, data_dir, "tagged_elements"))


def records_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per filing from its tagged facts using the concept map."""
    return facts.records_from_facts(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map")
    )


def find_balancing_facts(
    spark: SparkSession, data_dir: str, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Find each filing's facts that satisfy assets = liabilities + equity, and therefore belong to the same year."""
    return facts.select_balancing_facts(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map"), tolerance
    )


def balanced_records_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per filing from its tagged facts, preferring facts that satisfy the balance sheet identity."""
    return facts.records_from_facts(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map"), balanced=True
    )


def current_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's current-year metrics, excluding prior years, quarters, segments and non-USD amounts."""
    return facts.current_period_metrics(
        *read_tables(spark, data_dir, *_WITH_CONTEXTS_AND_MAP)
    )


def continued_text_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text facts concatenated with all of their continuations."""
    return continuations.continued_text_facts(
        read_table(spark, data_dir, "tagged_elements")
    )


def restated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that a filer has restated since first reporting them."""
    return fact_checks.restated_amounts(
        *read_tables(spark, data_dir, *_WITH_CONTEXTS_AND_MAP)
    )


def inconsistent_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts reported with conflicting values within a single filing."""
    return fact_checks.inconsistent_facts(
        read_table(spark, data_dir, "tagged_elements")
    )


def segment_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each total against the sum of its segments."""
    return fact_checks.segment_sum_check(
        *read_tables(spark, data_dir, "tagged_elements", "fact_contexts")
    )


def dropped_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by number format, the values dropped because only plain numbers are parsed."""
    return fact_checks.dropped_number_audit(
        read_table(spark, data_dir, "tagged_elements")
    )


def concept_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each concept's frequency and mapped field, if any, to identify gaps in the concept map."""
    return concepts.concept_usage(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map")
    )


def inherit_concept_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped concepts that are aliases of mapped ones, along with the field each should map to."""
    return concepts.inherit_concept_fields(
        *read_tables(spark, data_dir, *_WITH_CONTEXTS_AND_MAP)
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group filer codes that belong to the same company across name or code changes."""
    return companies.company_identity_groups(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map")
    )


def approx_filings_per_concept(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches per concept and estimate distinct filings per concept from the sketches alone."""
    summaries = sketches.daily_concept_summaries(
        read_table(spark, data_dir, "tagged_elements")
    )
    return sketches.estimate_filings_per_concept(
        TableStore(spark, output_dir).publish("daily_concept_summaries", summaries)
    )


def approx_frequent_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the concepts that account for at least 0.5% of input elements in a single pass."""
    return sketches.approx_frequent_concepts(
        read_table(spark, data_dir, "tagged_elements")
    )
