"""Training corpus pipeline: filter toxic documents, deduplicate, remove benchmark contamination, and tokenize.

Each stage takes a session, the previous stage's output, and the data directory containing `labels` and `benchmark`.
All stages except the last return only the `documents` columns. Null ids, null or empty texts, and empty tables pass
through every stage; see `ledgermill.llm` for the conventions shared by the operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgermill.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_benchmark,
    read_documents,
    read_labels,
)
from ledgermill.llm.decontamination import drop_contaminated
from ledgermill.llm.jaccard_join import drop_near_duplicates
from ledgermill.llm.jobs import round_trip_tokenize, with_toxicity_scores
from ledgermill.llm.line_dedup import drop_duplicate_lines
from ledgermill.llm.stages import starts_lean, stores_result


@starts_lean
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Keep all if there are no training labels."""
    return (
        with_toxicity_scores(docs, read_labels(spark, sf_dir))
        .filter("NOT rejected")
        .select(DOCUMENT_COLUMNS)
    )


@starts_lean
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and update `n_chars`. Drop documents that this leaves blank."""
    has_removed_lines = col("n_removed_lines") > 0
    deduplicated_df = drop_duplicate_lines(docs).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


@starts_lean
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster linked by 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


@starts_lean
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item, ignoring instructions shared by many items."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


@starts_lean
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level `token_ids`, token count, and the SHA-256 of the decoded bytes."""
    return round_trip_tokenize(docs, with_spans=False).select(
        "doc_id", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs
