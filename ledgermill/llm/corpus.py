"""Corpus table schemas, readers and the column expressions shared by all operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Non-null join keys that distinguish rows even when their ids are null or duplicated.
ROW_KEY = ["row_id", "row_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from the training data: `item_id`, `text` and an optional `answer`."""
    return spark.read.schema(f"{SCHEMAS['benchmark']}, answer string").parquet(
        f"{data_dir}/benchmark.parquet"
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding`, an array of floats or doubles."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def with_row_key(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    return docs.withColumns(
        {"row_id": coalesce(doc_id, lit(0)), "row_hash": xxhash64(doc_id, "text")}
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the `ROW_KEY` columns and the sanitized `text`."""
    return with_row_key(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), *ROW_KEY, sanitize_text()
    )


def unpack_row_struct(packed: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct. Each of `columns` replaces the field of the same name, or is appended if there is none.

    Packing the caller's columns into one struct avoids name collisions with an operator's intermediate columns.
    """
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold that any tool can reproduce: the CRC-32 of its id string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string")) % num_folds
