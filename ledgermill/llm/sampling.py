"""Size-bounded sampling of labeled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.stages import stored, stores_result
from ledgermill.operators.skew import lookup_join


def limit_rows_and_bytes(
    sample: DataFrame, order_by: list[Column | str], max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the first `max_rows` rows of a materialized sample, stopping after the text that reaches `max_bytes`."""
    sort_keys = [*order_by, "text_hash"]
    top_rows = sample.drop("text").orderBy(sort_keys).limit(max_rows)
    offsets = top_rows.select(
        "text_hash",
        (F.sum("size").over(Window.orderBy(sort_keys)) - col("size")).alias("before"),
    )
    return sample.join(
        broadcast(offsets.filter(col("before") < max_bytes)), "text_hash", "left_semi"
    )


@stores_result
def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a class-balanced sample of full texts: `text`, `text_hash`, `size`, `label` and `turn` (sampling order).

    `labels` has `doc_id` and `label`; rows with a null in either, or with no matching document, are ignored. Labels
    are sampled roughly round-robin, so a rare label is drawn as often as a common one until it is exhausted. Sampling
    stops after `max_rows` documents, or after the one that reaches `max_bytes`. Texts are deduplicated, keeping the
    label of the first copy drawn. The sample is independent of partitioning.
    """
    labels = stored(
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    with_counts = lookup_join(
        labels, stored(labels.groupBy("label").count()), ["label"]
    )
    approx_rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * col("count")
    # `turn` approximates a document's rank within its label, so this only prunes rows that would miss the limit anyway.
    candidates = with_counts.select(
        "doc_id", "label", approx_rank.alias("turn")
    ).filter(col("turn") < 2 * max_rows + 100)
    sampled = candidates.orderBy("turn", "doc_id", "label").limit(max_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_text())
    )
    deduplicated = texts.groupBy(
        xxhash64("text").alias("text_hash"), octet_length("text").alias("size")
    )
    deduplicated = deduplicated.agg(
        F.min(struct("turn", "label", "text")).alias("row")
    ).select("text_hash", "size", "row.*")
    return limit_rows_and_bytes(stored(deduplicated), ["turn"], max_rows, max_bytes)
