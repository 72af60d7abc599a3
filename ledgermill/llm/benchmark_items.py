"""Prepare benchmark items for decontamination.

Many benchmarks prefix every question with the same instruction. A document that contains only that instruction leaks
no item and must not match every one of them. Shared passages are therefore extracted and searched for only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.batches import Batches, to_binary_array, slice_batch
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.latent import WORD_TYPE, encode_words
from ledgermill.llm.leak_checks import LeakRule
from ledgermill.llm.stages import stored, materialize_and_count, stores_result
from ledgermill.llm.words import build_letter_alphabet
from ledgermill.operators.skew import skew_join

ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "n_items": pa.int64(),
        "words": pa.binary(),
        "answer": pa.binary(),
        "length": pa.int64(),
        "is_shared": pa.bool_(),
    }
)


def _encode_items(batches: Batches) -> Batches:
    alphabet = None
    for chunk in (part for batch in batches for part in slice_batch(batch, "text")):
        alphabet = build_letter_alphabet() if alphabet is None else alphabet
        words, answer = (
            to_binary_array(*encode_words(chunk[name], alphabet))
            for name in ("text", "answer")
        )
        yield pa.record_batch(
            {"item_id": chunk["item_id"], "words": words, "answer": answer}
        )


def _iter_item_parts(item: dict, least_words: int) -> Iterator[dict]:
    """Yield each maximal shared passage of an item, then its unshared words, padded with adjacent words if too few."""
    words = np.frombuffer(item["words"], WORD_TYPE)
    is_shared = np.zeros(len(words), bool)
    is_shared[np.add.outer(item["shared_starts"], np.arange(least_words))] = True
    if is_shared.all():
        yield item
        return
    for start, end in np.flatnonzero(
        np.diff(is_shared, prepend=False, append=False)
    ).reshape(-1, 2):
        yield item | {
            "words": words[start:end].tobytes(),
            "answer": b"",
            "length": end - start,
            "is_shared": True,
        }
    keep_mask = ~is_shared
    while keep_mask.sum() < least_words:
        keep_mask = (
            keep_mask
            | np.append(keep_mask[1:], False)
            | np.append(False, keep_mask[:-1])
        )
    yield item | {"words": words[keep_mask].tobytes()}


def _split_items(batches: Batches, least_words: int) -> Batches:
    for chunk in (part for batch in batches for part in slice_batch(batch, "words")):
        parts = [
            part
            for item in chunk.to_pylist()
            for part in _iter_item_parts(item, least_words)
        ]
        yield pa.RecordBatch.from_pylist(parts, ITEM_SCHEMA)


def _merge_duplicate_items(items: DataFrame) -> DataFrame:
    grouped = items.groupBy("words", "answer", "length", "is_shared")
    return grouped.agg(
        F.min("item_id").alias("item_id"), F.sum("n_items").alias("n_items")
    ).select(ITEM_SCHEMA.names)


@stores_result
def prepare_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the items to search for: encoded `words` and `answer`, and the `length` of the text the words span.

    Items with the same words and answer are deduplicated into one row, with their minimum `item_id` and their count in
    `n_items`. An n-gram of `rule.least_words` words is shared if it occurs in at least `rule.shared_items` distinct
    items. Each maximal shared passage becomes a row flagged `is_shared` and is removed from its items, unless that
    would leave them empty.
    """
    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", lit(""))
    word_bytes = WORD_TYPE.itemsize
    texts = benchmark.select(
        col("item_id").cast("long"), sanitize_text(), sanitize_text("answer")
    )
    encoded = (
        texts.mapInArrow(_encode_items, "item_id long, words binary, answer binary")
        .distinct()
        .where("length(words) > 0")
    )
    items = _merge_duplicate_items(
        encoded.selectExpr(
            "*",
            f"length(words) div {word_bytes} AS length",
            "false AS is_shared",
            "1 AS n_items",
        )
    )
    items = stored(items.withColumn("item_no", monotonically_increasing_id()))

    ngram_hash = f"xxhash64(substring(words, {word_bytes} * start + 1, {word_bytes * rule.least_words}))"
    ngrams = f"posexplode(transform(sequence(0, int(length) - {rule.least_words}), start -> {ngram_hash})) AS (start, run)"
    ngrams = items.where(col("length") >= rule.least_words).selectExpr(
        "item_no", ngrams
    )
    item_counts = ngrams.groupBy("run").agg(count_distinct("item_no").alias("holders"))
    shared_ngrams, shared_count = materialize_and_count(
        item_counts.where(col("holders") >= rule.shared_items).select("run")
    )
    if not shared_count:
        return items.drop("item_no")
    starts_by_item = skew_join(ngrams, shared_ngrams, ["run"], "left_semi").groupBy(
        "item_no"
    )
    annotated = items.join(
        starts_by_item.agg(collect_list("start").alias("shared_starts")),
        "item_no",
        "left",
    )
    split_fn = partial(_split_items, least_words=rule.least_words)
    parts = annotated.dropna(subset="shared_starts").mapInArrow(
        split_fn, from_arrow_schema(ITEM_SCHEMA)
    )
    return _merge_duplicate_items(
        annotated.where(isnull("shared_starts")).select(ITEM_SCHEMA.names).union(parts)
    )
