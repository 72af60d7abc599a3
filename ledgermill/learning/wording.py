"""Learn from labelled passages which phrases filers use for each metric, such as "the top line" for revenue.

The model is a decision list (Yarowsky, 1994): a table of phrases, each with its most likely label. A passage gets
the label of its highest-confidence phrase, so every prediction comes with a phrase that can be reviewed manually.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ledgermill.operators.skew import lookup_join, estimate_task_count
from ledgermill.scratch import materialize

LONGEST_PHRASE = 5
# Smoothing pseudocount: a phrase's confidence is its precision with this many extra errors. A small value lets
# a rare, precise phrase like "funds from operations" outrank a common phrase that it contains.
DOUBT = 0.25
MIN_CONFIDENCE = 0.6
# If every phrase is unique, the phrase counts need about 50 times as much memory as the input text.
LABELLED_BYTES_PER_TASK = 4 << 20
_AMOUNT = r"\(?\$[0-9][0-9,.]*+\)?"


def _explode_phrases(passages: DataFrame) -> DataFrame:
    """Explode each `passage` into the distinct word n-grams of its sentences that contain an amount.

    Amounts are normalized to `$`, and `^` marks the start of the passage.
    """
    sentences = (
        f"split(regexp_replace(lower(passage), r'{_AMOUNT}', r'\\$'), r'[.!?]\\s')"
    )
    amount_sentences = f"concat('^ ', array_join(filter({sentences}, sentence -> contains(sentence, '$')), ' '))"
    tokenized = passages.filter(col("passage").rlike(_AMOUNT))
    tokenized = tokenized.withColumn(
        "words", expr(f"regexp_extract_all({amount_sentences}, r'\\p{{L}}+|[$^]', 0)")
    )
    ngrams = f"transform(sequence(1, {LONGEST_PHRASE}), length -> array_join(slice(words, start + 1, length), ' '))"
    phrases = expr(
        f"array_distinct(flatten(transform(words, (word, start) -> {ngrams})))"
    )
    return tokenized.withColumn("phrase", explode_outer(phrases)).drop("words")


def learn_metric_phrases(labelled: DataFrame) -> DataFrame:
    """Return each predictive `phrase` with its `metric` (null if it predicts no metric) and `confidence`.

    Counts are pre-aggregated in buckets of bounded size, so a common phrase is shuffled only once per bucket and label.
    """
    examples = labelled.select("passage", "metric")
    num_partitions = estimate_task_count(examples, LABELLED_BYTES_PER_TASK)
    bucketed = examples.distinct().withColumn(
        "_lane", pmod(xxhash64("passage"), lit(num_partitions)).cast("int")
    )
    partial_counts = (
        _explode_phrases(bucketed.repartitionById(num_partitions, "_lane"))
        .groupBy("_lane", "phrase", "metric")
        .count()
    )
    counts = (
        partial_counts.repartition(num_partitions, "phrase")
        .groupBy("phrase", "metric")
        .agg(F.sum("count").alias("count"))
    )
    metric_phrases = counts.groupBy("phrase").agg(
        F.max(struct("count", "metric"))["metric"].alias("metric"),
        (F.max("count") / (F.sum("count") + DOUBT)).alias("confidence"),
    )
    return materialize(metric_phrases.filter(col("confidence") >= MIN_CONFIDENCE))


def label_passages(passages: DataFrame, metric_phrases: DataFrame) -> DataFrame:
    """Return the distinct rows whose `passage` states a metric's value, with its `metric`, `confidence` and `phrase`.

    A passage yields about five phrases per word, so the exploded rows carry only its row ID and the matched phrase's
    rank. The maximum rank can be found by hash aggregation, whereas the maximum of whole phrase records needs a sort.
    Every stage that holds passages is repartitioned according to their size.
    """
    row_id = monotonically_increasing_id()
    ranked_phrases = materialize(
        metric_phrases.orderBy("confidence", "phrase", "metric").withColumn(
            "_rank", row_id
        )
    )
    amount_passages = materialize(
        passages.filter(col("passage").rlike(_AMOUNT)).withColumn("_row", row_id)
    )
    num_partitions = estimate_task_count(amount_passages)
    amount_passages = amount_passages.repartition(num_partitions, "_row")
    phrases = _explode_phrases(amount_passages.select("_row", "passage")).drop(
        "passage"
    )
    # If the phrase table is broadcast, the partitioning is preserved and Spark skips the next two shuffles.
    matched = lookup_join(
        phrases, ranked_phrases.select("phrase", "_rank"), ["phrase"], unique=True
    )
    best_matches = (
        matched.repartition(num_partitions, "_row")
        .groupBy("_row")
        .agg(F.max("_rank").alias("_rank"))
    )
    labels = lookup_join(
        best_matches, ranked_phrases.dropna(subset="metric"), ["_rank"], unique=True
    ).repartition(num_partitions, "_row")
    labelled = amount_passages.join(labels, "_row").select(
        *passages.columns, "metric", "confidence", "phrase"
    )
    return labelled.repartition(num_partitions, *passages.columns).distinct()
