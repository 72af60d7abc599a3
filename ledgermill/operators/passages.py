"""Select the most relevant passages of a filing's text to send to a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from ledgermill.functions.text import ascii_lower, lines, occurrences
from ledgermill.operators.skew import repartition_small_scan
from ledgermill.schemas import METRICS

METRIC_TERMS = tuple(metric.replace("_", " ") for metric in METRICS)


def split_passages(texts: DataFrame) -> DataFrame:
    """Explode each text into one `passage` per line, with a 0-based `line_no`."""
    return texts.select(
        "file_name", posexplode(lines(col("text"))).alias("line_no", "passage")
    )


def select_passages(
    texts: DataFrame, terms: Sequence[str] = METRIC_TERMS, per_file: int = 10
) -> DataFrame:
    """Return each file's top lines by term frequency, ignoring ASCII case. Ties go to the earlier line.

    Each file is a single row, so its lines are ranked within that row and no passages are shuffled.
    """
    lowercase_terms = [term.encode().lower().decode() for term in terms if term]

    def score_line(line: Column, line_no: Column) -> Column:
        score = sum((occurrences(line, term) for term in lowercase_terms), lit(0))
        return struct((-score).alias("minus_score"), line_no.alias("line_no"))

    line_scores = transform(lines(ascii_lower(col("text"))), score_line).alias("rating")
    passages = arrays_zip(line_scores, lines(col("text")).alias("passage"))
    top_passages = F.slice(
        sort_array(F.filter(passages, lambda line: line["rating"]["minus_score"] < 0)),
        1,
        per_file,
    )
    ranked_df = repartition_small_scan(texts, "file_name").select(
        "file_name", posexplode(top_passages).alias("index", "best")
    )
    return ranked_df.select(
        "file_name",
        (col("index") + 1).alias("passage_rank"),
        "best.rating.line_no",
        (-col("best.rating.minus_score")).alias("score"),
        "best.passage",
    )
