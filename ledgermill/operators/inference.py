"""Build model requests and run inference on filings."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill import models
from ledgermill.functions.text import lines
from ledgermill.operators.filings import get_latest_per_file_name

# The first lines of a narrative identify the company and the year, so they are always sent.
COVER_LINES = 2

_OUTCOME_TYPE = pa.struct([("reply", pa.string()), ("error", pa.string())])


def build_requests(
    filings: DataFrame, model_name: str = models.DEFAULT_MODEL_NAME
) -> DataFrame:
    """Build one request per file name whose latest entry has content. Attachments are referenced by ID and checksum."""
    entries = get_latest_per_file_name(filings, "size_bytes", "sha256").where(
        col("size_bytes").isNotNull()
    )
    return entries.select(
        "file_name",
        "filing_id",
        lit(model_name).alias("model"),
        lit(models.RESPONSE_FORMAT).alias("response_format"),
        lit(models.SEARCH_TOOL).alias("tool"),
        lit(models.INSTRUCTIONS).alias("instructions"),
        lit(models.PROMPT).alias("prompt"),
        col("size_bytes").alias("attachment_bytes"),
        col("sha256").alias("attachment_sha256"),
    )


def build_passage_requests(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Build one request per non-null, non-empty text from its cover lines and `passages`, deduplicated and in line order.

    `content` is the JSON request, with the same settings as `build_requests`; `line_numbers` lists the included lines.
    """
    cover = posexplode(F.slice(lines(col("text")), 1, COVER_LINES)).alias(
        "line_no", "passage"
    )
    cover_lines = texts.where(col("text") != "").select("file_name", cover)
    by_file = cover_lines.union(passages.select(cover_lines.columns)).groupBy(
        "file_name"
    )
    request_lines = by_file.agg(
        sort_array(collect_set(struct("line_no", col("passage").alias("text")))).alias(
            "lines"
        )
    )
    settings = [
        lit(value).alias(name) for name, value in models.REQUEST_SETTINGS.items()
    ]
    content = to_json(struct(*settings, "lines")).cast("binary")
    return request_lines.select(
        "file_name",
        col("lines.line_no").alias("line_numbers"),
        content.alias("content"),
    )


def call_model(
    filings: DataFrame, model: models.Model, calls_per_task: int = 1
) -> DataFrame:
    """Replace each row's `content` with the model's `reply`, or with the `error` that the call raised.

    Each task makes at most `calls_per_task` concurrent calls.
    Every action on the result calls the model again, so materialize it before use.
    """

    def try_call(content: pa.Scalar) -> tuple[bytes | None, str | None]:
        try:
            return model(content.as_py()).encode(), None
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
            )

    def call_batch(contents: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(calls_per_task) as pool:
            return pa.array(list(pool.map(try_call, contents)), _OUTCOME_TYPE)

    model_udf = arrow_udf(
        call_batch, from_arrow_type(_OUTCOME_TYPE)
    ).asNondeterministic()
    return (
        filings.withColumn("_call", model_udf("content"))
        .select("*", "_call.*")
        .drop("content", "_call")
    )
