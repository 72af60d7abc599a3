"""Persistent cache of model replies. Model calls are slow and expensive, so each is persisted before it is used."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    when,
)

from ledgermill.functions.file_names import base_name
from ledgermill.models import Model, PassageModel, model_identity
from ledgermill.operators.filings import get_latest_per_file_name
from ledgermill.operators.inference import call_model
from ledgermill.operators.records import get_latest_assistant_replies
from ledgermill.operators.skew import lookup_join
from ledgermill.scratch import materialize
from ledgermill.sinks.store import TableStore
from ledgermill.sources.files import read_files, with_file_contents

# Append-only log with one row per call: the filing, model, reply or error, and the version that committed it.
MODEL_CALLS = "filing_calls"
# Equivalent log for passage calls, which also records the line numbers that were sent.
PASSAGE_CALLS = "passage_calls"

# A cache hit requires the same model, file name and content hash, so the input list may change between runs.
_CALL_KEY = ["file_name", "sha256"]
MAX_INSTALMENTS = 10_000


@dataclass(frozen=True)
class CallLimits:
    """Concurrency limits for model calls, and the commit size that bounds the calls repeated after an interruption."""

    tasks: int | None = None
    calls_per_task: int = 1
    calls_per_commit: int = 100_000


@dataclass(frozen=True)
class _JsonRequestAdapter:
    """Adapts a passage model to accept JSON-encoded requests while preserving its identity."""

    model: PassageModel
    identity: str

    def __call__(self, content: bytes) -> str:
        return self.model(json.loads(content))


def _split_id_ranges(pending_df: DataFrame, size: int) -> list[tuple[int, int]]:
    """Split the pending filing ids into ranges of about `size` filings. Range filters enable file skipping."""
    count, min_id, max_id = pending_df.agg(
        F.count("*"), F.min("filing_id"), F.max("filing_id")
    ).first()
    num_ranges = min(math.ceil(count / size), MAX_INSTALMENTS)
    if num_ranges <= 1:
        return [(min_id or 0, max_id or 0)]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    ends = sorted(
        {
            *pending_df.agg(
                percentile_approx("filing_id", quantiles, 10 * MAX_INSTALMENTS)
            ).first()[0],
            max_id,
        }
    )
    return list(zip([min_id, *(end + 1 for end in ends)], ends))


def _call_model_with_cache(
    store: TableStore,
    table: str,
    wanted: DataFrame,
    requests: DataFrame,
    model: Model,
    limits: CallLimits,
) -> DataFrame:
    """Add the call result to each row of `wanted`, calling the model only if `table` has no cached reply.

    `requests` provides the `content` for each `filing_id`, or just a `path` to read it from. Each batch's ids are
    size-checked and broadcast, so content crosses the network at most once and files are read by the calling task.
    """
    model_id = model_identity(model)
    base_version = store.current()
    pending_df = wanted.select("filing_id", *_CALL_KEY)
    if table in base_version:
        cached_df = base_version.read(table).filter(
            isnull("error") & (col("model") == model_id)
        )
        pending_df = materialize(pending_df.join(cached_df, _CALL_KEY, "left_anti"))
    for start_id, end_id in _split_id_ranges(pending_df, limits.calls_per_commit):
        in_range = col("filing_id").between(start_id, end_id)
        batch_df = pending_df.filter(in_range).select("filing_id")
        batch_df = lookup_join(
            requests.filter(in_range), batch_df, ["filing_id"], "left_semi"
        )
        batch_df = batch_df.repartition(
            limits.tasks or store.spark.sparkContext.defaultParallelism, "filing_id"
        )
        batch_df = (
            batch_df
            if "content" in batch_df.columns
            else with_file_contents(batch_df).drop("path")
        )
        checksum = coalesce(sha2("content", 256), lit(""))
        calls = call_model(
            batch_df.withColumn("sha256", checksum), model, limits.calls_per_task
        )
        with store.transaction() as txn:
            txn.append(
                table,
                calls.withColumns({"model": lit(model_id), "version": lit(txn.number)}),
            )

    calls = (
        store.current().read(table).filter(col("model") == model_id).groupBy(_CALL_KEY)
    )
    latest_calls = calls.agg(
        F.max(struct("version", "reply", "error")).alias("call")
    ).select(*_CALL_KEY, "call.*")
    error = when(isnull("version"), "The file changed during the run.").otherwise(
        col("error")
    )
    action = (
        when(error.isNotNull(), "failed")
        .when(col("version") > base_version.number, "called")
        .otherwise("reused")
    )
    status_cols = {"error": error, "answered": error.isNull(), "action": action}
    return (
        wanted.join(latest_calls, _CALL_KEY, "left")
        .withColumns(status_cols)
        .drop("version", "sha256")
    )


def collect_replies(
    store: TableStore,
    filings: DataFrame,
    model: Model,
    messages: DataFrame | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Return a reply for the latest filing per file name, calling the model only if it has no cached reply.

    If `filings` has no `content` column, files are read from their paths. An assistant message in the `messages` log
    counts as a cached reply. Each row contains the filing, its `reply`, an `answered` flag, the `error` if any, and
    the `action`: reused, called or failed. Failed calls are retried on the next run.
    """
    source_col = "content" if "content" in filings.columns else "path"
    latest_df = get_latest_per_file_name(
        filings if source_col == "content" else read_files(filings), "sha256"
    )
    if messages is None:
        latest_df = latest_df.withColumns(
            {"reply": lit(None).cast("string"), "answered": lit(None).cast("boolean")}
        )
    else:
        latest_df = latest_df.join(
            get_latest_assistant_replies(messages).drop("message_id"),
            "filing_id",
            "left",
        )
    latest_df = materialize(latest_df.fillna({"sha256": ""}))
    logged_df = (
        latest_df.filter("answered").withColumn("action", lit("reused")).drop("sha256")
    )
    unlogged_df = latest_df.filter(isnull("answered")).drop("reply", "answered")
    requests = filings.select(
        "filing_id", base_name(col("path")).alias("file_name"), source_col
    )
    results_df = _call_model_with_cache(
        store, MODEL_CALLS, unlogged_df, requests, model, limits
    )
    return results_df.unionByName(logged_df, allowMissingColumns=True)


def collect_passage_replies(
    store: TableStore,
    requests: DataFrame,
    model: PassageModel,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Like `collect_replies`, for `build_passage_requests` output. Replies are cached by lines, model and prompt."""
    requests = materialize(
        requests.withColumn("filing_id", monotonically_increasing_id())
    )
    keys_df = materialize(
        requests.withColumn("sha256", sha2("content", 256)).drop("content")
    )
    adapter = _JsonRequestAdapter(model, model_identity(model))
    return _call_model_with_cache(
        store, PASSAGE_CALLS, keys_df, requests, adapter, limits
    ).drop("filing_id")
