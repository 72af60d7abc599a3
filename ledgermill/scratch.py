"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermill.filesystem import Location
from ledgermill.session import run_concurrently

_SCOPE: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ledgermill/{prefix}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, dictionaries: bool = True, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize `frame` as a scratch table that is deleted when the application or the `scratch_scope` ends.

    Unlike a cache, the table survives executor loss and truncates the lineage. Unlike a row-based checkpoint, it
    supports column pruning and gives the optimizer accurate size statistics. Disable `dictionaries` for
    high-cardinality data, so the Parquet writer does not build a dictionary per column only to discard it. The
    table is read back in the `reader` session if given, otherwise in the DataFrame's own session.
    """
    spark = reader or frame.sparkSession
    path = new_folder(spark, "scratch")
    frame.write.option("parquet.enable.dictionary", dictionaries).parquet(path)
    if (scope := _SCOPE.get()) is None:
        Location(spark, path).remove_on_exit()
    else:
        scope.append(Location(spark, path))
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, [partial(materialize, frame) for frame in frames]
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in a long-running application."""
    locations: list[Location] = []
    token = _SCOPE.set(locations)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for location in locations:
            location.remove()
