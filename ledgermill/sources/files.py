"""Distributed listing and reading of filing directories.

Spark's file sources silently skip empty files and names that start with '_' or '.', and they treat brackets in
a listed path as a glob. Filings must never be dropped silently, so tasks list and read the files directly,
using Arrow's file systems: shared mounts, HDFS, S3 and GCS.

A single directory can only be listed sequentially. That listing is paginated, while metadata lookups and subdirectory
listings are distributed across all tasks. A path is a small row that represents a lot of work, so paths are
repartitioned explicitly: evenly for listing, and by file size for reading.
"""

import os
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    length,
    lit,
    regexp_replace,
    sha2,
    startswith,
    struct,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.filesystem import Location
from ledgermill.functions.file_names import base_name
from ledgermill.operators.ordering import with_row_number
from ledgermill.operators.skew import repartition_by_cost
from ledgermill.scratch import materialize
from ledgermill.session import get_shuffle_partitions

# One or more paths or glob patterns.
StrOrSequence = str | Sequence[str]
HTML_PATTERNS = ("*.htm", "*.html")

# Directory levels that are listed one at a time and repartitioned; deeper levels are listed by their parent's task.
FAN_OUT_LEVELS = 2
ROWS_PER_BATCH = 10_000
ROWS_PER_PAGE = 100_000
BYTES_PER_BATCH = 32 << 20
# Target bytes read per task, and the estimated cost of opening a file, in bytes.
BYTES_PER_TASK = 128 << 20
OPENING_BYTES = 256 << 10

# A null `file_bytes` marks a path whose metadata has not been fetched yet.
_LISTING = pa.schema(
    {
        "place": pa.int64(),
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "file_bytes": pa.int64(),
    }
)


def _get_uri_origin(path: str) -> str:
    """Return the `scheme://authority` prefix of a path, or an empty string if it has none."""
    return re.match(r"\w+://[^/]*|file:|", path).group()


class FileSystemCache(dict):
    """Per-task cache of file system connections, keyed by URI origin."""

    def __missing__(self, origin: str) -> tuple[fs.FileSystem, str]:
        uri = re.sub(r"^s3[an]:", "s3:", origin) if "//" in origin else "file://"
        system, root = fs.FileSystem.from_uri(f"{uri}/")
        return self.setdefault(origin, (system, root.rstrip("/")))

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a path to its file system and the path within it, without URL-decoding."""
        origin = _get_uri_origin(path)
        system, root = self[origin]
        return system, root + path.removeprefix(origin)


def _as_list(names: StrOrSequence) -> list[str]:
    return [
        str(name) for name in (names if isinstance(names, (list, tuple)) else [names])
    ]


def qualify_paths(spark: SparkSession, paths: StrOrSequence) -> list[str]:
    """Qualify paths so they resolve identically on every node. Paths without a scheme resolve as they do in Spark."""
    working_dir = Location(spark, ".").working_folder().removeprefix("file:")

    def get_prefix(path: str) -> str:
        return (
            ""
            if _get_uri_origin(path)
            else (
                _get_uri_origin(working_dir)
                if path.startswith("/")
                else f"{working_dir}/"
            )
        )

    return [get_prefix(path) + path.rstrip("/") for path in _as_list(paths)]


def _is_broken_or_cyclic_link(link: Path) -> bool:
    """Return whether a symlink is broken, points to itself, or points to one of its ancestor directories."""
    return not link.exists() or link.is_dir() and any(map(link.samefile, link.parents))


def _iter_local_entries(
    folder: str, recursive: bool
) -> Iterator[tuple[str, bool, None]]:
    """Yield `(path, is_file, None)` for each entry of a local directory, in OS order and without fetching metadata."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_symlink() and _is_broken_or_cyclic_link(Path(entry.path)):
                continue
            if recursive and entry.is_dir():
                yield from _iter_local_entries(entry.path, recursive)
            elif entry.is_dir() or entry.is_file():
                yield entry.path, entry.is_file(), None


def _iter_remote_entries(
    system: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[tuple[str, bool, fs.FileInfo]]:
    """Yield remote directory entries. Arrow has no pagination, so this loads a directory at a time, never a full tree."""
    for info in system.get_file_info(fs.FileSelector(folder)):
        if recursive and not info.is_file:
            yield from _iter_remote_entries(system, info.path, recursive)
        else:
            yield info.path, info.is_file, info


def _matches_any_pattern(name: str, patterns: Sequence[str]) -> bool:
    return any(fnmatchcase(name, pattern) for pattern in patterns)


def _get_file_metadata(info: fs.FileInfo | None) -> dict:
    return (
        {"modified_at": info.mtime, "file_bytes": info.size}
        if info and info.is_file
        else {}
    )


def _list_path(
    fs_cache: FileSystemCache, row: dict, patterns: Sequence[str], recursive: bool
) -> Iterator[dict]:
    """Yield listing rows for a directory's contents, or for the path itself if it is a file."""
    system, fs_path = fs_cache.locate(row["path"])
    if metadata := _get_file_metadata(system.get_file_info(fs_path)):
        yield row | metadata
        return
    iter_entries = (
        _iter_local_entries
        if isinstance(system, fs.LocalFileSystem)
        else partial(_iter_remote_entries, system)
    )
    for path, is_file, info in iter_entries(fs_path, recursive):
        if not is_file or _matches_any_pattern(path.rpartition("/")[2], patterns):
            yield {
                **row,
                "path": row["path"] + path.removeprefix(fs_path),
                **_get_file_metadata(info),
            }


def list_level(
    batches: Iterator[pa.RecordBatch], patterns: Sequence[str], recursive: bool = False
) -> Iterator[pa.RecordBatch]:
    """Run one `list_files` pass on a partition: resolve rows that lack metadata and yield the listing in batches."""
    fs_cache = FileSystemCache()
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in (
            _list_path(fs_cache, row, patterns, recursive)
            if row.get("file_bytes") is None
            else [row]
        )
    )
    for rows in batched(entries, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _LISTING)


def _read_file_contents(batches: Iterator[pa.RecordBatch]):
    fs_cache = FileSystemCache()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_read, path in enumerate(batch["path"].to_pylist(), 1):
            system, fs_path = fs_cache.locate(path)
            with system.open_input_file(fs_path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_PER_BATCH or num_read == batch.num_rows:
                yield batch[num_read - len(contents) : num_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def with_file_contents(listing: DataFrame) -> DataFrame:
    """Add a `content` column with the full contents of each `path`, read by the task that processes the row."""
    return listing.mapInArrow(
        _read_file_contents, f"{listing.schema.toDDL()}, content binary"
    )


def _resolve_remote_dir(spark: SparkSession, path: str) -> Location | None:
    """Return the path's `Location` if it is a remote directory Spark can access, or None to fall back to Arrow."""
    try:
        is_remote = _get_uri_origin(path) and not path.startswith("file:")
        return (
            folder
            if is_remote and (folder := Location(spark, path)).is_folder()
            else None
        )
    except Py4JJavaError:
        return None


def _iter_seed_rows(
    spark: SparkSession, paths: StrOrSequence, patterns: Sequence[str]
) -> Iterator[dict]:
    """Yield the initial listing rows. Remote directories are listed here because only Spark's connectors paginate."""
    for path_index, path in enumerate(qualify_paths(spark, paths)):
        if not (folder := _resolve_remote_dir(spark, path)):
            yield {"place": path_index, "path": path}
            continue
        for name, size, modified_at in folder.children():
            if size is None or _matches_any_pattern(name, patterns):
                yield {
                    "place": path_index,
                    "path": f"{path}/{name}",
                    "modified_at": modified_at,
                    "file_bytes": size,
                }


def _build_paged_listing(spark: SparkSession, rows: Iterator[dict]) -> DataFrame:
    """Build a DataFrame from listing rows, materializing each full page to shared storage before fetching the next."""

    def page_to_df(page: Sequence[dict]) -> DataFrame:
        df = spark.createDataFrame(pa.Table.from_pylist(page, _LISTING))
        return materialize(df) if len(page) == ROWS_PER_PAGE else df

    return reduce(
        DataFrame.union, map(page_to_df, batched(rows, ROWS_PER_PAGE)), page_to_df([])
    )


def list_files(
    spark: SparkSession, paths: StrOrSequence, pattern: StrOrSequence = "*"
) -> DataFrame:
    """List each given file, plus each file under a given directory that matches the case-sensitive glob `pattern`.

    Returns `path`, `modified_at`, `file_bytes` and `place` (the index into `paths`). A missing path fails the job.
    """
    patterns = _as_list(pattern)
    listing = _build_paged_listing(spark, _iter_seed_rows(spark, paths, patterns))
    # The final pass only fetches metadata for the paths found by the preceding recursive pass.
    for level in range(FAN_OUT_LEVELS + 2):
        list_fn = partial(
            list_level, patterns=patterns, recursive=level >= FAN_OUT_LEVELS
        )
        listing = listing.repartition(get_shuffle_partitions(spark), "path").mapInArrow(
            list_fn, from_arrow_schema(_LISTING)
        )
    return listing


def spread_for_reading(
    listing: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition paths to balance the bytes read per task. Without `file_bytes`, all files are weighted equally."""
    size = col("file_bytes") if "file_bytes" in listing.columns else lit(0)
    return repartition_by_cost(
        materialize(listing), "path", size + OPENING_BYTES, bytes_per_task
    )


def read_files(listing: DataFrame) -> DataFrame:
    """Add the `file_name` and full `content` of each `path`. The listing is evaluated once, eagerly."""
    return with_file_contents(spread_for_reading(listing)).withColumn(
        "file_name", base_name(col("path"))
    )


def list_filings(
    spark: SparkSession, paths: StrOrSequence, pattern: StrOrSequence = "*.pdf"
) -> DataFrame:
    """List a run's input files, numbered in `paths` order and then by path, with `file_bytes` instead of `content`."""
    numbered_df = with_row_number(
        materialize(list_files(spark, paths, pattern)), ["place", "path"], "filing_id"
    )
    return materialize(
        numbered_df.select("filing_id", "path", "modified_at", "file_bytes")
    )


def read_filings(
    spark: SparkSession, paths: StrOrSequence, pattern: StrOrSequence = "*.pdf"
) -> DataFrame:
    """Read the files from `list_filings`, with their contents, in the `raw_filings` schema."""
    return read_files(list_filings(spark, paths, pattern)).select(
        "filing_id", "path", "content", "modified_at"
    )


def scan_filings(
    spark: SparkSession, paths: StrOrSequence, pattern: StrOrSequence = "*.pdf"
) -> DataFrame:
    """Inventory a landing directory: each file's size, checksum, and whether it starts with the PDF magic bytes."""
    return read_files(list_files(spark, paths, pattern)).select(
        "path",
        "file_name",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        startswith("content", lit(b"%PDF-")).alias("is_pdf"),
    )


def _decode_utf8_files(files: DataFrame) -> DataFrame:
    text = col("content").cast("string")
    return files.select(
        "path",
        "file_name",
        col("modified_at").alias("received_at"),
        is_valid_utf8(text).alias("valid_utf8"),
        regexp_replace(try_validate_utf8(text), r"\r\n?", "\n").alias("html"),
    )


def scan_html(
    spark: SparkSession, paths: StrOrSequence, pattern: StrOrSequence = HTML_PATTERNS
) -> DataFrame:
    """Read each file as a single string with LF line endings. Invalid UTF-8 is flagged, never repaired."""
    return _decode_utf8_files(read_files(list_files(spark, paths, pattern)))


def read_html_filings(
    spark: SparkSession, paths: StrOrSequence, pattern: StrOrSequence = HTML_PATTERNS
) -> DataFrame:
    """Like `scan_html`, but deduplicate by file name and read only the last listed file."""
    by_name = list_files(spark, paths, pattern).groupBy(base_name(col("path")))
    deduped_df = by_name.agg(F.max(struct(*_LISTING.names)).alias("file")).select(
        "file.*"
    )
    return _decode_utf8_files(read_files(deduped_df))
