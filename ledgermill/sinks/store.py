"""A versioned table store with atomic multi-table commits.

Spark commits each write independently, so a job that fails between two writes would leave tables from different
runs side by side. Here every write goes to a new directory, and a small manifest, written last, lists the
current directories:

    <root>/<table>/<version>-<token>/part-*
    <root>/_versions/<version>.json

Nothing is overwritten or deleted, so readers get snapshot isolation for as long as they run. The store supports
one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.filesystem import Location, literal_path
from ledgermill.scratch import new_folder
from ledgermill.session import run_concurrently

_DATA_DIR_PATTERN = re.compile(r"([0-9]{10})-[0-9a-f]{12}")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the store first. None of this transaction's writes became visible.

    On object stores without an atomic rename-if-absent, such as S3, simultaneous commits are not detected.
    """


class Version:
    """The tables as of one commit, and the `progress` of the streams that write to them."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, tables: dict, progress: dict
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.progress = progress

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the table's data directories, for tools that read the files directly."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table named {name}.")
        return [f"{self.root}/{folder}" for folder in self.tables[name]["folders"]]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str, paths: list[str] | None = None) -> DataFrame:
        """Read the table, or a subset of its `paths`, using the schema it was written with."""
        paths = list(map(literal_path, self.paths(name) if paths is None else paths))
        return self.spark.read.load(
            paths, self.tables[name]["format"], self.schema(name)
        )


class Transaction(Version):
    """The next, uncommitted version. It reads its own writes, which other readers cannot see until commit."""

    def new_folder(self, name: str) -> str:
        """Return a unique data directory path for the table, relative to the root."""
        return f"{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"

    def register(
        self, name: str, schema: StructType, folders: list[str], **layout
    ) -> None:
        """Register the already written `folders` as the table's full contents. `layout` is stored as reader metadata."""
        self.tables[name] = {
            "format": "parquet",
            "schema": schema.jsonValue(),
            "folders": folders,
            **layout,
        }

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options
    ) -> None:
        """Overwrite the table with `df`. `options` are passed to `DataFrameWriter.save`."""
        self.register(
            name,
            df.schema,
            [self._write(name, df, file_format, **options)],
            format=file_format,
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a Parquet table, creating it if needed."""
        if name in self:
            self.tables[name]["folders"].append(self._write(name, df, "parquet"))
        else:
            self.replace(name, df)

    def forget(self, name: str) -> None:
        """Drop a table from this version without deleting its files."""
        self.tables.pop(name, None)

    def replace_all(self, dfs: dict[str, DataFrame], **options) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.replace, name, df, **options) for name, df in dfs.items()],
        )

    def append_all(self, dfs: dict[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.append, name, df) for name, df in dfs.items()]
        )

    def _write(self, name: str, df: DataFrame, file_format: str, **options) -> str:
        folder = self.new_folder(name)
        df.write.save(f"{self.root}/{folder}", file_format, **options)
        return folder


class TableStore:
    """A versioned table store at `root`, which defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "output")

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        # Version numbers are contiguous, so an exponential search finds the latest in O(log n) probes.
        upper = 1
        while self._manifest(upper).exists():
            upper *= 2
        latest = (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._manifest(n).exists(),
            )
            - 1
        )
        return (
            self.version(latest)
            if latest
            else Version(self.spark, self.root, 0, {}, {})
        )

    def version(self, number: int) -> Version:
        return Version(
            self.spark,
            self.root,
            number,
            **json.loads(self._manifest(number).read_text()),
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction whose writes are committed atomically if the block exits without an error."""
        base = self.current()
        txn = Transaction(
            self.spark,
            self.root,
            base.number + 1,
            deepcopy(base.tables),
            dict(base.progress),
        )
        yield txn
        if (txn.tables, txn.progress) == (base.tables, base.progress):
            return
        temp_manifest = Location(
            self.spark, f"{self.root}/_versions/.{uuid.uuid4().hex}"
        )
        temp_manifest.write_text(
            json.dumps({"tables": txn.tables, "progress": txn.progress})
        )
        if not temp_manifest.rename_to(self._manifest(txn.number)):
            raise ConcurrentWriteError(
                f"Version {txn.number} of {self.root} exists already."
            )

    def publish(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite one Parquet table in its own transaction and read it back."""
        with self.transaction() as txn:
            txn.replace(name, df, **options)
        return txn.read(name)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories not referenced by the latest `keep_versions` versions, for retention cleanup."""
        latest = self.current()
        retained = [
            self.version(number)
            for number in range(
                max(latest.number - keep_versions, 0) + 1, latest.number
            )
        ]
        referenced = {
            path
            for version in (*retained, latest)
            for name in version.tables
            for path in version.paths(name)
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        return sorted(
            set(self._data_folders(self.root, latest.number))
            - referenced
            - referenced_parents
        )

    def _data_folders(self, parent: str, max_version: int) -> Iterator[str]:
        """Yield this store's data directories up to `max_version`, skipping any nested stores."""
        names = Location(self.spark, parent).child_names(folders_only=True)
        if parent != self.root and "_versions" in names:
            return
        for name in names:
            if match := _DATA_DIR_PATTERN.fullmatch(name):
                if int(match[1]) <= max_version:
                    yield f"{parent}/{name}"
            elif not name.startswith("_"):
                yield from self._data_folders(f"{parent}/{name}", max_version)

    def _manifest(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{number:010d}.json")
