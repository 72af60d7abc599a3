"""Copy-on-write result tables that are updated by rewriting only the affected partitions.

The files contain exactly the current rows, so a read is a plain Parquet scan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod

from ledgermill.filesystem import Location
from ledgermill.session import get_shuffle_partitions
from ledgermill.sinks.store import Transaction, Version

PARTITION = "part"
# Number of table partitions per shuffle partition of the session that first writes the table.
PARTITIONS_PER_TASK = 4
# Ids increase over time, so colocating contiguous id ranges limits a batch of new rows to a few partitions.
ID_RANGE_BITS = 12


def id_run(column: str) -> str:
    return f"shiftright({column}, {ID_RANGE_BITS})"


def _parse_partition_number(path: str) -> int:
    return int(path.rpartition("=")[2])


@dataclass(frozen=True)
class PartitionedTable:
    """A table with primary key `keys`, partitioned by the integer expression `locality` modulo the partition count."""

    name: str
    keys: tuple[str, ...]
    locality: str

    def _count(self, version: Version) -> int:
        initial_count = PARTITIONS_PER_TASK * get_shuffle_partitions(version.spark)
        return (
            version.tables[self.name]["partitions"]
            if self.name in version
            else initial_count
        )

    def _partition(self, version: Version) -> Column:
        return pmod(expr(self.locality), lit(self._count(version)))

    def _paths_near(self, version: Version, df: DataFrame) -> list[str]:
        partition_numbers = {
            number
            for (number,) in df.select(self._partition(version)).distinct().collect()
        }
        return [
            path
            for path in version.paths(self.name)
            if _parse_partition_number(path) in partition_numbers
        ]

    def read(self, version: Version, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of `near` map to."""
        return version.read(
            self.name, None if near is None else self._paths_near(version, near)
        )

    def upsert(
        self, txn: Transaction, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, or replace all rows matching `replacing`, which must include every key in `df`.

        The operation is idempotent. Both DataFrames are read several times, so they should be materialized.
        """
        replacing = df if replacing is None else replacing
        num_partitions = self._count(txn)
        unchanged_paths = []
        if self.name in txn:
            affected_paths = self._paths_near(txn, replacing)
            unchanged_paths = sorted(
                path.removeprefix(f"{txn.root}/")
                for path in {*txn.paths(self.name)} - {*affected_paths}
            )
            df = df.unionByName(
                txn.read(self.name, affected_paths).join(
                    replacing, list(self.keys), "left_anti"
                )
            )
        folder = txn.new_folder(self.name)
        partitioned_df = df.withColumn(PARTITION, self._partition(txn))
        partitioned_df.hint("rebalance", PARTITION).write.parquet(
            f"{txn.root}/{folder}", partitionBy=PARTITION
        )
        written_partitions = Location(txn.spark, f"{txn.root}/{folder}").child_names(
            folders_only=True
        )
        txn.register(
            self.name,
            df.schema,
            [*unchanged_paths, *(f"{folder}/{name}" for name in written_partitions)],
            partitions=num_partitions,
        )
