from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgermill.filesystem import Location
from ledgermill.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_dir,
)
from ledgermill.sinks.partitioned import PartitionedTable
from ledgermill.sinks.store import ConcurrentWriteError, TableStore
from tests.support import assert_same_rows, collect_rows


def test_failed_transaction_publishes_nothing(spark, store):
    store.publish("a", spark.range(1))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace_all(
            {
                "a": spark.range(2),
                "b": spark.range(1).select(raise_error("stop").cast("int")),
            }
        )
    assert store.current().number == 1 and "b" not in store.current()
    assert store.current().read("a").count() == 1


def test_readers_have_snapshot_isolation(spark, store):
    snapshot_df = store.publish("a", spark.range(1))
    store.publish("a", spark.range(2))
    assert (snapshot_df.count(), store.current().read("a").count()) == (1, 2)


def test_concurrent_write_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.replace("a", spark.range(1))
        store.publish("a", spark.range(2))
    assert store.current().read("a").count() == 2


def test_rename_does_not_overwrite_target_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    for name in ("first", "second"):
        (tmp_path / name).write_text(name)
    monkeypatch.setattr(Location, "exists", lambda location: False)
    first, second, target = (
        Location(spark, str(tmp_path / name)) for name in ("first", "second", "target")
    )
    assert (first.rename_to(target), second.rename_to(target), target.read_text()) == (
        True,
        False,
        "first",
    )


def test_glob_characters_in_store_path_are_treated_literally(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out[1]{a,b}*"))
    store.publish("a", spark.range(2))
    assert store.current().read("a").count() == 2


def test_append_does_not_rewrite_existing_data(spark, store):
    for version in range(1, 4):
        with store.transaction() as txn:
            txn.append("a", spark.range(version, version + 1, numPartitions=1))
        assert store.current().number == version
    assert store.current().paths("a")[:2] == store.version(2).paths("a")
    assert_same_rows(store.current().read("a"), spark.range(1, 4))


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    for num_rows in (1, 2, 3):
        store.publish("a", spark.range(num_rows))
    TableStore(spark, f"{store.root}/nested").publish("b", spark.range(1))
    assert store.unused_folders() == store.version(1).paths("a")
    assert [Path(path).is_dir() for path in store.unused_folders(keep_versions=1)] == [
        True,
        True,
    ]


def test_upserts_and_deletes_rewrite_only_affected_partitions_as_plain_parquet(
    spark, store
):
    prices_table, expected = PartitionedTable("prices", ("item",), "ascii(item)"), {}
    batches = (
        {},
        {"a": 1, "ab": 9, "b": 2, "z": 7},
        {"a": None, "c": 3},
        {"b": 4, "c": None, "d": None},
        {"a": 5},
    )
    for changes in batches:
        changes_df = spark.createDataFrame(
            changes.items(), "item string, price int"
        ).coalesce(1)
        with store.transaction() as txn:
            prices_table.upsert(txn, changes_df.dropna(), replacing=changes_df)
        expected |= changes
        assert_same_rows(
            prices_table.read(store.current()),
            [pair for pair in expected.items() if pair[1]],
        )
    paths = store.current().paths("prices")
    assert sum(pq.read_table(path).num_rows for path in paths) == 4
    assert len({*paths} & {*store.version(2).paths("prices")}) == 1
    assert not any(
        path.startswith(tuple(store.unused_folders(keep_versions=1))) for path in paths
    )
    assert sorted(
        collect_rows(prices_table.read(store.current(), near=changes_df))
    ) == [("a", 5), ("ab", 9)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = materialize_all(spark.range(1), spark.range(2))
    exists = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (unscoped_df, *scoped_dfs)
    ]
    assert exists == [True, False, False]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
