"""Tests for file listing, file reading and the CLI. All files are synthetic; some deliberately have invalid bytes."""

import hashlib
import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgermill.cli import main
from ledgermill.sources import files as sources
from ledgermill.sources.files import (
    list_files,
    list_level,
    read_filings,
    scan_filings,
    scan_html,
    spread_for_reading,
)
from tests.support import assert_same_rows, collect_rows


def write_test_files(base_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_scan_includes_all_matching_files(spark, tmp_path, scheme):
    pdfs = {
        "empty.pdf": b"",
        "_a.pdf": b"%PDF-1",
        ".hid/.b.pdf": b"x",
        "1/2/3/4/é 100%20+[1]:*.pdf": b"%PDF-\x00\xff",
    }
    input_dir = write_test_files(
        tmp_path, pdfs | {"c.PDF": b"", "d.pdf.gz": b"", "folder.pdf/e.txt": b""}
    )
    expected = [
        (
            f"{scheme}{input_dir}/{name}",
            Path(name).name,
            len(data),
            hashlib.sha256(data).hexdigest(),
            data[:5] == b"%PDF-",
        )
        for name, data in pdfs.items()
    ]
    assert_same_rows(scan_filings(spark, f"{scheme}{input_dir}/"), expected)


def test_read_filings_preserves_input_path_order(spark, tmp_path):
    write_test_files(
        tmp_path, {"z[1].txt": b"1", "more/b.pdf": b"3", "more/a.pdf": b"2"}
    )
    filings_df = read_filings(
        spark,
        [
            tmp_path / "z[1].txt",
            os.path.relpath(tmp_path / "more"),
            tmp_path / "z[1].txt",
        ],
    )
    assert_same_rows(
        filings_df.select("filing_id", "content"),
        [(1, b"1"), (2, b"2"), (3, b"3"), (4, b"1")],
    )


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        scan_filings(spark, str(tmp_path / "missing")).collect()


def make_listing_batches(path: str) -> list[pa.RecordBatch]:
    return [pa.record_batch({"place": [0], "path": [path]})]


def test_lists_large_flat_directory_in_bounded_memory(spark, tmp_path, monkeypatch):
    names = [f"{'_.a'[index % 3]}{index}.pdf" for index in range(30_000)]
    for name in names:
        (tmp_path / name).touch()
    rows = (
        list_files(spark, str(tmp_path), "*.pdf")
        .select("path", "file_bytes", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (f"{tmp_path}/{name}", 0) for name in names
    )
    assert len({row[2] for row in rows}) > 1

    # Disable Arrow's listing: it allocates outside the Python heap, where tracemalloc cannot measure it.
    monkeypatch.setattr(fs, "FileSelector", None)
    monkeypatch.setattr(sources, "ROWS_PER_BATCH", 100)
    next(list_level(make_listing_batches(str(tmp_path)), ["*.pdf"]))
    tracemalloc.start()
    row_count = sum(
        batch.num_rows
        for batch in list_level(make_listing_batches(str(tmp_path)), ["*.pdf"])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row_count == len(names) and peak_bytes < 10 * len(names)


def test_listing_follows_symlinks_and_skips_non_regular_files(spark, tmp_path):
    write_test_files(tmp_path, {"elsewhere/a.pdf": b"abc", "in/b.pdf": b""})
    (tmp_path / "in/folder").symlink_to(tmp_path / "elsewhere")
    (tmp_path / "in/broken.pdf").symlink_to(tmp_path / "missing")
    os.mkfifo(tmp_path / "in/pipe.pdf")
    listing_df = list_files(spark, f"{tmp_path}/in", "*.pdf").select(
        "path", "file_bytes"
    )
    assert_same_rows(
        listing_df, [(f"{tmp_path}/in/folder/a.pdf", 3), (f"{tmp_path}/in/b.pdf", 0)]
    )


def test_symlink_cycles_do_not_duplicate_files(spark, tmp_path):
    input_dir = write_test_files(tmp_path, {"a.pdf": b"", "1/2/3/b.pdf": b""})
    for link, target in {
        "here": ".",
        "1/2/3/up": "../..",
        "itself.pdf": "itself.pdf",
    }.items():
        (tmp_path / link).symlink_to(target)
    listing_df = list_files(spark, input_dir, "*.pdf").select("path")
    assert_same_rows(
        listing_df, [(f"{input_dir}/a.pdf",), (f"{input_dir}/1/2/3/b.pdf",)]
    )


def test_flat_remote_directory_listing_is_materialized_in_pages(
    spark, tmp_path, monkeypatch
):
    """Simulate a remote store with a ViewFS mount, which only Spark's connectors can open."""
    files = {f"{'_.a'[size % 3]}{size} é%20[1].pdf": b"x" * size for size in range(25)}
    input_dir = write_test_files(tmp_path, files | {"other.txt": b""})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./in", f"file://{input_dir}"
    )
    page_sizes = []
    original_materialize = sources.materialize
    monkeypatch.setattr(sources, "ROWS_PER_PAGE", 10)
    monkeypatch.setattr(
        sources,
        "materialize",
        lambda df: page_sizes.append(df.count()) or original_materialize(df),
    )
    listing_df = list_files(spark, "viewfs://landing/in", "*.pdf").select(
        "path", "file_bytes"
    )
    assert_same_rows(
        listing_df,
        [
            (f"viewfs://landing/in/{name}", len(content))
            for name, content in files.items()
        ],
    )
    assert (
        page_sizes == [10, 10]
        and sources._resolve_remote_dir(spark, "unknown://landing/in") is None
    )


def test_lists_remote_store_by_directory_with_file_sizes(tmp_path, monkeypatch):
    """Simulate a bucket with a local directory."""
    fake_fs = fs.SubTreeFileSystem(
        write_test_files(tmp_path, {"b/in/_a.pdf": b"", "b/in/1/2/c.pdf": b"c"}),
        fs.LocalFileSystem(),
    )
    monkeypatch.setattr(
        sources.FileSystemCache, "__missing__", lambda cache, origin: (fake_fs, "b")
    )

    def list_sizes(recursive: bool) -> dict:
        (batch,) = list_level(make_listing_batches("s3://b/in"), ["*.pdf"], recursive)
        return {row["path"]: row["file_bytes"] for row in batch.to_pylist()}

    assert list_sizes(recursive=False) == {"s3://b/in/_a.pdf": 0, "s3://b/in/1": None}
    assert list_sizes(recursive=True) == {
        "s3://b/in/_a.pdf": 0,
        "s3://b/in/1/2/c.pdf": 1,
    }


def test_read_partitions_are_balanced_by_bytes(spark):
    max_file_bytes, target_bytes = 40 << 20, 100 << 20
    listing_df = spark.range(5000).selectExpr(
        "string(id) AS path", f"if(id % 100 = 0, {max_file_bytes}, id) AS file_bytes"
    )
    by_partition = spread_for_reading(listing_df, target_bytes).groupBy(
        spark_partition_id()
    )
    counts, sizes = zip(
        *(
            row[1:]
            for row in by_partition.agg(F.count("*"), F.sum("file_bytes")).collect()
        )
    )
    costs = [size + count * sources.OPENING_BYTES for count, size in zip(counts, sizes)]
    assert sum(counts) == 5000 and len(costs) == -(-sum(costs) // target_bytes)
    assert all(
        abs(cost - sum(costs) / len(costs)) <= max_file_bytes + sources.OPENING_BYTES
        for cost in costs
    )


def test_keeps_last_html_file_per_name_and_partitions_by_its_size(
    spark, tmp_path, monkeypatch
):
    input_dir = write_test_files(
        tmp_path, {"1/a.htm": b"replaced", "2/a.htm": b"last", "1/b.htm": b""}
    )
    captured_dfs = []
    monkeypatch.setattr(
        sources,
        "spread_for_reading",
        lambda df: captured_dfs.append(df) or spread_for_reading(df),
    )
    html_df = sources.read_html_filings(spark, input_dir).select("file_name", "html")
    assert_same_rows(html_df, [("a.htm", "last"), ("b.htm", "")])
    assert_same_rows(captured_dfs[0].select("file_bytes"), [(4,), (0,)])


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert scan_filings(spark, str(tmp_path)).collect() == []


def test_html_is_decoded_as_strict_utf8(spark, tmp_path):
    files = {
        "a.htm": b"\xef\xbb\xbf1\r\n2\r3\n",
        "b.html": b"",
        "bad.htm": b"a\xff",
        "half.htm": b"\xed\xa0\x80",
    }
    html_df = scan_html(
        spark, write_test_files(tmp_path, files | {"c.HTM": b""})
    ).select("file_name", "valid_utf8", "html")
    valid_rows = [("a.htm", True, "\ufeff1\n2\n3\n"), ("b.html", True, "")]
    assert_same_rows(
        html_df, [*valid_rows, ("bad.htm", False, None), ("half.htm", False, None)]
    )


def test_cli_loads_pdfs_and_generates_report(tmp_path, store, capsys):
    template = b"%%PDF-1.4 (Company name: Oak) (Fiscal year: %d) (Document type: 10-K) (Revenue: %d)"
    input_dir = write_test_files(
        tmp_path / "in",
        {"a.pdf": template % (2020, 8), "b.pdf": template % (2021, 9), "c.pdf": b""},
    )
    main(["load-pdfs", input_dir, "--output", store.root, "--drop-failed"])
    assert "2 loaded, 0 quarantined" in capsys.readouterr().out
    main(["report", store.root])
    assert ["2021", "Oak", "12.50"] in [
        line.split() for line in capsys.readouterr().out.splitlines()
    ]
    main(["job", "companies_overview", store.root, "--output", store.root])
    assert collect_rows(store.current().read("results/companies_overview")) == [
        ("Oak", 2, "2020", "2021")
    ]


def test_cli_loads_html_into_tables(tmp_path, store):
    template = b"<p><ix:nonNumeric name=n>%s</p><p><ix:nonNumeric name=y>2020</p><ix:nonNumeric name=t>10-K"
    concept_map = (
        b"name,field,priority\nn,company_name,1\ny,fiscal_year,1\nt,document_type,1"
    )
    input_dir = write_test_files(
        tmp_path,
        {
            "1/a.htm": template % b"Old",
            "2/a.htm": template % b"New",
            "map.csv": concept_map,
        },
    )
    main(
        [
            "load-html",
            input_dir,
            "--concept-map",
            f"{input_dir}/map.csv",
            "--output",
            store.root,
        ]
    )
    assert collect_rows(store.current().read("gold_documents").drop("created_at")) == [
        (1, "New", "2020", "10-K")
    ]
