import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import reverse, xxhash64
from tokenizers import Tokenizer

from ledgermill.llm import jobs
from ledgermill.llm.encoding import Encoder, resolve_tokenizer_path
from ledgermill.llm.token_files import (
    from_planes,
    read_chunk_index,
    read_token_range,
    read_token_store,
    to_planes,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(resolve_tokenizer_path(jobs.WORD_BPE_FILE))


def build_expected_layout(rows: list[tuple], end_id: int) -> list[tuple]:
    """Return the ID, start offset, token count and token bytes of each document, in input order."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.WORD_BPE_FILE)))
    start = 0
    documents = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        documents.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return documents


@given(st.lists(st.integers(0, 2**32 - 1), max_size=30), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    planes = to_planes(
        np.array(ids, np.uint32), max(ids, default=0).bit_length(), plane_bits
    )
    assert from_planes(planes, len(ids), plane_bits).tolist() == ids


def test_to_planes_matches_known_values():
    assert to_planes(np.array([0x0102, 0x0304]), 16, 8) == [b"\x02\x04", b"\x01\x03"]
    assert to_planes(np.array([1, 2, 3]), 2, 1) == [
        bytes([0b10100000]),
        bytes([0b01100000]),
    ]


@pytest.mark.parametrize(
    ("plane_bits", "chunk_tokens", "end_id"), [(8, 1000, 1), (1, 37, 2**32 - 1)]
)
def test_store_round_trip_with_edge_case_rows(
    spark, encoder, tmp_path, plane_bits, chunk_tokens, end_id
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, prose(0, 20_000)),
    ]
    rows += [(doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(22, 200)]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark,
            [text for _, text in rows[::-1]],
            [doc_id for doc_id, _ in rows[::-1]],
        )
    )
    write_token_store(docs_df, str(tmp_path), encoder, end_id, chunk_tokens, plane_bits)
    expected = build_expected_layout(rows, end_id)
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected)

    stream = b"".join(ids for *_, ids in expected)
    range_rows = sorted(
        read_token_range(spark, str(tmp_path), 45, len(stream) // 4 - 3000).collect()
    )
    assert b"".join(row.ids for row in range_rows) == stream[4 * 45 : -4 * 3000]

    index = sorted(read_chunk_index(spark, str(tmp_path)).collect())
    assert len({entry.segment for entry in index}) > 1
    for entry, next_entry in zip(index, index[1:]):
        assert entry.first_token + entry.n_tokens == next_entry.first_token
        assert entry.n_tokens == chunk_tokens or entry.segment != next_entry.segment
    last_entry = index[-1]
    frames = pq.read_table(tmp_path / "chunks" / last_entry.file)["planes"][
        last_entry.chunk_no
    ].as_py()
    assert [
        len(frame) for frame in frames
    ] == last_entry.plane_sizes and last_entry.last_doc_id == 199
    assert (
        from_planes(
            list(map(zstandard.decompress, frames)), last_entry.n_tokens, plane_bits
        ).tobytes()
        == stream[4 * last_entry.first_token :]
    )


def test_rejects_overwrites_and_corrupt_or_incomplete_stores(spark, encoder, tmp_path):
    valid_path = str(tmp_path / "good")
    corrupt_path = str(tmp_path / "bad")
    write_token_store(make_corpus_df(spark, ["some text"]), valid_path, encoder, 1)
    assert read_token_range(spark, valid_path, 50, 60).collect() == []
    with pytest.raises(AnalysisException):
        write_token_store(make_corpus_df(spark, ["other text"]), valid_path, encoder, 1)
    spark.read.parquet(f"{valid_path}/chunks").withColumn(
        "planes", reverse("planes")
    ).write.parquet(f"{corrupt_path}/chunks")
    with pytest.raises(AnalysisException):
        read_token_store(spark, corrupt_path)
    read_chunk_index(spark, valid_path).write.parquet(f"{corrupt_path}/index")
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, corrupt_path).collect()


def test_empty_table(spark, encoder, tmp_path):
    write_token_store(make_corpus_df(spark, []), str(tmp_path), encoder, 1)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_job_digests(spark):
    data_dir = get_sample_data_dir("sf0.001")
    digests_df = jobs.stored_token_digests(spark, data_dir)
    assert digests_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_same_rows(
        digests_df,
        [
            (*row[:3], zlib.crc32(row[3]))
            for row in build_expected_layout(
                sorted(load_sample_texts(data_dir).items()), 1
            )
        ],
    )


def test_duplicate_ids_are_ordered_by_text_hash(spark, encoder, tmp_path):
    docs_df = make_corpus_df(
        spark, [prose(seed, 3 + seed) for seed in range(12)], [7] * 12
    )
    write_token_store(docs_df, str(tmp_path), encoder, 1)
    sorted_rows = docs_df.orderBy(xxhash64("text")).select("doc_id", "text").collect()
    assert_same_rows(
        read_token_store(spark, str(tmp_path)), build_expected_layout(sorted_rows, 1)
    )
