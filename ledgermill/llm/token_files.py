"""A compact store of token ids for training, using bit- or byte-plane shuffling, zstandard and a chunk index.

The ids of all documents, each followed by an end id, form one stream in ascending `doc_id` order. Each task writes
one *segment* of the stream as fixed-size *chunks*; only a segment's last chunk may be shorter. A chunk is transposed
into planes, the first holding the lowest byte or bit of every id, and each plane is one zstandard frame. High-order
planes have low entropy, so they compress far better separately than interleaved.

A store is a directory of two Parquet tables, which Spark can commit on any file system:

- `chunks`, with Parquet compression disabled: `segment`, `chunk_no`, `first_token` within the segment, `n_tokens`,
  `plane_bits`, `planes`, the `crc32` of the ids, and the `documents` that overlap the chunk.
- `index`, written last: each chunk's `file`, `first_token` in the whole stream, `n_tokens`, `plane_sizes`, `crc32`,
  `first_doc_id` and `last_doc_id`.
"""

import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    reduce,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.batches import Batches, to_binary_array, lengths_to_offsets
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.encoding import Encoder
from ledgermill.operators.skew import lookup_join

TOKEN_ID_DTYPE = np.dtype("<u4")
DOCUMENT_STRUCT = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        "chunk_no": pa.int32(),
        "first_token": pa.int64(),
        "n_tokens": pa.int32(),
        "plane_bits": pa.int32(),
        "planes": pa.list_(pa.binary()),
        "crc32": pa.int64(),
        "documents": pa.list_(DOCUMENT_STRUCT),
    }
)
# Readers hold one row group in memory at a time.
ROW_GROUP_BYTES = 8 << 20


def to_planes(ids: np.ndarray, id_bits: int, plane_bits: int) -> list[bytes]:
    """Transpose ids of `id_bits` bits into planes of 1 or 8 bits per id, least significant first."""
    planes = [
        (ids >> shift).astype(np.uint8) for shift in range(0, id_bits, plane_bits)
    ]
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in planes
    ]


def from_planes(planes: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    ids = np.zeros(count, TOKEN_ID_DTYPE)
    for plane_no, data in enumerate(planes):
        plane = np.frombuffer(data, np.uint8)
        ids |= (np.unpackbits(plane, count=count) if plane_bits == 1 else plane).astype(
            TOKEN_ID_DTYPE
        ) << plane_no * plane_bits
    return ids


def _blocks(
    batches: Batches, encoder: Encoder, end_id: int, size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield a segment's ids in blocks of `size`, each with the (id, start, length) of the documents overlapping it."""
    buffer, pending_docs, offset = np.zeros(0, TOKEN_ID_DTYPE), deque(), 0

    def pop_block() -> tuple[np.ndarray, list[tuple]]:
        nonlocal buffer, offset
        block, buffer, block_docs = buffer[:size], buffer[size:], []
        offset += len(block)
        while pending_docs and pending_docs[0][1] < offset:
            block_docs.append(pending_docs.popleft())
        if block_docs[-1][1] + block_docs[-1][2] > offset:
            pending_docs.appendleft(block_docs[-1])
        return block, block_docs

    for batch, tokens in encoder.encode(batches):
        lengths = np.diff(tokens.bounds) + 1
        starts = offset + len(buffer) + lengths_to_offsets(lengths)
        pending_docs += zip(
            batch["doc_id"].to_pylist(), starts.tolist(), lengths.tolist()
        )
        buffer = np.concatenate(
            [
                buffer,
                np.insert(tokens.ids.astype(TOKEN_ID_DTYPE), tokens.bounds[1:], end_id),
            ]
        )
        while len(buffer) >= size:
            yield pop_block()
    if len(buffer):
        yield pop_block()


def _encode_chunks(
    batches: Batches,
    encoder: Encoder,
    end_id: int,
    size: int,
    plane_bits: int,
    level: int,
) -> Batches:
    segment = TaskContext.get().partitionId()
    compressor = zstandard.ZstdCompressor(level)
    id_bits = max(encoder.vocabulary_size - 1, end_id).bit_length()
    for chunk_no, (ids, documents) in enumerate(
        _blocks(batches, encoder, end_id, size)
    ):
        planes = [
            compressor.compress(plane) for plane in to_planes(ids, id_bits, plane_bits)
        ]
        values = (
            segment,
            chunk_no,
            chunk_no * size,
            len(ids),
            plane_bits,
            planes,
            zlib.crc32(ids),
            documents,
        )
        yield pa.record_batch([[value] for value in values], CHUNK_SCHEMA)


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(CHUNK_SCHEMA)).parquet(f"{path}/chunks")


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    segment_lengths = chunks.groupBy("segment").agg(F.sum("n_tokens").alias("length"))
    # The unpartitioned window sees only one row per task that wrote chunks.
    segment_starts = segment_lengths.selectExpr(
        "segment", "sum(length) OVER (ORDER BY segment) - length AS start"
    )
    entries = lookup_join(
        chunks.selectExpr("*", "_metadata.file_name AS file"),
        segment_starts,
        ["segment"],
    )
    return entries.selectExpr(
        "segment",
        "chunk_no",
        "file",
        "start + first_token AS first_token",
        "n_tokens",
        "transform(planes, plane -> length(plane)) AS plane_sizes",
        "crc32",
        "documents[0].doc_id AS first_doc_id",
        "element_at(documents, -1).doc_id AS last_doc_id",
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    chunk_tokens: int = 1 << 17,
    plane_bits: int = 8,
    level: int = 3,
    segment_bytes: int = 64 << 20,
) -> None:
    """Encode every row of `docs` and write a token store to `path`, which must not already contain one.

    A null or empty text is stored as just the end id. Null `doc_id`s sort first, rows sharing a `doc_id` are ordered
    by text hash, and duplicate rows are kept. The texts are shuffled once, into segments of about `segment_bytes`
    with at least one segment per core. Token ids are never shuffled.
    """
    if plane_bits not in (1, 8) or chunk_tokens < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "Planes have 1 or 8 bits, a chunk at least one id, and the end id at most 32 bits."
        )
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_segments = max(
        text_bytes // segment_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    texts = texts.repartitionByRange(num_segments, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encode = partial(
        _encode_chunks,
        encoder=encoder,
        end_id=end_id,
        size=chunk_tokens,
        plane_bits=plane_bits,
        level=level,
    )
    chunks = texts.select("doc_id", sanitize_text()).mapInArrow(
        encode, from_arrow_schema(CHUNK_SCHEMA)
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.block.size": ROW_GROUP_BYTES,
    }
    chunks.write.options(**write_options).parquet(f"{path}/chunks")
    _build_chunk_index(_read_chunks(docs.sparkSession, path)).write.parquet(
        f"{path}/index"
    )


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's chunk index. A store whose write was interrupted has no index and cannot be read."""
    return spark.read.parquet(f"{path}/index")


def _decode_chunks(batches: Batches) -> Iterator[tuple[dict, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    ):
        ids = from_planes(
            list(map(decompressor.decompress, chunk["planes"])),
            chunk["n_tokens"],
            chunk["plane_bits"],
        )
        if zlib.crc32(ids) != chunk["crc32"]:
            raise ValueError(
                f"Chunk {chunk['chunk_no']} of segment {chunk['segment']} is damaged."
            )
        yield chunk, ids


def _extract_document_parts(batches: Batches, whole: bool) -> Batches:
    """Yield each chunk's ids per document, for fully contained documents if `whole`, else for those spanning chunks."""
    for chunk, ids in _decode_chunks(batches):
        documents = pa.RecordBatch.from_struct_array(
            pa.array(chunk["documents"], DOCUMENT_STRUCT)
        )
        starts = documents["start"].to_numpy()
        offsets = np.append(np.maximum(starts - chunk["first_token"], 0), len(ids))
        parts = {
            "doc_id": documents["doc_id"],
            "start": starts + chunk["segment_start"],
            "n_tokens": documents["n_tokens"],
            "chunk_no": np.full(len(starts), chunk["chunk_no"]),
            "ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(parts).filter(
            (np.diff(offsets) == documents["n_tokens"].to_numpy()) == whole
        )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` in the stream, `n_tokens` (including the end id) and `ids`.

    The ids are little-endian unsigned 32-bit integers packed into one binary value. Only documents that span chunks
    are shuffled. A checksum mismatch in any chunk fails the job.
    """
    segment_starts = (
        read_chunk_index(spark, path)
        .where("chunk_no = 0")
        .selectExpr("segment", "first_token AS segment_start")
    )
    chunks = lookup_join(_read_chunks(spark, path), segment_starts, ["segment"])
    schema = "doc_id long, start long, n_tokens long, chunk_no long, ids binary"
    whole_docs, split_docs = (
        chunks.mapInArrow(partial(_extract_document_parts, whole=whole), schema)
        for whole in (True, False)
    )
    sorted_parts = sort_array(collect_list(struct("chunk_no", "ids")))["ids"]
    merged_ids = reduce(sorted_parts, lit(b""), lambda acc, part: concat(acc, part))
    return whole_docs.drop("chunk_no").union(
        split_docs.groupBy("doc_id", "start", "n_tokens").agg(merged_ids)
    )


def _extract_range_parts(batches: Batches, start: int, end: int) -> Batches:
    for chunk, ids in _decode_chunks(batches):
        part_start = max(start, chunk["chunk_start"])
        part_ids = ids[part_start - chunk["chunk_start"] : end - chunk["chunk_start"]]
        yield pa.record_batch({"start": [part_start], "ids": [part_ids.tobytes()]})


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the stream range [`start`, `end`) as one row of `start` and `ids` per overlapping chunk in the index."""
    overlap_condition = (
        f"greatest(first_token, {start}) < least(first_token + n_tokens, {end})"
    )
    index_entries = read_chunk_index(spark, path).where(overlap_condition)
    index_entries = index_entries.selectExpr(
        "segment", "chunk_no", "first_token AS chunk_start"
    )
    min_segment, max_segment = index_entries.agg(
        F.min("segment"), F.max("segment")
    ).first()
    chunks = (
        _read_chunks(spark, path)
        .where(col("segment").between(lit(min_segment), lit(max_segment)))
        .drop("documents")
    )
    chunks = chunks.join(index_entries, ["segment", "chunk_no"])
    return chunks.mapInArrow(
        partial(_extract_range_parts, start=start, end=end), "start long, ids binary"
    )
