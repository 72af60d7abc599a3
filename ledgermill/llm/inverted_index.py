"""An inverted index stored as a document-partitioned table.

A *term* is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each task indexes its
input documents in *segments* of bounded size, so building the index requires no shuffle. A row holds one term's
posting list for one segment: `places` has the segment-local document positions in ascending order, and `counts` has
the term frequencies. The row for the empty term, `DOCUMENT_LIST_TERM`, lists the segment's documents: their
`doc_ids`, and their lengths as `counts`.

Posting lists contain no corpus-wide statistics. Indexes built separately can therefore be searched together with the
same scores as a single index, and adding documents never requires reindexing existing ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from ledgermill.filesystem import Location, literal_path
from ledgermill.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_byte_buffer,
    slice_batch,
)
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.stages import stored

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCUMENT_LIST_TERM = ""
PLACE_TYPE = np.dtype("<u2")
COUNT_TYPE = np.dtype("<u4")
POSITION_BITS = 8 * PLACE_TYPE.itemsize
SEGMENT_BYTES = 16 << 20
POSTINGS_SCHEMA = "segment long, term string, df long, uses long, places binary, counts binary, doc_ids array<long>"


@dataclass(frozen=True)
class InvertedIndex:
    """The posting `lists`, the number of `documents` with at least one term, and their total `length` in terms."""

    lists: DataFrame
    documents: int
    length: int


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts, returning a flat array of terms and the term count of each text."""
    byte_map = [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ]
    data, offsets = get_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.array(byte_map, np.uint8).take(data)
    in_term = data != 0
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    terms = to_binary_array(
        data[in_term], lengths_to_offsets(boundaries[1::2] - boundaries[::2])
    ).view(pa.string())
    return terms, np.diff(boundaries[::2].searchsorted(offsets))


def _iter_segments(
    batches: Batches, segment_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    chunks, num_rows, num_bytes = [], 0, 0
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_batch(batch, "text", min(segment_bytes, 1 << 18))
    ):
        if chunks and (
            num_bytes >= segment_bytes or num_rows + chunk.num_rows > 1 << POSITION_BITS
        ):
            yield chunks
            chunks, num_rows, num_bytes = [], 0, 0
        chunks.append(chunk)
        num_rows = num_rows + chunk.num_rows
        num_bytes = num_bytes + chunk["text"].nbytes
    if chunks:
        yield chunks


def _invert_segments(batches: Batches, segment_bytes: int) -> Batches:
    for chunks in _iter_segments(batches, segment_bytes):
        terms, lengths = zip(*(split_terms(chunk["text"]) for chunk in chunks))
        lengths = np.concatenate(lengths)
        if not lengths.any():
            continue
        ids = pa.concat_arrays([chunk["doc_id"] for chunk in chunks]).filter(
            lengths > 0
        )
        lengths = lengths[lengths > 0]
        terms = pa.chunked_array(terms).dictionary_encode().combine_chunks()
        # Pack each occurrence into one integer: term id in the high bits, document position in the low bits.
        occurrences = terms.indices.to_numpy().astype(np.int64) << POSITION_BITS
        occurrences |= np.arange(len(ids), dtype=PLACE_TYPE).repeat(lengths)
        occurrences.sort()
        run_starts = np.flatnonzero(
            np.append(True, occurrences[1:] != occurrences[:-1])
        )
        postings = occurrences[run_starts]
        counts = np.concatenate(
            [lengths, np.diff(run_starts, append=len(occurrences))],
            dtype=COUNT_TYPE,
            casting="unsafe",
        )
        doc_positions = np.concatenate(
            [np.arange(len(ids)), postings], dtype=PLACE_TYPE, casting="unsafe"
        )
        doc_freqs = np.append(len(ids), np.bincount(postings >> POSITION_BITS))
        offsets = lengths_to_offsets(doc_freqs)
        yield pa.record_batch(
            {
                "segment": pa.repeat(chunks[0]["row_no"][0], len(doc_freqs)),
                "term": pa.concat_arrays(
                    [pa.array([DOCUMENT_LIST_TERM]), terms.dictionary]
                ),
                "df": doc_freqs,
                "uses": np.add.reduceat(counts, offsets[:-1], dtype=np.int64),
                "places": to_binary_array(doc_positions, offsets),
                "counts": to_binary_array(counts, offsets),
                "doc_ids": to_list_array(ids, np.minimum(offsets, len(ids))),
            }
        )


def _build_posting_lists(docs: DataFrame, segment_bytes: int) -> DataFrame:
    row_no = monotonically_increasing_id().alias("row_no")
    texts = docs.select(row_no, col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        partial(_invert_segments, segment_bytes=segment_bytes), POSTINGS_SCHEMA
    )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> InvertedIndex:
    """Index the full text of `docs` in one pass and materialize the posting lists in the shared folder.

    A segment holds about `segment_bytes` of text, or one longer document. Each row is a separate document, even if
    its id is null or duplicated. Texts without terms, including nulls, are neither indexed nor counted.
    """
    totals = Observation()
    sums = (
        F.sum(when(col("term") == DOCUMENT_LIST_TERM, col(name))).alias(name)
        for name in ("df", "uses")
    )
    posting_lists = stored(
        _build_posting_lists(docs, segment_bytes).observe(totals, *sums)
    )
    return InvertedIndex(posting_lists, totals.get["df"] or 0, totals.get["uses"] or 0)


def write_index(
    docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Index `docs` like `build_index`, writing to a new `folder` that persists after the application exits."""
    writer = _build_posting_lists(docs, segment_bytes).write.option(
        "parquet.enable.dictionary", False
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )


def read_index(spark: SparkSession, folder: str, *more_folders: str) -> InvertedIndex:
    """Read folders written by `write_index` as a single index. Raise if any folder lacks a `_SUCCESS` marker."""
    folders, dfs = (folder, *more_folders), []
    for folder_index, path in enumerate(folders):
        if not Location(spark, f"{path}/_SUCCESS").exists():
            raise FileNotFoundError(f"{path} holds no finished index.")
        posting_lists = spark.read.schema(POSTINGS_SCHEMA).parquet(literal_path(path))
        dfs.append(
            posting_lists.withColumn(
                "segment", col("segment") * len(folders) + folder_index
            )
        )
    posting_lists = reduce(DataFrame.union, dfs)
    num_docs, total_length = (
        posting_lists.filter(col("term") == DOCUMENT_LIST_TERM)
        .agg(F.sum("df"), F.sum("uses"))
        .first()
    )
    return InvertedIndex(posting_lists, num_docs or 0, total_length or 0)
