"""Byte-level BPE: encode text to token ids with character offsets, and decode token ids to bytes and text.

The `tokenizers` library operates on characters, so its vocabulary represents each of the 256 byte values as one
printable character. A token is a byte sequence and may contain only part of a multi-byte character.
"""

import base64
import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, is_valid_utf8, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgermill.llm.batches import Batches, to_list_array, slice_batch
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.encoding import BYTE_BPE_PATTERN, Encoder

IDS_SCHEMA = "doc_id long, token_ids array<int>"
TOKENS_SCHEMA = f"{IDS_SCHEMA}, token_starts array<int>, token_ends array<int>"


def build_byte_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if that is visible, else to the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def load_tiktoken_encoder(path: Path | str, pattern: str = BYTE_BPE_PATTERN) -> Encoder:
    """Load an encoder from a tiktoken file, where each line has a Base64-encoded token and its rank, which is its id.

    Each match of `pattern` is encoded independently. Adjacent pairs are merged in rank order of the merged token.
    """
    byte_to_unicode = build_byte_to_unicode()
    fields = Path(path).read_bytes().split()
    token_strings = (
        "".join(byte_to_unicode[byte] for byte in base64.b64decode(token))
        for token in fields[::2]
    )
    ranks = dict(zip(token_strings, map(int, fields[1::2])))
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return Encoder.of(tokenizer)


def _encode_batches(
    batches: Batches, encoder: Encoder, with_spans: bool = True
) -> Batches:
    for chunk, tokens in encoder.encode(batches, with_spans, frugal=True):
        spans = (
            dict(zip(("token_starts", "token_ends"), tokens.spans))
            if with_spans
            else {}
        )
        columns = {
            name: to_list_array(values, tokens.bounds)
            for name, values in {"token_ids": tokens.ids, **spans}.items()
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})


def encode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, `token_ids` and the spans `token_starts` and `token_ends`.

    Spans are zero-based, end-exclusive character offsets. If a character is split across tokens, each of their spans
    includes it. A null or empty text produces no tokens.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(partial(_encode_batches, encoder=encoder), TOKENS_SCHEMA)


def _build_token_byte_table(encoder: Encoder) -> pa.Array:
    """Map token ids to bytes by inverting the byte-to-Unicode mapping. Added tokens outside it use their UTF-8 text."""
    unicode_to_byte = {char: byte for byte, char in enumerate(build_byte_to_unicode())}
    byte_table: list[bytes | None] = [None] * (encoder.vocabulary_size + 1)
    definition = json.loads(encoder.definition)
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    for token, token_id in (definition["model"]["vocab"] | added_tokens).items():
        byte_table[token_id] = (
            bytes(map(unicode_to_byte.get, token))
            if set(token) <= unicode_to_byte.keys()
            else token.encode()
        )
    return pa.array(byte_table, pa.binary())


def _ids_to_bytes(token_ids: pa.Array, byte_table: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes. Unknown ids map to the last entry of `byte_table`, which is null."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets = token_ids.offsets.to_numpy()
    token_bytes = to_list_array(
        byte_table.take(np.minimum(ids.view(np.uint32), len(byte_table) - 1)),
        offsets - offsets[0],
    )
    return pc.if_else(token_ids.is_null(), None, pc.binary_join(token_bytes, b""))


def _with_decoded_text(decoded: DataFrame) -> DataFrame:
    text = col("decoded_bytes").cast("string")
    return decoded.withColumns(
        {"decoded_text": make_valid_utf8(text), "is_whole": is_valid_utf8(text)}
    )


def decode(tokens: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode `token_ids`, adding `decoded_bytes`, `decoded_text` and `is_whole` to every row of `tokens`.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is decoded correctly.
    If the ids start or end mid-character, the bytes are preserved, the text has U+FFFD there, and `is_whole` is false.
    All three columns are null if the list is null or contains a null or unknown id.
    """
    byte_table = _build_token_byte_table(encoder)

    @arrow_udf("binary")
    def decode_to_bytes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from (
                _ids_to_bytes(chunk["ids"], byte_table)
                for chunk in slice_batch(pa.record_batch({"ids": column}), "ids")
            )

    # Marked nondeterministic only to stop Spark from duplicating the UDF call in downstream filters.
    decoded_bytes = decode_to_bytes.asNondeterministic()(
        col("token_ids").cast("array<int>")
    )
    return _with_decoded_text(tokens.withColumn("decoded_bytes", decoded_bytes))


def encode_and_decode(
    docs: DataFrame, encoder: Encoder, with_spans: bool = True
) -> DataFrame:
    """Run `encode` followed by `decode`, using one Python worker per task instead of two.

    Spark cannot prune columns computed in Python, so disable `with_spans` if the spans are not needed.
    """
    byte_table = _build_token_byte_table(encoder)

    def round_trip(batches: Batches) -> Batches:
        for chunk in _encode_batches(batches, encoder, with_spans):
            yield chunk.append_column(
                "decoded_bytes", _ids_to_bytes(chunk["token_ids"], byte_table)
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    schema = f"{TOKENS_SCHEMA if with_spans else IDS_SCHEMA}, decoded_bytes binary"
    return _with_decoded_text(texts.mapInArrow(round_trip, schema))
