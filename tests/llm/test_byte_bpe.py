import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode
from tokenizers import Tokenizer, pre_tokenizers

from ledgermill.llm import jobs
from ledgermill.llm.byte_bpe import (
    build_byte_to_unicode,
    decode,
    encode,
    load_tiktoken_encoder,
)
from ledgermill.llm.encoding import BYTE_BPE_PATTERN, Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

TEXT_FRAGMENTS = [
    *"aAsß1.,'!é漢👍Σ́ \u0085 　\x1c\x00\t\r\n\n    ",
    "'ll",
    "the",
    "<|endoftext|>",
    "﻿",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(
            bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines()
        )
    }
    return tiktoken.Encoding(
        name, pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder():
    return load_tiktoken_encoder(resolve_tokenizer_path(jobs.BYTE_BPE_RANKS_FILE))


def test_byte_to_unicode_matches_tokenizers_alphabet():
    byte_to_unicode = build_byte_to_unicode()
    assert sorted(byte_to_unicode) == sorted(pre_tokenizers.ByteLevel.alphabet())
    assert (
        byte_to_unicode[ord("a")],
        byte_to_unicode[ord(" ")],
        byte_to_unicode[ord("\n")],
    ) == ("a", "Ġ", "Ċ")


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        (jobs.BYTE_BPE_FILE, False),
        (jobs.WORD_BPE_FILE, False),
        (jobs.BYTE_BPE_FILE, True),
    ],
)
def test_chunked_encoding_matches_whole_text_encoding(name, prefix_space):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder, tokenizer.encode_special_tokens = Encoder.of(tokenizer), True
    assert encoder.splits_at_words != prefix_space
    batches = [
        pa.record_batch({"text": texts}).slice(1)
        for texts in (generate_edge_case_texts(12_001), ["", ""])
    ]
    num_checked = 0
    for batch, tokens in encoder.encode(iter(batches), with_spans=True):
        for text, start, end in zip(
            batch["text"].to_pylist(), tokens.bounds, tokens.bounds[1:]
        ):
            expected = tokenizer.encode(text, add_special_tokens=False)
            num_checked = num_checked + 1
            assert tokens.ids[start:end].tolist() == expected.ids
            assert list(zip(*tokens.spans[:, start:end].tolist())) == expected.offsets
    assert num_checked == 12_001


@pytest.mark.parametrize(
    "name", [jobs.BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(2000),
        prose(0, 200_000, "el"),
        "a" * 20_001,
        " " * 999,
        "=" * 777,
    ]
    ids = [None, None, *range(2, len(texts))]
    encoder = load_tiktoken_encoder(resolve_tokenizer_path(name))
    reference = build_tiktoken_encoding(name)
    decoded_df = decode(
        encode(with_conflicting_columns(make_corpus_df(spark, texts, ids)), encoder),
        encoder,
    )
    for doc_id, text, row in zip(
        ids, texts, decoded_df.toArrow().to_pylist(), strict=True
    ):
        assert (row["doc_id"], row["token_ids"]) == (
            doc_id,
            reference.encode_ordinary(text or ""),
        )
        assert (row["decoded_text"], row["is_whole"]) == (text or "", True)


def test_tokens_of_split_character_all_span_it_and_only_decode_together(spark, encoder):
    tokens_df = encode(make_corpus_df(spark, ["é 漢 b"]), encoder)
    row = tokens_df.first()
    assert list(zip(row.token_starts, row.token_ends)) == [
        (0, 1),
        (1, 3),
        (2, 3),
        (2, 3),
        (3, 5),
    ]
    slices_df = tokens_df.select(
        explode(array(F.slice("token_ids", 1, 2), F.slice("token_ids", 3, 9))).alias(
            "token_ids"
        )
    )
    head, tail = decode(slices_df, encoder).collect()
    assert (head.decoded_text, head.is_whole, tail.is_whole) == ("é �", False, False)
    assert (head.decoded_bytes + tail.decoded_bytes).decode() == "é 漢 b"


def test_handles_invalid_ids_invalid_utf8_and_empty_input(spark, encoder):
    tokens_df = spark.createDataFrame(
        pa.table({"token_ids": [None, [64, None], [64, 10**6], [-1], [], [64]]})
    ).coalesce(1)
    assert [row.decoded_text for row in decode(tokens_df, encoder).collect()] == [
        None,
        None,
        None,
        None,
        "",
        "a",
    ]
    # Deliberately invalid UTF-8.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF') AS text")
    assert decode(encode(corrupted_df, encoder), encoder).first().decoded_text == "a�"
    assert decode(encode(make_corpus_df(spark, []), encoder), encoder).collect() == []


def test_job_digests_match_tiktoken(spark):
    data_dir = get_sample_data_dir("sf0.01")
    tokenizer = build_tiktoken_encoding(jobs.BYTE_BPE_RANKS_FILE)
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = tokenizer.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in (" ".join(map(str, ids)), text)
                ),
            )
        )
    result_df = jobs.byte_bpe_digests(spark, data_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert_same_rows(result_df, expected)
