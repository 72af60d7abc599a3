"""Jobs that apply each operator to the `documents` of a data folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
)

from ledgermill.llm import byte_bpe
from ledgermill.llm.corpus import (
    ROW_KEY,
    assign_fold,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from ledgermill.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from ledgermill.llm.decontamination import find_leaks
from ledgermill.llm.encoding import Encoder, resolve_tokenizer_path
from ledgermill.llm.inverted_index import build_index
from ledgermill.llm.jaccard_join import similarity_classes
from ledgermill.llm.language_id import identify_languages, train_language_model
from ledgermill.llm.lexical_search import search
from ledgermill.llm.line_dedup import drop_duplicate_lines
from ledgermill.llm.quality import assess_quality
from ledgermill.llm.sharding import assign_shards, stored_size
from ledgermill.llm.stages import stored
from ledgermill.llm.token_counts import count_split_tokens
from ledgermill.llm.token_files import read_token_store, write_token_store
from ledgermill.llm.toxicity import score_toxicity, train_toxicity
from ledgermill.llm.whitening import (
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from ledgermill.scratch import new_folder

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Source weights at the start, middle and end of training. Their means are 5, 2 and 1: high-weight sources dominate
# early, medium-weight sources peak halfway, and low-weight sources are concentrated at the end.
SOURCE_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0, 0.5, 3))
# Embeddings are quantized to fixed point, with a step size of 1/64 and this zero point.
STEPS_PER_UNIT, FIXED_POINT_ORIGIN = 64, 1_000_000


def _is_held_out(num_folds: int, fold: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(fold).alias("held_out")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using 90% Jaccard similarity of three-word shingles."""
    return similarity_classes(
        read_documents(spark, data_dir), width=3, threshold=0.9
    ).drop(*ROW_KEY)


def with_toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score `docs` with a model trained without the labels of the `held_out` fold (one of five)."""
    held_out = _is_held_out(5, 0)
    return score_toxicity(
        docs, train_toxicity(docs, labels.filter(~held_out))
    ).withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, `predicted` label at 0.5, and `rejected` flag at its language's cutoff."""
    scored = with_toxicity_scores(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a `benchmark` item, with the item and match evidence. Clean documents are omitted."""
    return find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).drop(*ROW_KEY)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fold (one of four)."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, `kept` flag, probability of being high quality, and rule votes."""
    assessed, _ = assess_quality(read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", "votes"
    )


def round_trip_tokenize(
    docs: DataFrame, tokenizer_dir: str | None = None, with_spans: bool = True
) -> DataFrame:
    """Tokenize `docs` with byte-level BPE and return the tokens along with their decoded bytes."""
    encoder = byte_bpe.load_tiktoken_encoder(
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode_and_decode(docs, encoder, with_spans).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2("decoded_bytes", 256),
        }
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's token ids (as space-separated decimals) and decoded bytes, for comparing tokenizers."""
    ids_digest = sha2(
        array_join(col("token_ids").cast("array<string>"), " "), 256
    ).alias("ids_sha256")
    tokens = round_trip_tokenize(read_documents(spark, data_dir), tokenizer_dir)
    return tokens.select("doc_id", "n_tokens", ids_digest, "decoded_sha256")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Build a manifest that assigns documents, in id order, to shards of nearly equal byte size.

    A null text is treated as empty, with checksum 0. The sharding strategy (`law`) is `bytes`. Adding a shard moves
    every shard boundary, so `grown_shard` is null.
    """
    checksum = coalesce(crc32("text"), lit(0)).alias("text_crc32")
    digests = stored(
        read_documents(spark, data_dir).select(
            "doc_id", stored_size().alias("size"), checksum
        )
    )
    return assign_shards(
        digests, shards, ["doc_id", "text_crc32"], col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
        "byte_offset",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and fuzzy duplicates of earlier lines, returning each document's text and removal counts."""
    cleaned = drop_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_removed_lines", "n_fuzzy_lines")


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, token count and checksum."""
    folder = output_dir or new_folder(spark, "tokens")
    encoder = Encoder.from_file(resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    write_token_store(read_documents(spark, data_dir), folder, encoder, END_OF_DOCUMENT)
    return read_token_store(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per sentence. A token that starts at the space before a sentence is assigned by its midpoint."""
    encoder = Encoder.from_file(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return count_split_tokens(read_documents(spark, data_dir), encoder, rule="middle")


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each `benchmark` item, with their rank and score."""
    queries = read_benchmark(spark, data_dir).selectExpr("item_id AS query_id", "text")
    return search(
        build_index(read_documents(spark, data_dir)), queries
    ).withColumnRenamed("query_id", "item_id")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled amount and offsets for a budget of 1.5 times the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    plan = plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offsets"
    )


def _to_fixed_point(embeddings: DataFrame) -> DataFrame:
    """Quantize embeddings to integer vectors `x`, dropping invalid ones, including any with an entry over 62 bits."""
    scaled_expr = f"{STEPS_PER_UNIT} * double(entry)"
    quantized_expr = f"transform(embedding, entry -> if(abs({scaled_expr}) < pow(2, 62), floor({scaled_expr}) + {FIXED_POINT_ORIGIN}, NULL))"
    return filter_valid_vectors(
        stored(embeddings.selectExpr("vec_id", f"{quantized_expr} AS x")), "x"
    )[0]


def _scaled_squared_deviation(vectors: DataFrame, num_rows: int) -> Column:
    """Return the exact squared distance of `x` from the mean, times `num_rows` squared, or null on 64-bit overflow."""
    dimension_sums = (
        vectors.select(posexplode("x"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(28)")))
    )
    means = [
        divmod(int(total), num_rows) for _, total in sorted(dimension_sums.collect())
    ]
    quotients, remainders = (
        from_json(lit(str([mean[part] for mean in means])), "array<long>")
        for part in (0, 1)
    )
    diffs = transform(
        "x",
        lambda x, i: try_subtract(
            try_multiply(x - quotients[i], lit(num_rows)), remainders[i]
        ),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Return each fixed-point embedding's whitened coordinate on each leading component, numbered from 1.

    Each row also includes the vector count `n`, the vector's `deviation`, the component's `explained` variance
    ratio, and the measured `identity_error` of the whitened covariance matrix.
    """
    vectors = _to_fixed_point(read_embeddings(spark, data_dir))
    model = fit_whitening(vectors, components, "x")
    with_deviation = vectors.withColumn(
        "deviation", _scaled_squared_deviation(vectors, model.rows)
    )
    whitened = stored(whiten(with_deviation, model, "x").drop("x"))
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.rows).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )
