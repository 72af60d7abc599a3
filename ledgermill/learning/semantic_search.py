"""Semantic search for the passages of a filing that answer a question, even when they are worded differently.

Passages and questions are embedded as vectors and compared by cosine similarity. Any sentence encoder can be used.
The built-in embedding needs no download and has two components. The first is the TF-IDF vector, with one dimension
per term. The second is latent semantic analysis (Deerwester et al., 1990), which places co-occurring terms close
together. It is fitted on the filings by randomized subspace iteration (Halko, Martinsson and Tropp, 2011). The term
vectors are a distributed table; only their small Gram matrix is collected to the driver during fitting.

The passage-term matrix is multiplied in blocks of passages, and the number of blocks scales with the corpus. A term's
vector is shuffled once to each block that uses the term and once back, regardless of how many passages contain it.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    row_number,
    shiftright,
)

from ledgermill.operators.passages import METRIC_TERMS, split_passages
from ledgermill.operators.skew import repartition_small_scan
from ledgermill.schemas import METRICS
from ledgermill.scratch import materialize

# Maps a text column to a column of fixed-length numeric arrays.
Encoder = Callable[[Column], Column]

# One query per metric in the extraction request. "$" counts as a term because it marks passages that state an amount.
QUESTIONS = {metric: f"{name} $" for metric, name in zip(METRICS, METRIC_TERMS)}

MAX_DIMENSIONS = 64
POWER_ITERATIONS = 2
# Target number of term occurrences per block, which bounds task memory.
USES_PER_BLOCK = 1 << 19
# Consecutive lines of a file share a block, so that the top-k filter drops most of them before the final shuffle.
LINE_RUN_BITS = 8
_PASSAGE_KEY = ["file_name", "line_no"]


def _extract_terms(text: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"\p{L}{2,}|\$"), 0)
    ).alias("terms")


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()),
        matrix.ravel(),
    )


def _apply_matrix_udf(
    vector: Column, width: int, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    def apply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(func(_to_matrix(vectors, width)))

    return arrow_udf(apply, "array<double>")(vector)


@dataclass(frozen=True)
class _PassageBlocks:
    """`total` passages partitioned into `count` blocks, with per-block term counts in `vocabularies`."""

    passages: DataFrame
    vocabularies: DataFrame
    count: int
    total: int

    def apply(
        self, space: DataFrame, func: Callable, schema: str, *columns: str
    ) -> DataFrame:
        """Cogroup each block's passages (key, `terms` and `columns`) with its rows of `space` and apply `func`."""
        passages = self.passages.select(
            "block", *_PASSAGE_KEY, "terms", *columns
        ).dropna(subset=_PASSAGE_KEY)
        terms = self.vocabularies.select("block", "term").join(space, "term")
        left, right = (
            df.repartitionById(self.count, "block").groupBy("block")
            for df in (passages, terms)
        )
        return left.cogroup(right).applyInArrow(func, schema)


def _partition_passages(passages: DataFrame) -> _PassageBlocks:
    num_passages, num_occurrences = passages.agg(
        F.count("*"), F.sum(array_size("terms"))
    ).first()
    num_blocks = max(
        (num_occurrences or 0) // USES_PER_BLOCK + 1,
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    line_range_hash = F.hash("file_name", shiftright("line_no", LINE_RUN_BITS))
    passages = passages.withColumn("block", pmod(line_range_hash, lit(num_blocks)))
    vocabularies = (
        passages.select("block", explode("terms").alias("term"))
        .groupBy("block", "term")
        .count()
    )
    return _PassageBlocks(passages, materialize(vocabularies), num_blocks, num_passages)


def _index_term_occurrences(
    passages: pa.Table, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's block-local key index, plus the key index and the row in `terms` of each term occurrence."""
    file_ids = (
        passages["file_name"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    _, key_indices = np.unique(
        file_ids << 32 | passages["line_no"].to_numpy(), return_inverse=True
    )
    passage_terms = passages["terms"].combine_chunks()
    term_indices = (
        pc.index_in(passage_terms.flatten(), terms["term"].combine_chunks())
        .to_numpy()
        .astype(np.intp)
    )
    return (
        key_indices,
        key_indices[pc.list_parent_indices(passage_terms).to_numpy()],
        term_indices,
    )


def _scatter_add(
    values: np.ndarray,
    source_indices: np.ndarray,
    target_indices: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return a matrix of `size` rows, adding each `values[source_indices[i]]` to row `target_indices[i]`."""
    sums = np.zeros((values.shape[1], size))
    for axis, column in enumerate(np.ascontiguousarray(values.T)):
        sums[axis] = np.bincount(target_indices, column.take(source_indices), size)
    return sums.T


def _embed_passages(
    terms: pa.Table,
    passage_indices: np.ndarray,
    term_indices: np.ndarray,
    size: int,
    width: int,
) -> tuple[np.ndarray, ...]:
    """Return the weighted sum of term vectors and the squared TF-IDF norm (1 if zero) for each of `size` passages."""
    weights = terms["weight"].to_numpy()[:, None]
    vectors = _scatter_add(
        weights * _to_matrix(terms["vector"].combine_chunks(), width),
        term_indices,
        passage_indices,
        size,
    )
    squared_norms = _scatter_add(weights**2, term_indices, passage_indices, size)
    return vectors, np.where(squared_norms > 0, squared_norms, 1)


def _multiply_by_gram_matrix(
    blocks: _PassageBlocks, space: DataFrame, width: int
) -> DataFrame:
    """For each `term`, sum its passages' embeddings, each divided by its squared TF-IDF norm, into `vector`."""

    def multiply_block(passages: pa.Table, terms: pa.Table) -> pa.Table:
        _, passage_indices, term_indices = _index_term_occurrences(passages, terms)
        vectors, squared_norms = _embed_passages(
            terms, passage_indices, term_indices, len(passages), width
        )
        sums = _scatter_add(
            vectors / squared_norms, passage_indices, term_indices, len(terms)
        )
        return pa.table({"term": terms["term"], "vector": _to_list_array(sums)}).take(
            np.unique(term_indices)
        )

    sum_exprs = ", ".join(f"sum(vector[{axis}])" for axis in range(width))
    partial_sums = blocks.apply(
        space, multiply_block, "term string, vector array<double>"
    )
    return partial_sums.groupBy("term").agg(
        expr(f"cast(array({sum_exprs}) AS array<double>) AS vector")
    )


def _gram_matrix(space: DataFrame, width: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (_to_matrix(batch["vector"], width) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((width, width)))
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = (
        space.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    cells = cells.toArrow()
    return np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), width * width).reshape(
        width, width
    )


def learn_latent_space(
    passages: DataFrame, max_dimensions: int = MAX_DIMENSIONS
) -> tuple[DataFrame, int]:
    """Fit a latent space on the `terms` of materialized passages.

    Returns a table of each `term` with its IDF `weight` and latent `vector`, and the number of dimensions.

    Only components whose eigenvalue exceeds the mean of the full spectrum are kept (Kaiser's rule). Weaker components
    distinguish individual terms, so keeping all of them would prevent the space from capturing synonyms.
    """
    return _fit_latent_space(_partition_passages(passages), max_dimensions)


def _fit_latent_space(blocks: _PassageBlocks, width: int) -> tuple[DataFrame, int]:
    num_passages = blocks.total
    doc_frequencies = blocks.vocabularies.groupBy("term").agg(
        F.sum("count").alias("count")
    )
    random_vector = f"transform(sequence(1, {width}), axis -> xxhash64(term, axis) / 9e18) AS vector"
    space = materialize(
        doc_frequencies.selectExpr(
            "term", f"log1p({num_passages} / count) AS weight", random_vector
        )
    )
    mean_eigenvalue = num_passages / max(min(num_passages, space.count()), 1)
    for iteration in range(1, POWER_ITERATIONS + 1):
        product = _multiply_by_gram_matrix(blocks, space, width).join(
            space.drop("vector"), "term"
        )
        product = materialize(
            product.selectExpr(
                "term", "weight", "transform(vector, x -> weight * x) AS vector"
            )
        )
        squared_singular_values, eigenvectors = np.linalg.eigh(
            _gram_matrix(product, width)
        )
        is_last = iteration == POWER_ITERATIONS
        keep_mask = squared_singular_values > (
            1.000001 * mean_eigenvalue**2
            if is_last
            else 1e-12 * squared_singular_values.max(initial=0)
        )
        projection = eigenvectors[:, keep_mask] / np.sqrt(
            squared_singular_values[keep_mask]
        )
        space = materialize(
            product.withColumn(
                "vector",
                _apply_matrix_udf(col("vector"), width, projection.__rmatmul__),
            )
        )
        width = projection.shape[1]
    return space, width


def _cosine_similarities(vector: Column, query_vectors: np.ndarray) -> Column:
    return _apply_matrix_udf(
        vector,
        query_vectors.shape[1],
        lambda matrix: _normalize_rows(matrix) @ _normalize_rows(query_vectors).T,
    )


def _score_with_latent_space(
    passages: DataFrame, asked: DataFrame, count: int
) -> DataFrame:
    """Add each passage's `similarities` to the `count` questions: the mean of latent and TF-IDF cosine similarity."""
    blocks = _partition_passages(
        materialize(passages.select("*", _extract_terms("passage")))
    )
    space, width = _fit_latent_space(blocks, MAX_DIMENSIONS)
    query_vectors = np.zeros((count, width))
    query_weights = [{} for _ in range(count)]
    for row in space.join(
        broadcast(
            asked.select("number", explode(_extract_terms("text")).alias("term"))
        ),
        "term",
    ).collect():
        query_vectors[row.number] += row.weight * np.array(row.vector)
        query_weights[row.number][row.term] = row.weight

    query_norms = np.array(
        [
            np.linalg.norm(list(term_weights.values())) or 1.0
            for term_weights in query_weights
        ]
    )

    def score_block(rows: pa.Table, terms: pa.Table) -> pa.Table:
        key_indices, passage_indices, term_indices = _index_term_occurrences(
            rows, terms
        )
        vectors, squared_norms = _embed_passages(
            terms, passage_indices, term_indices, len(rows), width
        )
        is_query_term = np.zeros((len(terms), count))
        for query_index, term_weights in enumerate(query_weights):
            is_query_term[:, query_index] = pc.is_in(
                terms["term"], pa.array(list(term_weights), terms["term"].type)
            ).to_numpy()
        dot_products = (
            _scatter_add(
                is_query_term * terms["weight"].to_numpy()[:, None] ** 2,
                term_indices,
                passage_indices,
                len(rows),
            )
            / query_norms
        )
        similarities = (
            _normalize_rows(vectors) @ _normalize_rows(query_vectors).T
            + dot_products / np.sqrt(squared_norms)
        ) / 2
        return rows.select([*_PASSAGE_KEY, "passage"]).append_column(
            "similarities", _to_list_array(similarities[key_indices])
        )

    output_schema = f"{passages.schema.toDDL()}, similarities array<double>"
    return blocks.apply(space, score_block, output_schema, "passage")


def search_passages(
    texts: DataFrame,
    questions: Mapping[str, str] = QUESTIONS,
    top_k: int = 3,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the `top_k` most similar passages for each file and `question`, with their cosine `similarity`."""
    passages = split_passages(repartition_small_scan(texts, "file_name")).filter(
        col("passage").rlike(r"\p{L}")
    )
    queries = pa.table(
        {"number": range(len(questions)), "text": list(questions.values())}
    )
    queries = texts.sparkSession.createDataFrame(queries).coalesce(1)
    if encoder:
        query_vectors = np.array(
            [vector for (vector,) in queries.select(encoder(col("text"))).collect()]
        )
        scored = passages.withColumn(
            "similarities", _cosine_similarities(encoder(col("passage")), query_vectors)
        )
    else:
        scored = _score_with_latent_space(passages, queries, len(questions))
    question_scores = explode(
        map_from_arrays(lit(list(questions)), "similarities")
    ).alias("question", "similarity")
    rank_window = Window.partitionBy("file_name", "question").orderBy(
        desc("similarity"), "line_no"
    )
    return (
        scored.select("*", question_scores)
        .withColumn("similarity", F.round("similarity", 6))
        .filter(col("similarity") > 0)
        .withColumn("passage_rank", row_number().over(rank_window))
        .filter(col("passage_rank") <= top_k)
        .select(
            "file_name", "question", "passage_rank", "line_no", "similarity", "passage"
        )
    )
