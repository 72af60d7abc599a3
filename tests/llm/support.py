"""Synthetic corpora and brute-force reference helpers shared by the operator tests."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly".split(),
    "de": "sch ein ung ge ber keit ö ü ß au lich pf tz".split(),
    "el": "κα λο μέ ρα τι πο σύ νε φο δι".split(),
}
# Synthetic texts that deliberately cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "\x00 nul\x00inside",
    "Ünïcode spaces here\u0085 and 漢字かな 👩‍👩‍👧 é",
    "line one\r\nline two\r\n\r\n",
    "12 34 ?!",
]
# Names the operators use for internal columns, to check that input columns with the same names cause no conflicts.
CONFLICTING_COLUMNS = "size row row_id row_hash score threshold line root label words turn count shard slot removed _block".split()


def prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text from synthetic words, where short words recur frequently."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession,
    texts: list,
    ids: Iterable | None = None,
    langs: list | None = None,
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. Ids start at 0 unless `ids` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_document_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(expected.column_names), expected)
