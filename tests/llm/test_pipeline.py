import hashlib

import pytest

import corpus_pipeline
from ledgermill.llm import stages
from ledgermill.llm.corpus import DOCUMENT_COLUMNS
from ledgermill.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def write_side_tables(
    spark, data_dir, labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").coalesce(
        1
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    benchmark_text = prose(9000, 30)
    footer = prose(9001, 15)
    clean = [
        *((doc_id, prose(doc_id, 80)) for doc_id in range(150)),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "no id"),
    ]
    clean += [
        (300, prose(300, 50_000)),
        (301, f"{prose(301, 40)}\n{footer}"),
        (302, "said twice"),
    ]
    # "grobnak" is a made-up word that stands in for a toxic term.
    toxic = [
        (doc_id, f"{prose(doc_id, 30)} grobnak {prose(-doc_id, 30)}")
        for doc_id in range(400, 450)
    ]
    line_duplicates = [
        (500, clean[0][1]),
        (501, replace_random_words(clean[1][1], 0, 1)),
        (502, f"{prose(502, 40)}\n{footer}"),
    ]
    footer_removed = [(502, prose(502, 40))]
    doc_duplicates = [
        (600, clean[2][1].replace(" ", "\n", 1).replace(" t", "\nt")),
        (302, "said twice"),
    ]
    contaminated = [(700, f"{prose(700, 60)} {benchmark_text} {prose(701, 60)}")]
    rows = clean + toxic + line_duplicates + doc_duplicates + contaminated
    labels = [(doc_id, 0) for doc_id in range(120)] + [
        (doc_id, 1) for doc_id in range(400, 440)
    ]
    data_dir = write_side_tables(spark, tmp_path, labels, [(0, benchmark_text)])

    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    remaining_by_stage = [
        line_duplicates + doc_duplicates + contaminated,
        footer_removed + doc_duplicates + contaminated,
        footer_removed + contaminated,
        footer_removed,
    ]
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == DOCUMENT_COLUMNS
        expected = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in clean + remaining
        ]
        assert_same_rows(docs_df.select("doc_id", "text", "n_chars"), expected)
        docs_df = with_conflicting_columns(docs_df)
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in clean + footer_removed
    ]
    assert_same_rows(
        corpus_pipeline.tokenize(spark, docs_df, data_dir).select(
            "doc_id", "decoded_sha256"
        ),
        digests,
    )


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, write_side_tables(spark, tmp_path, [], []))
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and tokens_df.collect() == []
    )


def test_pipeline_tokenizes_exactly_the_documents_that_pass_all_stages(spark, tmp_path):
    benchmark_text = prose(9000, 30)
    clean = [prose(seed, 60) for seed in range(20)]
    texts = [
        *clean,
        clean[0],
        clean[1].replace(" t", "\nt"),
        f"{prose(700, 60)} {benchmark_text}",
    ]
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokens_df = corpus_pipeline.run(
        spark, write_side_tables(spark, tmp_path, [], [(0, benchmark_text)])
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in enumerate(clean)
    ]
    assert_same_rows(
        tokens_df.filter("n_tokens = size(token_ids)").select(
            "doc_id", "decoded_sha256"
        ),
        digests,
    )


def test_shrink_executor_heaps_triggers_garbage_collection(spark):
    gc_beans = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    gc_interface = spark._jvm.Class.forName(
        "java.lang.management.GarbageCollectorMXBean"
    )
    count_method = next(
        method
        for method in gc_interface.getDeclaredMethods()
        if method.getName() == "getCollectionCount"
    )
    gc_count_before = sum(count_method.invoke(bean, None) for bean in gc_beans)
    stages.shrink_executor_heaps(spark)
    assert sum(count_method.invoke(bean, None) for bean in gc_beans) > gc_count_before


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_shrinks_executor_heaps_before_reading_input(
    spark, monkeypatch, name, stage
):
    def raise_interrupted(session):
        raise InterruptedError(name)

    monkeypatch.setattr(stages, "shrink_executor_heaps", raise_interrupted)
    with pytest.raises(InterruptedError):
        stage(spark, None, None)
