import random
from collections import Counter
from hashlib import sha256
from itertools import combinations
from string import ascii_lowercase

import pytest

from ledgermill.llm import jobs, line_dedup, stages
from ledgermill.llm.line_dedup import (
    LINE_PADDING,
    LineSimilarity,
    drop_duplicate_lines,
    duplicate_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_corpus_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan


def shingles(line: str) -> set:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(left: str, right: str) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def brute_force_duplicate_lines(texts: list) -> list[tuple]:
    lines_by_key = {
        (doc_id, line_no): line.strip(LINE_PADDING)
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(LINE_PADDING)
    }
    sets = {key: shingles(line) for key, line in lines_by_key.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    canonical_keys = {
        key: min(members)
        for key, members in find_connected_components(lines_by_key, edges).items()
    }
    return [
        (*key, *canonical_key, lines_by_key[key] == lines_by_key[canonical_key])
        for key, canonical_key in canonical_keys.items()
        if key != canonical_key
    ]


def test_duplicate_lines_match_brute_force_without_python_udfs(spark, python_steps):
    rng, lines = random.Random(2), []
    for seed, (lang, num_words, num_variants) in enumerate(
        [("en", 60, 120), ("el", 40, 40), ("de", 500, 6), ("en", 8, 10)]
    ):
        cluster = [prose(seed, num_words, lang)]
        for i in range(num_variants):
            cluster.append(
                replace_random_words(
                    rng.choice(cluster), 1000 * seed + i, rng.choice([0, 1, 2, 6])
                )
            )
        lines += cluster
    lines += [prose(seed, 12) for seed in range(10, 60)] + [
        "",
        "  ",
        "ok",
        " ok\r",
        "👍" * 9,
        "👍" * 12,
    ]
    rng.shuffle(lines)
    texts = (
        ["\n".join(lines[start::40]) for start in range(40)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    result_df = duplicate_lines(make_corpus_df(spark, texts))
    assert_same_rows(
        result_df.select(
            "doc_id", "line_no", "kept_doc_id", "kept_line_no", "is_exact"
        ),
        brute_force_duplicate_lines(texts),
    )
    assert python_steps(result_df) == []


def test_minhash_signatures_are_exact_without_per_multiplication_overflow_checks(
    spark, capsys
):
    line = prose(3, 30)
    signatures_df = line_dedup._compute_signatures(
        line_dedup._explode_lines(make_corpus_df(spark, [line, line])), LineSimilarity()
    )
    shingles_df = spark.createDataFrame(
        [(shingle.encode("utf-16-le"),) for shingle in shingles(line)], "wide binary"
    )
    hashes = [
        value >> 32 for (value,) in shingles_df.selectExpr("xxhash64(wide)").collect()
    ]
    multipliers = [
        int.from_bytes(sha256(str(i).encode()).digest()[:4]) | 1 for i in range(24)
    ]
    minhashes = [
        f"{min((value * multiplier + 2**31) % 2**32 - 2**31 for value in hashes) << 32}L"
        for multiplier in multipliers
    ]
    bands_df = spark.range(1).selectExpr(
        *(f"xxhash64({band}, {', '.join(minhashes[band::8])})" for band in range(8))
    )
    assert [(row.copies, *row.buckets) for row in signatures_df.collect()] == [
        (2, *bands_df.first())
    ]
    signatures_df.explain("codegen")
    code = capsys.readouterr().out
    assert (
        "hashUnsafeBytes" in code
        and "Union" not in code
        and code.count("multiplyExact") < len(multipliers)
    )
    assert (
        signatures_df.sparkSession is spark
        and spark.conf.get("spark.sql.ansi.enabled") == "true"
    )


def test_shingle_hashing_avoids_interpreted_expressions(spark, monkeypatch):
    plans = []
    original_materialize = stages.materialize

    def record_plan(df, **kwargs):
        plans.append(get_query_plan(df))
        return original_materialize(df, **kwargs)

    monkeypatch.setattr(stages, "materialize", record_plan)
    assert (
        duplicate_lines(make_corpus_df(spark, ["abcdefghijk", "abcdefghijkl"])).count()
        == 1
    )
    hash_nodes = [
        node
        for plan in plans
        for node in plan.splitlines()
        if "xxhash64(substring" in node
    ]
    assert hash_nodes and not [
        node
        for node in hash_nodes
        if "lambdafunction" in node or "ObjectHashAggregate" in node
    ]


def test_shingle_sets_are_exact_at_every_length_and_shuffle_only_input_lines(spark):
    text = "ab👍" * 6 + prose(4, 30, "el")
    lines_df = spark.createDataFrame(
        [(length, text[:length]) for length in range(1, 110)],
        "line_id long, line string",
    )
    shingle_sets_df = line_dedup._build_line_shingle_sets(lines_df, LineSimilarity())
    expected = [(length, len(shingles(text[:length]))) for length in range(1, 110)]
    assert_same_rows(shingle_sets_df.selectExpr("line_id", "size(shingles)"), expected)
    plan = get_query_plan(shingle_sets_df)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex(
        "Generate"
    )


def generate_templated_texts(
    count: int, id_chars: int = 8, alphabet: str = "0123456789"
) -> list[str]:
    """Generate synthetic order notifications that differ only in the order ID."""
    rng = random.Random(count)
    order_ids = ("".join(rng.choices(alphabet, k=id_chars)) for _ in range(count))
    return [
        f"Thank you for your order, number {order_id}, which has left our warehouse"
        for order_id in order_ids
    ]


@pytest.mark.parametrize("outsiders_per_shingle", [0, 2])
def test_skewed_buckets_do_not_miss_duplicates(
    spark, python_steps, monkeypatch, outsiders_per_shingle
):
    monkeypatch.setattr(line_dedup, "OUTSIDERS_PER_SHINGLE", outsiders_per_shingle)
    rng = random.Random(0)
    lines = generate_templated_texts(150, 7, "abc")
    texts = lines + [
        line[rng.randrange(9) :] + "!" * rng.randrange(5)
        for line in lines
        for _ in range(2)
    ]
    result_df = duplicate_lines(make_corpus_df(spark, texts))
    expected = brute_force_duplicate_lines(texts)
    assert 100 < len(expected) < len(texts) - 20
    assert_same_rows(
        result_df.select(
            "doc_id", "line_no", "kept_doc_id", "kept_line_no", "is_exact"
        ),
        expected,
    )
    assert python_steps(result_df) == []


def test_comparison_count_is_linear_for_templated_lines(spark, monkeypatch):
    comparisons = Counter()
    original_likely = line_dedup._likely
    original_pairs_with_hubs = line_dedup._pairs_with_hubs

    def count_candidate_pairs(candidates_df, *args):
        comparisons[count] += candidates_df.count()
        return original_likely(candidates_df, *args)

    def count_hub_pairs(members_df, *args):
        comparisons[count] += members_df.filter("line_id != hub").count()
        return original_pairs_with_hubs(members_df, *args)

    monkeypatch.setattr(line_dedup, "_likely", count_candidate_pairs)
    monkeypatch.setattr(line_dedup, "_pairs_with_hubs", count_hub_pairs)
    for count in (2000, 8000):
        duplicate_lines(make_corpus_df(spark, generate_templated_texts(count)))
    assert comparisons[8000] < 5 * comparisons[2000] and comparisons[8000] < 10 * 8000


def test_high_recall_just_above_threshold_and_no_false_positives(spark):
    pairs = [
        (line, replace_random_words(line, seed, 1 + seed % 3))
        for seed in range(1500)
        for line in [prose(seed, 20 * (1 + seed % 3))]
    ]
    similar_ids = {doc_id for doc_id, pair in enumerate(pairs) if jaccard(*pair) >= 0.8}
    assert 300 < len(similar_ids) < 1200 and LineSimilarity().recall(0.8) > 0.995
    detected_ids = {
        row.doc_id
        for row in duplicate_lines(
            make_corpus_df(spark, ["\n".join(pair) for pair in pairs])
        ).collect()
    }
    assert detected_ids <= similar_ids and len(detected_ids) >= 0.99 * len(similar_ids)


def test_short_lines_at_threshold_have_expected_recall(spark):
    rng, lengths = random.Random(0), [12, 17, 22, 27]
    lines = [
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in lengths
        for _ in range(2000)
    ]
    pairs = [(line, line[: -((len(line) - 7) // 5)]) for line in lines]
    assert all(jaccard(*pair) == 0.8 for pair in pairs)
    duplicates = duplicate_lines(
        make_corpus_df(spark, ["\n".join(pair) for pair in pairs])
    ).collect()
    recalls = [
        sum(len(lines[row.doc_id]) == length for row in duplicates) / 2000
        for length in lengths
    ]
    assert recalls == pytest.approx(
        [LineSimilarity().recall(0.8)] * len(lengths), abs=0.004
    )


def test_drops_only_duplicate_lines_in_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    assert jaccard("abcdefghijk", "abcdefghijkl") == 0.8
    rows = [
        (1, "abcdefghijk\n\nhome\r\nhome\n", "abcdefghijk\n\nhome\r\n", 1, 0),
        (2, "abcdefghijkl\nown line\n\n", "own line\n\n", 1, 1),
        (None, "home\nno id", "no id", 1, 0),
        (3, "twice\nhome", "twice", 1, 0),
        (3, "twice\nhome", "twice", 1, 0),
        (4, long_text, long_text, 0, 0),
        (5, replace_random_words(long_text, 0, 9), "", 1, 1),
        (6, None, None, 0, 0),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [row[1] for row in rows], [row[0] for row in rows])
    )
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert set(docs_df.columns) < set(deduplicated_df.columns)
    result_df = deduplicated_df.select(
        "doc_id", "text", "n_removed_lines", "n_fuzzy_lines", "removed"
    )
    assert_same_rows(result_df, [(row[0], *row[2:], "extra") for row in rows])


def test_empty_input_and_invalid_band_count(spark):
    assert drop_duplicate_lines(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        LineSimilarity(bands=0)


def test_job_removes_duplicate_lines(spark, tmp_path):
    make_corpus_df(
        spark, ["abcdefghijk\nhome", "home\nabcdefghijkl\nown", None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(0, "abcdefghijk\nhome", 0, 0), (1, "own", 2, 1), (2, None, 0, 0)]
    assert_same_rows(jobs.deduplicated_lines(spark, str(tmp_path)), expected)
