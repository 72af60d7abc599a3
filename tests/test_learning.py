"""Tests for the ML models: accuracy on held-out data and handling of degenerate input."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from ledgermill.learning import forecasts
from ledgermill.learning.concept_fields import suggest_concept_fields
from ledgermill.learning.linear import fit_logistic_regression, fit_linear_regression
from ledgermill.learning.peers import PROFILE_BOUNDS, build_company_profiles
from ledgermill.learning.semantic_search import search_passages
from ledgermill.learning.wording import label_passages, learn_metric_phrases
from ledgermill.operators import neighbours
from ledgermill.operators.neighbours import find_nearest_neighbours
from ledgermill.plans import extraction, learning
from ledgermill.plans.common_sql import COMPANY_YEARS_CTE
from ledgermill.schemas import METRICS
from ledgermill.scratch import materialize
from ledgermill.sources.tables import read_gold, read_table, read_tables
from tests.support import (
    assert_same_rows,
    make_gold_rows,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    table,
    write_tables,
)

NEXT_YEAR_JOIN_SQL = f"""WITH {COMPANY_YEARS_CTE} FROM company_years a
    LEFT JOIN company_years b ON a.company_name = b.company_name AND b.year = a.year + 1"""


@pytest.fixture(scope="module")
def sample():
    return get_sample_data_dir("sf0.01")


def test_revenue_forecast_beats_no_change_baseline(spark, sample):
    labelled_pdf = learning.forecast_revenue(spark, sample).toPandas().dropna()
    errors = np.abs(
        np.log(
            labelled_pdf[["predicted_revenue", "revenue"]].div(
                labelled_pdf.next_revenue, axis=0
            )
        )
    ).median()
    assert len(labelled_pdf) >= 200 and errors.predicted_revenue <= 0.9 * errors.revenue


def test_loss_probabilities_beat_constant_baseline(spark, sample):
    labelled_pdf = learning.predict_next_year_loss(spark, sample).toPandas().dropna()
    labels = labelled_pdf.next_loss.astype(float)
    assert len(labelled_pdf) >= 200 and (
        (labelled_pdf.loss_probability - labels) ** 2
    ).mean() <= 0.7 * labels.var(ddof=0)


def test_imputed_operating_income_beats_median_margin_baseline(spark, sample):
    labelled_pdf = learning.impute_operating_income(spark, sample).toPandas().dropna()
    margin = labelled_pdf.reported / labelled_pdf.revenue
    error = (
        (labelled_pdf.estimate / labelled_pdf.revenue - margin)[labelled_pdf.is_test]
        .abs()
        .median()
    )
    assert (
        error
        <= 0.5
        * (margin[labelled_pdf.is_test] - margin[~labelled_pdf.is_test].median())
        .abs()
        .median()
    )


@pytest.mark.parametrize(
    "job, rows, low, high",
    [
        (
            learning.forecast_revenue,
            "a.revenue, if(b.revenue > 0, b.revenue, NULL) WHERE a.year >= 2021",
            np.finfo(float).tiny,
            np.finfo(float).max,
        ),
        (
            learning.predict_next_year_loss,
            "b.net_income < 0 WHERE a.year >= 2021 AND a.net_income IS NOT NULL",
            0,
            1,
        ),
        (
            learning.impute_operating_income,
            "a.year >= 2021, a.revenue, a.operating_income WHERE a.net_income IS NOT NULL",
            np.finfo(float).min,
            np.finfo(float).max,
        ),
    ],
    ids=["revenue", "loss", "operating income"],
)
def test_every_edge_case_gets_prediction_in_valid_range(
    spark, awkward_dir, job, rows, low, high
):
    actual = collect_rows(job(spark, awkward_dir))
    expected = run_sql(
        f"{NEXT_YEAR_JOIN_SQL} SELECT a.company_name, a.fiscal_year, {rows} AND a.revenue > 0",
        awkward_dir,
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert actual and all(low <= row[-1] <= high for row in actual)


@pytest.mark.parametrize(
    "model",
    [
        forecasts.forecast_revenue,
        forecasts.predict_next_year_loss,
        forecasts.impute_operating_income,
    ],
)
def test_predictions_are_deterministic_and_do_not_leak_future_data(
    spark, sample, model
):
    def predict_2021(gold) -> dict:
        return {
            row[0]: row[-1]
            for row in collect_rows(model(gold).where("fiscal_year = '2021'"))
        }

    gold = read_gold(spark, sample)
    assert predict_2021(gold) == predict_2021(
        gold._replace(documents=gold.documents.where("fiscal_year <= '2021'"))
    )


def assert_high_neighbour_recall(actual: list[tuple], points: dict[str, tuple]) -> None:
    coordinates = np.array(list(points.values()))
    k = min(5, len(points) - 1)
    hits = 0
    neighbours_by_point = {name: [] for name in points}
    for name, rank, neighbour, distance in sorted(actual):
        neighbours_by_point[name].append((distance, neighbour))
        assert rank == len(neighbours_by_point[name]) and neighbour != name
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(points[name], points[neighbour]))
        )
    for name, neighbours in neighbours_by_point.items():
        assert len(set(neighbours)) == k and neighbours == sorted(neighbours)
        kth_distance = np.sort(np.linalg.norm(coordinates - points[name], axis=1))[k]
        hits += sum(distance <= kth_distance + 1e-12 for distance, _ in neighbours)
    assert hits >= 0.9 * len(actual)


def test_approx_nearest_peers_have_high_recall(spark, data_dir):
    profiles = {
        name: point
        for name, *point in collect_rows(
            build_company_profiles(read_gold(spark, data_dir))
        )
    }
    assert_high_neighbour_recall(
        collect_rows(learning.approx_nearest_peers(spark, data_dir)), profiles
    )


@pytest.mark.parametrize("size", [1, 3, 4500])
def test_neighbour_recall_is_high_with_many_duplicate_points(spark, size):
    coordinates = np.random.default_rng(0).random((size, 3))
    coordinates[: size // 3] = 1.0
    points = {f"p{i}": tuple(point) for i, point in enumerate(coordinates.tolist())}
    points_df = materialize(
        spark.createDataFrame(
            [(name, *point) for name, point in points.items()], ["name", *"xyz"]
        )
    )
    assert_high_neighbour_recall(
        collect_rows(
            find_nearest_neighbours(points_df, "name", dict.fromkeys("xyz", (0, 1)), 5)
        ),
        points,
    )


def test_peer_clusters_are_compact_and_converged(spark, sample):
    actual = learning.peer_clusters(spark, sample).toArrow()
    profiles_sql = f"""WITH {COMPANY_YEARS_CTE} SELECT company_name, least(greatest(net_income / revenue, -1), 1),
        least(greatest(total_liabilities / total_assets, 0), 2), least(revenue / total_assets, 3) FROM company_years
        WHERE revenue > 0 AND total_assets > 0 AND net_income + total_liabilities IS NOT NULL
        QUALIFY year = max(year) OVER (PARTITION BY company_name)"""
    assert_same_rows(actual.drop_columns("cluster"), run_sql(profiles_sql, sample))

    points = actual.select(list(PROFILE_BOUNDS)).to_pandas().to_numpy()
    clusters = actual["cluster"].to_numpy()
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_suggestions_recover_held_out_fields_without_label_leakage(spark, sample):
    suggestions_pdf = learning.suggest_concept_fields(spark, sample).toPandas()
    held_out_pdf = suggestions_pdf.dropna()
    assert (
        len(held_out_pdf) >= 15
        and (held_out_pdf.mapped_field == held_out_pdf.suggested_field).mean() >= 0.5
    )
    assert (
        suggestions_pdf.name.is_unique
        and suggestions_pdf.suggested_field.isin(METRICS).all()
        and suggestions_pdf.confidence.between(0, 1).all()
    )

    elements_df, concept_map_df = read_tables(
        spark, sample, "tagged_elements", "concept_map"
    )
    relabelled_df = concept_map_df.withColumn(
        "field", expr("if(priority >= 5, 'revenue', field)")
    )
    rerun_df = suggest_concept_fields(
        elements_df.union(elements_df), relabelled_df
    ).drop("mapped_field")
    assert set(collect_rows(rerun_df)) == set(
        suggestions_pdf.drop(columns="mapped_field").itertuples(index=False, name=None)
    )


def test_search_retrieves_passages_containing_metric_values(spark, sample):
    grounded_df = (
        extraction.ground_metrics_in_text(spark, sample)
        .where("grounded")
        .select("file_name", "metric", "value")
    )
    retrieved = {
        (row.file_name, row.question, float(number.replace(",", "")))
        for row in learning.search_passages_by_meaning(spark, sample).collect()
        for number in re.findall(r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?", row.passage)
    }
    assert (
        np.mean(
            [
                (name, metric, abs(value)) in retrieved
                for name, metric, value in collect_rows(grounded_df)
            ]
        )
        >= 0.95
    )


def test_search_retrieves_passage_with_no_query_term_overlap(spark):
    corpus = {
        "teaches": "Revenue, or turnover, grew\nTurnover is revenue\nThe fleet has lorries\nLorries joined the fleet",
        "asked": "New lorries arrived\n\nTurnover doubled",
        "blank": "",
        "null": None,
    }
    texts_df = table(
        spark,
        "filing_texts",
        [{"file_name": name, "text": text} for name, text in corpus.items()],
    )
    result_df = search_passages(texts_df, {"sales": "revenue"}, 1)
    assert collect_rows(
        result_df.where("file_name = 'asked'").select("line_no", "passage")
    ) == [(2, "Turnover doubled")]


def test_search_has_no_term_collisions_in_large_vocabulary(spark):
    def make_word(index: int) -> str:
        return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(index))

    lines = [
        " ".join(make_word(i) for i in range(start, start + 51))
        for start in range(0, 102_000, 51)
    ]
    texts_df = table(
        spark, "filing_texts", [{"file_name": "a", "text": "\n".join(lines)}]
    )
    result_df = search_passages(
        texts_df, {str(i): make_word(i) for i in range(0, 102_000, 9001)}, 1
    )
    expected = [(str(i), i // 51) for i in range(0, 102_000, 9001)]
    assert_same_rows(result_df.select("question", "line_no"), expected)


def test_learned_phrases_label_held_out_passages_with_high_precision_and_recall(
    spark, sample
):
    labelled_df = read_table(spark, sample, "labelled_passages")
    held_out_df = labelled_df.where("passage_id % 5 = 0").withColumnRenamed(
        "metric", "label"
    )
    predictions = label_passages(
        held_out_df, learn_metric_phrases(labelled_df.where("passage_id % 5 != 0"))
    ).collect()
    num_correct = sum(row.metric == row.label for row in predictions)
    assert (
        num_correct >= 0.9 * len(predictions)
        and num_correct >= 0.8 * held_out_df.dropna(subset="label").count()
    )


def test_regressions_fit_on_very_few_rows(spark):
    df = spark.range(14).selectExpr(
        "id - 6.5D AS a", "id % 2 AS b", "id % 3 AS c", "1 AS d"
    )
    probability_col = fit_logistic_regression(df, list("abcd"), col("a") > 0)
    assert all(
        abs(probability - (a > 0)) < 0.2
        for a, probability in df.select("a", probability_col).collect()
    )
    prediction_col = fit_linear_regression(df.where("abs(a) < 1"), ["a"], 2 * col("a"))
    assert df.select(prediction_col).first()[0] == pytest.approx(-13, rel=0.01)


def test_neighbours_are_independent_of_partition_count_and_chunk_size(
    spark, configure, monkeypatch
):
    points_df = materialize(
        spark.range(1500).selectExpr("id", "rand(1) AS x", "rand(2) AS y")
    )
    results = []
    for num_partitions, chunk_size in ((4, 10_000), (200, 2)):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        monkeypatch.setattr(neighbours, "REACHES_PER_STRETCH", chunk_size)
        results.append(
            collect_rows(
                find_nearest_neighbours(
                    points_df, "id", dict.fromkeys("xy", (0, 1)), 5, curves=1
                )
            )
        )
    assert_same_rows(*results)


@pytest.mark.parametrize("companies", [0, 2])
def test_jobs_handle_insufficient_training_data(spark, tmp_path, companies):
    filings = [
        {"company_name": str(n), "fiscal_year": "2021", **dict.fromkeys(METRICS, 1)}
        for n in range(companies)
    ]
    elements = [
        {"file_name": "a", "position": n, "name": str(n)} for n in range(companies)
    ]
    input_dir = write_tables(
        tmp_path, tagged_elements=elements, **make_gold_rows(filings)
    )
    for job in (
        learning.forecast_revenue,
        learning.predict_next_year_loss,
        learning.impute_operating_income,
        learning.approx_nearest_peers,
        learning.peer_clusters,
        learning.suggest_concept_fields,
    ):
        assert len(job(spark, input_dir).collect()) == companies
    assert learning.search_passages_by_meaning(spark, input_dir).collect() == []
