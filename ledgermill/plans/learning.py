"""Jobs that train and apply machine learning models on the stored filings."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.learning import (
    concept_fields,
    forecasts,
    peers,
    semantic_search,
    wording,
)
from ledgermill.operators.passages import split_passages
from ledgermill.operators.skew import repartition_small_scan
from ledgermill.sources.tables import read_gold, read_table, read_tables


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's revenue one year ahead."""
    return forecasts.forecast_revenue(read_gold(spark, data_dir))


def predict_next_year_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company reports a loss in its next fiscal year."""
    return forecasts.predict_next_year_loss(read_gold(spark, data_dir))


def impute_operating_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated operating income for every company-year, to stand in where none was extracted."""
    return forecasts.impute_operating_income(read_gold(spark, data_dir))


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five approximate nearest neighbors."""
    return peers.find_nearest_peers(read_gold(spark, data_dir))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all companies into six groups by financial profile."""
    return peers.cluster_peers(read_gold(spark, data_dir))


def suggest_concept_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a metric for each unmapped numeric concept, for manual review."""
    return concept_fields.suggest_concept_fields(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map")
    )


def search_passages_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages for each filing and metric, ranked by semantic similarity."""
    return semantic_search.search_passages(read_table(spark, data_dir, "filing_texts"))


def find_reworded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that report a metric's value in any wording, using phrases learned from hand-labelled passages."""
    texts, labelled_passages = read_tables(
        spark, data_dir, "reworded_texts", "labelled_passages"
    )
    return wording.label_passages(
        split_passages(repartition_small_scan(texts, "file_name")),
        wording.learn_metric_phrases(labelled_passages),
    )
