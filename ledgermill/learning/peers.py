"""Find comparable companies by net margin, leverage and asset turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, try_divide

from ledgermill.functions.numbers import clip
from ledgermill.operators.company_years import company_years
from ledgermill.operators.neighbours import find_nearest_neighbours
from ledgermill.schemas import BALANCE, INCOME, GoldTables
from ledgermill.scratch import materialize

# Profile ratios as (numerator, denominator), and the bounds they are clipped to so outliers do not dominate distances.
PROFILE_RATIOS = {
    "margin": ("net_income", "revenue"),
    "leverage": ("total_liabilities", "total_assets"),
    "turnover": ("revenue", "total_assets"),
}
PROFILE_BOUNDS = {"margin": (-1, 1), "leverage": (0, 2), "turnover": (0, 3)}


def build_company_profiles(gold: GoldTables) -> DataFrame:
    """Compute each company's three ratios from the latest year in which all of them are available."""
    valid_years = company_years(gold, INCOME, BALANCE).filter(
        (col("revenue") > 0) & (col("total_assets") > 0)
    )
    ratios = {
        name: clip(try_divide(*operands), *PROFILE_BOUNDS[name])
        for name, operands in PROFILE_RATIOS.items()
    }
    by_company = valid_years.dropna(subset=["net_income", "total_liabilities"]).groupBy(
        "company_name"
    )
    return by_company.agg(
        *[max_by(ratio, "year").alias(name) for name, ratio in ratios.items()]
    )


def find_nearest_peers(gold: GoldTables, num_peers: int = 5) -> DataFrame:
    """Return each company's approximate nearest neighbours by profile, with their exact distances."""
    neighbours = find_nearest_neighbours(
        materialize(build_company_profiles(gold)),
        "company_name",
        PROFILE_BOUNDS,
        num_peers,
    )
    return neighbours.withColumnsRenamed(
        {"rank": "peer_rank", "neighbour": "peer_name"}
    )


def cluster_peers(gold: GoldTables, num_clusters: int = 6) -> DataFrame:
    """Return each company's profile with its zero-based k-means cluster ID."""
    profiles = materialize(build_company_profiles(gold))
    # MLlib's k-means requires at least two distinct points.
    if len(profiles.select(*PROFILE_BOUNDS).distinct().take(2)) < 2:
        return profiles.withColumn("cluster", lit(0))
    vectors = VectorAssembler(
        inputCols=list(PROFILE_BOUNDS), outputCol="features"
    ).transform(profiles)
    model = KMeans(k=num_clusters, maxIter=100, seed=0, predictionCol="cluster").fit(
        vectors
    )
    return model.transform(vectors).drop("features")
