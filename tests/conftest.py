import pytest

from ledgermill.session import build_session
from ledgermill.sinks.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_data_dir, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local SparkSession. Its time zone is deliberately far from UTC, since results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the smallest sample dataset and the generated edge-case tables."""
    return (
        get_sample_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue("awkward_dir")
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
