import os
from pathlib import Path

import pytest

from milepost.session import build_session
from tests.lakes import SmallLake
from tests.odd_lake import build_edge_case_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("milepost-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample lakes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample lakes.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_lake(spark, tmp_path_factory) -> str:
    """An edge-case lake with nulls, duplicates, NaNs and malformed text."""
    return build_edge_case_lake(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session", params=["sample", "odd"])
def any_lake(request, samples, odd_lake) -> str:
    """Parametrize a test over a sample lake and the edge-case lake."""
    return odd_lake if request.param == "odd" else str(samples / "sf0.001")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data spans partitions as large data would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def lake(spark, tmp_path) -> SmallLake:
    """An empty lake for the test to populate."""
    return SmallLake(tmp_path / "lake")


@pytest.fixture
def location(tmp_path) -> str:
    """A temporary path for a catalog or other output."""
    return str(tmp_path / "store")
