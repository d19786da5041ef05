import os

import pytest
from pyspark.sql import SparkSession

from millwatch.session import default_settings, use_utc
from millwatch.storage.warehouse import Warehouse
from tests.odd_capture import write_edge_case_capture


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return use_utc(session)


@pytest.fixture(scope="session")
def capture():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory):
    return write_edge_case_capture(tmp_path_factory.mktemp("odd_capture"))


@pytest.fixture(params=["capture", "odd_capture"])
def any_capture(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that even small inputs cross partition boundaries."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
