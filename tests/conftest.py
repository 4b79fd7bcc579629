import os

import pytest
from pyspark.sql import SparkSession

from tamiz.operators.lookup import ROW_LIMIT_SETTING
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the standard tables. TEST_DATA_SCALE selects the subfolder of TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small edge-case tables that cover ties, missing values and empty groups."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["broadcast", "joined"])
def any_lookup(request, spark):
    """Run a test twice: with default settings, and with no lookup table small enough to broadcast."""
    if request.param == "joined":
        spark.conf.set(ROW_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(ROW_LIMIT_SETTING)
