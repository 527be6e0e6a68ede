import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from cutline.operators.slices import MIN_SLICE_ROWS_SETTING
from cutline.session import build_session
from tests.awkward import write_edge_case_tables

# The suite runs thousands of tiny jobs, which finish faster without the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice threshold so that even small groups are treated as skewed and sliced."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_slicing(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
