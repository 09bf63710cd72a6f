import os

import pytest
from pyspark import cloudpickle

import tests
from askloom.limits import DEFAULT_LIMITS
from askloom.session import create_session
from askloom.workspace import Workspace
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Days and hours must be UTC regardless of the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_dir):
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_TABLES, [])
    )


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "work space"))


@pytest.fixture
def set_limits(spark):
    """Override size limits for one test, so that small tables exercise the large-table code paths."""

    def override_limits(**limits):
        for name, value in limits.items():
            assert name in DEFAULT_LIMITS
            spark.conf.set(f"spark.askloom.limits.{name}", value)

    yield override_limits
    for name in DEFAULT_LIMITS:
        spark.conf.unset(f"spark.askloom.limits.{name}")
