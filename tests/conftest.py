"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from chalkbook.session import build_session
from chalkbook.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from chalkbook.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_tables
from tests.rows import read_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
    }
    session = build_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """A representative dataset large enough to evaluate estimates and trained models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory):
    """The smallest sample dataset with edge-case rows appended."""
    tables = read_tables(data_root / "sf0.001")
    edge_cases = make_edge_case_tables()
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        **{name: rows + edge_cases[name] for name, rows in tables.items()},
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(set_conf):
    """Force small datasets through the code paths for hot keys and tables too large to broadcast."""
    set_conf(MAX_GROUP_ROWS.name, "8")
    set_conf(MAX_BROADCAST_BYTES.name, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
