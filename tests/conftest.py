import os
from pathlib import Path

import pytest

from tests.made_up import make_edge_case_tables, make_synthetic_tables
from tests.support import write_catalog
from tillwise import Catalog
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Catalog:
    return Catalog(
        spark,
        write_catalog(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
        ),
    )


@pytest.fixture(scope="session")
def planted(spark, tmp_path_factory) -> Catalog:
    return Catalog(
        spark,
        write_catalog(tmp_path_factory.mktemp("planted"), make_synthetic_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Catalog:
    return Catalog(spark, write_catalog(tmp_path_factory.mktemp("empty"), {}))
