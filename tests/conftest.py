from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from radlens.sources.schemas import SCHEMAS

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("radlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="radlens-test-ckpt-"))
    env = session.sparkContext.environment
    env["PYTHONPATH"] = os.pathsep.join([REPO, env.get("PYTHONPATH", "")]).rstrip(os.pathsep)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="radlens-test-")


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small tables built by a test as single files ``<folder>/<name>.parquet``.

    Rows go through the declared schemas, so types match the real feeds.
    """
    os.makedirs(folder, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).toArrow(), f"{folder}/{name}.parquet")
    return folder
