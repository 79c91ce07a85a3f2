import os
import tempfile

import pytest

from folio.session import build_session


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="folio-tests-")
    s = build_session("local[4]", "folio-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": shared,
        "spark.driver.memory": "6g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def library(spark, tmp_path):
    """A function that writes the given rows as tables, and all other tables
    empty, and returns their folder."""
    from folio.sources.schemas import ALL_TABLES, SCHEMAS

    def write(**rows):
        for name in ALL_TABLES:
            spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
        return f"{tmp_path}/in"

    return write
