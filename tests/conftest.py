import os
import sys
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from clubtally import GymTables, Journal, build_session
from tests.awkward import generate_edge_case_rows
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a large UTC offset and shuffle partition coalescing disabled."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=7)
    )


@pytest.fixture
def gym(spark, tmp_path) -> Callable[..., GymTables]:
    """Return a factory that writes rows by table name and loads them; other tables are empty."""
    dataset_ids = count()

    def create_tables(**rows) -> GymTables:
        return GymTables.read(
            spark, write_tables(tmp_path / f"gym-{next(dataset_ids)}", rows)
        )

    return create_tables


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, str(tmp_path / "output"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
