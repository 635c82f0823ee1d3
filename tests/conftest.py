import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfmark import settings
from shelfmark.plans.warehouse import Warehouse
from shelfmark.session import build_session
from tests import building

# Lower the thresholds so that a few hundred rows exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS.key: 20,
    settings.BROADCAST_BYTES.key: 0,
    settings.INLINE_ENTRIES.key: 1,
    settings.TASK_EDGES.key: 150,
    settings.WIDE_GROUP_SIZE.key: 6,
    settings.FAN_OUT.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        # The suite runs hundreds of tiny jobs that finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": 3,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", config)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_scale(configure: Callable[[dict], None]) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=["small", "large"])
def any_scale(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    configure(LARGE_SCALE_CONF if request.param == "large" else {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return building.write_collection(
        tmp_path_factory.mktemp("awkward"), building.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return building.write_collection(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
