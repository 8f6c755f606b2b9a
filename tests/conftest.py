from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from daybook.schemas import INPUT_TABLES
from daybook.session import build_session
from tests.awkward_data import TableGenerator
from tests.helpers import MULTI_TASK_CONF, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Disable the JVM's optimising compiler: its overhead outweighs the gain for thousands of tiny jobs.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "daybook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Duser.timezone=UTC -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables"
    )


@pytest.fixture(scope="session")
def sample_dir(samples_root: str) -> str:
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    generator = TableGenerator(seed=1)
    return write_inputs(
        tmp_path_factory.mktemp("awkward"),
        **{name: getattr(generator, name)() for name in INPUT_TABLES},
    )


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    for name, value in MULTI_TASK_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in MULTI_TASK_CONF:
        spark.conf.unset(name)
