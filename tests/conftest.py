import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seasonlake.session import build_session
from tests.builders import DataFrameBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # Even a tiny broadcast table holds a memory page until its DataFrame is garbage collected.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any time zone dependence.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def build(spark) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
