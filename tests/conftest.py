import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from lauter.jobs.setup import set_up
from lauter.session import build_session
from lauter.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_tables

# Each example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "4",
            # Skip checksum files, which double the cost of writing many small partitions.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest sample dataset whose full runs meet the minimum volume."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    sandbox = Warehouse.sandbox(spark)
    set_up(spark, sandbox)
    return sandbox
