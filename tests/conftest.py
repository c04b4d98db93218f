"""Shared fixtures for the Spark session and the input data folders."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from pricewright.operators.ordered import MIN_RANGE_ROWS
from pricewright.operators.skew import BROADCAST_BYTES
from pricewright.session import build_session
from tests.support import awkward_tables
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Thousands of small plans fill the JVM code cache and Spark's execution history.
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def small_ranges(spark):
    """Force ordered groups to split across tasks even though the tables are small."""
    spark.conf.set(MIN_RANGE_ROWS, "3")
    yield
    spark.conf.unset(MIN_RANGE_ROWS)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample and edge-case datasets, splitting groups in the latter."""
    if request.param == "awkward":
        request.getfixturevalue("small_ranges")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcasts(spark):
    """Make every size-checked table exceed the broadcast threshold."""
    spark.conf.set(BROADCAST_BYTES, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, and return its rows as sorted tuples."""

    def run_job(job, options=None, **tables):
        return collect_sorted_tuples(
            job(spark, write_tables(tmp_path, **tables), **(options or {}))
        )

    return run_job


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        plans.append(
            writer._df._sc._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
