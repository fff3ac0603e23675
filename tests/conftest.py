import os

import pytest
from pyspark.sql import SparkSession

from emberline.operators import segments
from tests.awkward_data import write_edge_case_tables

# The suite runs thousands of queries too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # An unusual UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def tiny_segments(spark, monkeypatch):
    """Treat any key with a dozen rows as a hot key and split it into segments of about three rows."""
    monkeypatch.setattr(segments, "POINTS_PER_SEGMENT", 3)
    spark.conf.set(segments.MIN_ROWS_SETTING, "1")
    yield
    spark.conf.unset(segments.MIN_ROWS_SETTING)


@pytest.fixture
def small_tasks(spark):
    """Target 1,000 rows per task, with a sampling rate high enough to estimate that size."""
    settings = {"spark.emberline.taskRows": "1000", segments.MIN_ROWS_SETTING: "200"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["whole keys", "cut keys"])
def either_plan(request):
    """Run a test both with and without splitting hot keys into segments."""
    if request.param == "cut keys":
        request.getfixturevalue("tiny_segments")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample tables, then on the edge-case tables with hot-key splitting."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_segments")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def small_arrow_batches(spark):
    """Make even small groups span multiple Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
