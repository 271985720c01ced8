import pytest
from pyspark.sql import DataFrameWriter

from holdfast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, treated_as_large, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "holdfast-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large(spark):
    """Force operators to use their large-table code paths, regardless of input size."""
    with treated_as_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run the test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("large")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the untruncated physical plan of every Parquet write, including staging writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A data directory with nulls, ties, boundary values and heavy skew towards one user."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A data directory whose tables are empty."""
    return write_sources(tmp_path_factory.mktemp("empty"))
