import os

import pytest
from pyspark.sql import DataFrameWriter

from cartlake.session import build_session
from tests.archives import make_messy_archive, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("cartlake tests", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small data spans all shuffle partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plans of Parquet writes and return a function that filters them by path substring."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring: [plan for path, plan in writes if substring in path]


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("messy"), make_messy_archive())


@pytest.fixture
def archive_dir(tmp_path_factory):
    """Return a function that writes an archive to a new temporary directory."""
    return lambda archive: write_archive(tmp_path_factory.mktemp("archive"), archive)
