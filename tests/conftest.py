import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    ]
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Tests run many tiny jobs, so compilation and checksum files dominate the runtime.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.driver.extraJavaOptions", " ".join(java_options))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving time, which must not affect any result.
        .config("spark.sql.session.timeZone", "Europe/London")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map each shop dataset, provided or generated by `awkward_data`, to its directory."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    dirs = {name: str(data_root / name) for name in ("sf0.001", "sf0.01")}
    for name, make_tables in awkward_data.DATA_SETS.items():
        dirs[name] = awkward_data.write_tables(
            make_tables(), tmp_path_factory.mktemp(name)
        )
    return dirs


@pytest.fixture(params=["sf0.01", *awkward_data.DATA_SETS])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def settings_of(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
