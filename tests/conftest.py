import os
from pathlib import Path

import pytest

from tapeline import schemas
from tapeline.session import build_session
from tests import awkward
from tests.rows import add_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler, which only adds overhead on inputs this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Without its native library, Hadoop spawns a subprocess for every checksum file and every rename.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("tests", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.TABLES.items():
        add_file(data_dir, table_name, rows[::2])
        add_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a dataset of empty tables, except for the product list, which requires at least one row."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in schemas.TABLES:
        add_file(
            data_dir,
            table_name,
            [{"symbol": "AAA-USD"}] if table_name == "product_list" else [],
        )
    return str(data_dir)
