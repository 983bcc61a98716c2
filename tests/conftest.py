import os
import sys

import pytest
from hypothesis import Phase, settings

from curbstop.session import build_session
from tests.dirty_tables import write_dirty_copy

# Every example runs a Spark job, so disable the deadline and skip shrinking, which would take minutes.
settings.register_profile(
    "spark", deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks once, to mimic a cluster."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(small_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("dirty"))
    write_dirty_copy(small_dir, target_dir)
    return target_dir
