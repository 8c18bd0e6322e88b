"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from tests.support import awkward_tables
from tests.support.frames import LOW_LIMITS_CONF
from tilltrail.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one far from UTC with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail on plans that contain an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Path to a realistic dataset with about 20,000 log lines."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    """Path to a realistic dataset large enough to evaluate estimates and trained models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small edge-case dataset with ties, boundary values, hot keys and malformed lines."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so small test data triggers the plans for hot keys and lookups too large to broadcast."""
    with temporary_settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    """Run a test with both the small-data and large-data query plans."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
