import os
from pathlib import Path

import pytest

from edgeloom.plans.settings import BROADCAST_MAX_ROWS, SLICE_MAX_ROWS, SLICE_MIN_ROWS
from edgeloom.session import build_session

pytest.register_assert_rewrite(
    "tests.models", "tests.query_checks", "tests.query_laws", "tests.saved_outputs"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def slices_of(configure):
    """Force large-input code paths on small data by capping slice size and disabling broadcasts."""

    def set_slice_limits(max_rows, at_least=None):
        configure(
            {
                SLICE_MIN_ROWS.key: at_least or max_rows,
                SLICE_MAX_ROWS.key: max_rows,
                BROADCAST_MAX_ROWS.key: 0,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )

    return set_slice_limits
