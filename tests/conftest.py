"""Shared pytest fixtures, including the local Spark session used by all tests."""

import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from gramsieve import session_builder
from tests.helpers import MODEL_SIZE_SETTINGS, override_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[4, 2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.ui.showConsoleProgress", "false")
        # Cap idle threads and UI history, which would otherwise accumulate over thousands of small queries.
        .config("spark.sql.shuffleExchange.maxThreadThreshold", "64")
        .config("spark.sql.resultQueryStage.maxThreadThreshold", "64")
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.ui.retainedJobs", "100")
        .config("spark.ui.retainedStages", "100")
        .config("spark.buffer.pageSize", "1m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def mount(configure, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only resolves with the session's Hadoop configuration."""
    mount_table = uuid.uuid4().hex
    configure({f"fs.viewfs.mounttable.{mount_table}.link./in": tmp_path.as_uri()})
    return f"viewfs://{mount_table}/in"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(override_settings(spark, settings))


@pytest.fixture(params=list(MODEL_SIZE_SETTINGS))
def any_size(request, configure):
    """Parametrize a test over every code path selected by model size."""
    configure(MODEL_SIZE_SETTINGS[request.param])
