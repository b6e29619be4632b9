import itertools
import os
from contextlib import chdir, contextmanager
from pathlib import Path

import pytest

from gridtally.jobs import JOBS
from gridtally.operators import joins, ordering
from gridtally.session import get_session
from gridtally.sources import files
from tests import odd_tables
from tests.building import make_data_folder

# The event log is only read for task sizes, so exclude the query plan events that would dominate it.
_PLAN_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST transitions. Results must not depend on the time zone.

    The session starts outside the repository so that, as on a cluster, its tasks can't import the package.
    """
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Rome",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_PLAN_EVENTS),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        return get_session("gridtally-tests", settings)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling partition coalescing, broadcasts and window-based ordering."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 0)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder that holds the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return make_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return make_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Return a function that runs a job by name on a data folder containing only the given rows."""

    def run(name: str, tables: dict, **options):
        return JOBS[name](
            spark,
            make_data_folder(tmp_path_factory.mktemp("tables"), **tables),
            **options,
        )

    return run


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that simulates a failure just before the ``nth`` commit to a table."""

    @contextmanager
    def inject_commit_failure(table_name: str, nth: int = 1):
        original_publish = files.publish_text
        commit_counter = itertools.count(1)

        def publish_or_fail(spark, path, text):
            if f"/{table_name}/versions/" in path and next(commit_counter) == nth:
                raise RuntimeError("simulated stop")
            original_publish(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(files, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
