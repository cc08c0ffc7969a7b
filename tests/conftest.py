import os
from contextlib import chdir, contextmanager
from pathlib import Path

import pytest

from slowfleet.session import build_session, session_settings
from tests.support import FORCE_SPLIT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the repository so Python workers can't import the package, as on a cluster's executors.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, spark):
    """Run a test once with the defaults and once with a size limit so low that nearly every group is split."""
    with session_settings(
        spark, FORCE_SPLIT_CONF if request.param == "split groups" else {}
    ):
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that makes a job fail after writing its data but before committing it."""

    def fail_commit(*_):
        raise OSError("stopped before the commit")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before the commit"
        ):
            patch.setattr("slowfleet.sinks.store.create_marker", fail_commit)
            yield

    return inject_commit_failure
