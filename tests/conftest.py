"""Shared fixtures: a Spark session, the stored sample study, and a small study of edge cases."""

import os
from contextlib import ExitStack, contextmanager
from itertools import count

import pytest

from karyoflow.session import build_session
from karyoflow.storage.files import Files
from tests.support import odd_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A time zone with daylight saving time exposes unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Force sorts above this row count to spill, as they do on real data.
        "spark.shuffle.spill.numElementsForceSpillThreshold": "20000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": f"file:{tmp_path_factory.mktemp('shared')}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as cleanup:

        def apply_settings(settings):
            for key, value in settings.items():
                previous = spark.conf.get(key, None)
                if previous is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous)
                spark.conf.set(key, value)

        yield apply_settings


@pytest.fixture
def stop_at_rename():
    """Return a context manager that fails a job just before the n-th rename, with output staged but uncommitted."""

    @contextmanager
    def inject_failure(fail_on_call):
        call_counter = count(1)
        original_rename = Files.rename

        def rename_or_fail(files, source, target):
            if next(call_counter) == fail_on_call:
                raise RuntimeError("stopped by the test")
            original_rename(files, source, target)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Files, "rename", rename_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def stored_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    study_dir = tmp_path_factory.mktemp("odd_study")
    odd_study.write(study_dir, odd_study.generate_tables())
    return str(study_dir)


@pytest.fixture(params=["odd_dir", "stored_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
