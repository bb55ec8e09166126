import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from counterweight.session import build_session, temporary_settings
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import release_scratch
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch()
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    return write_edge_case_dataset(small_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def meter(spark):
    """Return an accumulator that counts rows read from DataFrames wrapped by ``with_row_counter``."""
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def started_jobs(spark, request):
    """Submit the jobs for a module's selected tests and yield their futures, keyed by ``(job, data_set)``.

    Query planning dominates the runtime on small data, so several jobs run concurrently.
    """

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["job"], params["data_set"]): pool.submit(
            run_job, params["job"], request.getfixturevalue(params["data_set"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)
