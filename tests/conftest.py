import os
from pathlib import Path

import hypothesis
import pytest

from quadbyte.parallel import joins
from quadbyte.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.helpers import write_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "8",
    "spark.driver.memory": "4g",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.retainedStages": "100000",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}

# Disable deadlines because load from the Spark JVM makes per-example timings unreliable.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    """A local session with a large UTC offset, to catch results that depend on the time zone."""
    session = build_session("local[*]", **SPARK_CONF)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty input tables."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> None:
    """Run a test with the default broadcast limit, then with a zero limit to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
