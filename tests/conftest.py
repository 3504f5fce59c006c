import os
from pathlib import Path

import pytest

from playmart.session import build_session
from playmart.storage import scratch
from playmart.storage.database import Database
from tests.awkward_data import write_edge_case_dataset, write_dataset
from tests.helpers import get_broadcast_row_counts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a daylight saving time zone; results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Disable the JVM's optimizing (C2) compiler, whose overhead outweighs its benefit on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def db(spark):
    return Database.scratch(spark)


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the row count of each table that is broadcast while materializing a scratch table."""
    row_counts, original_write = [], scratch._written

    def write_spy(df, path):
        row_counts.extend(get_broadcast_row_counts(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", write_spy)
    return row_counts


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the generated datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the generated, edge-case and empty dataset directories."""
    return request.getfixturevalue(request.param)
