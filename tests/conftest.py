import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from distsim.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="distsim-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": scratch,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def lines_df(spark, lines, with_shard=False):
    """A corpus lines table from a list of raw text lines."""
    if with_shard:
        rows = [(i, "s.txt", None, line) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "line_id bigint, shard string, arrived_at timestamp, line string")
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def pair_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "pair_line bigint, line string")
