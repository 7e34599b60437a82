import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="edgewise-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="edgewise-test-")


def parse_graph(spec: str) -> list[tuple[int, int]]:
    """``"1=2 1>3"``: ``a>b`` is one edge row, ``a=b`` one row each way."""
    rows = []
    for token in spec.split():
        if "=" in token:
            a, b = map(int, token.split("="))
            rows += [(a, b), (b, a)]
        else:
            a, b = map(int, token.split(">"))
            rows.append((a, b))
    return rows


GRAPHS = {
    "basic": "1=2 1>3 2>3 3>4 4>5 5>3 6>1 5>7",
    "friends": "1=2 1=3 2=3 2=4 3=4 4=5 3=6 1>4 5>6",
    "multi": "1>2 1>2 2>3 3>2 3>2 1=3",
    "loop": "1>1 1=2",
    "loop2": "1>1 1>1",
    "ring": "1>2 2>3 3>1",
    "chain": "1>2 2>3",
    "k3": "1=2 1=3 2=3",
    "star": "0=1 0=2 0=3 0=4",
    "empty": "",
}


@pytest.fixture(scope="session")
def graph(spark):
    def make(name_or_spec: str):
        spec = GRAPHS.get(name_or_spec, name_or_spec)
        return spark.createDataFrame(parse_graph(spec), "src bigint, dst bigint")
    return make


def as_set(df):
    return {tuple(r) for r in df.collect()}
