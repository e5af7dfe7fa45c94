import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from dockside.operators.windows import SPLIT_THRESHOLD_CONF
from dockside.registry import QUERIES
from dockside.session import build_session, session_options
from dockside.sources.files import Location
from tests.messy_data import generate_messy_tables, write_tables
from tests.rows import nulls_first

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession in a time zone with a large UTC offset."""
    session = build_session(
        "dockside tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the session config for the current test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(session_options(spark, options))


@pytest.fixture
def split_small_groups(configure: Callable[[dict[str, str]], None]) -> None:
    """Lower the split threshold so that even small groups are split across tasks."""
    configure({SPLIT_THRESHOLD_CONF: "3"})


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path / "lake"))


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run a query on the given input rows, and return some or all columns as sorted tuples."""

    def run_query(query: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = QUERIES[query](spark, write_tables(tmp_path, **tables))
        rows = result_df.select(*(columns or result_df.columns)).toArrow().to_pylist()
        return sorted((tuple(row.values()) for row in rows), key=nulls_first)

    return run_query


@pytest.fixture(scope="session")
def samples() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
