import os
from pathlib import Path

import pytest

from flockplan.queries.dataset import Dataset
from flockplan.session import build_session, materialize
from tests import brute_force, sample_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "flockplan tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.ui.retainedExecutions": "10",
            # Results must not depend on the time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return sample_tables.write_tables(
        sample_tables.awkward(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Dataset:
    return _with_materialized_problems(Dataset(spark, awkward_dir))


@pytest.fixture(scope="session")
def awkward_trips(awkward_dir) -> dict[str, brute_force.Trip]:
    return brute_force.read_trips(awkward_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Dataset:
    return _with_materialized_problems(Dataset(spark, sample_dir))


@pytest.fixture(scope="session")
def sample_trips(sample_dir) -> dict[str, brute_force.Trip]:
    return brute_force.read_trips(sample_dir)


def _with_materialized_problems(dataset: Dataset) -> Dataset:
    dataset.menus = materialize(dataset.menus)
    dataset.problems = materialize(dataset.problems)
    return dataset
