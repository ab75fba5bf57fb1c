from __future__ import annotations

import os

import pytest

from sigsieve.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to a dataset of about 1,000 collisions."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a dataset of about 10,000 collisions, large enough for training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
