import os

import pytest


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
