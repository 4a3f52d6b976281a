import os

import pytest


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
