from __future__ import annotations

import pytest
from hypothesis import settings

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to a data folder with 1,000 documents."""
    return str(data_root / "sf0.01")
