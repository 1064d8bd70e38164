import pytest


@pytest.fixture(scope="session")
def corpus(data_root):
    """Return the directory of a 1,000-document sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_corpus(data_root):
    return str(data_root / "sf0.1")
