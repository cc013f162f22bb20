import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_market) -> str:
    """Return the sample market directory, which also contains the corpus tables."""
    return sample_market
