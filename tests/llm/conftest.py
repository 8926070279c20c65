import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_corpus(sample_site) -> str:
    return sample_site


@pytest.fixture(scope="session")
def sample_documents(sample_corpus) -> list[dict]:
    return sorted(read_rows(sample_corpus, "documents"), key=lambda doc: doc["doc_id"])
