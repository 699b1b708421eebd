from __future__ import annotations

import pytest

from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def sample_documents(sample):
    return read_rows(sample, "documents")
