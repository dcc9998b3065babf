from __future__ import annotations

import pytest

from tests.llm.corpora import write_documents, make_edge_case_docs, read_docs
from tests.support import get_sample_dir


@pytest.fixture(scope="session", params=["mixed", "empty"])
def corpus(request, tmp_path_factory):
    """Return a corpus directory with either sample and edge-case documents or no documents."""
    docs = (
        read_docs(get_sample_dir("sf0.001")) + make_edge_case_docs()
        if request.param == "mixed"
        else []
    )
    return write_documents(tmp_path_factory.mktemp(request.param), docs)
