"""Fixtures for the edge-case, empty and realistic corpus directories."""

import pytest

from tests.llm.support import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def realistic_corpus(data_folder) -> str:
    return str(data_folder / "sf0.01")
