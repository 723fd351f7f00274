"""Shared corpus fixture used by most operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, stored, write_corpus


@pytest.fixture(scope="session")
def mixed_corpus(small, tmp_path_factory):
    """Write the ``small`` corpus with the edge-case texts appended."""
    rows = [tuple(row.values()) for row in stored(small).values()]
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        [*rows, *enumerate(EDGE_CASE_TEXTS, start=10_000)],
    )
