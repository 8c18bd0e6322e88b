"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS
from tilltrail.sources.tables import get_table_path


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return (doc_id, text) pairs for 1,000 realistic documents, sorted by ID."""
    table = pq.read_table(
        get_table_path(sample_dir, "documents"), columns=["doc_id", "text"]
    )
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(
    params=[EDGE_CASE_ROWS, [(1, None), (2, "")], []],
    ids=["odd rows", "no text", "no rows"],
)
def awkward_rows(request):
    """Parametrize a test over edge-case rows, rows without text, and empty input."""
    return request.param
