"""Fixture providing the sample documents as (doc_id, text) tuples."""

import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def sample_docs(tables_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(tables_dir, "documents")
    ]
