import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(small_dir):
    """Return the rows of the small corpus, keyed and ordered by ``doc_id``."""
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in sorted(rows, key=lambda row: row["doc_id"])}
