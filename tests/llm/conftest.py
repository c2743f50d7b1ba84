import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` pairs."""

    def make_documents_df(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(pairs, "doc_id long, text string")

    return make_documents_df
