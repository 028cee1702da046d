"""Fixtures for the sample corpus and temporary data directories."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts ordered by doc_id, which starts at 0."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def folder_with(tmp_path):
    """Return a function that writes DataFrames as Parquet tables to a temporary directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
