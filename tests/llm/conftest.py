"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_folder) -> list[dict]:
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
