"""Corpus test fixtures, built from the smallest sample dataset plus edge-case rows."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    """Create a directory with a multi-file `documents` table and a `benchmark` table."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = pq.read_table(sample_dir / "documents.parquet")
    ids = [-(2**63), 2**63 - 1, *range(10**6, 10**6 + len(EDGE_CASE_TEXTS))]
    edge_case_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, EDGE_CASE_TEXTS)
    ]
    documents = pa.concat_tables(
        [pa.Table.from_pylist(edge_case_rows, documents.schema), documents]
    )
    pq.write_to_dataset(
        documents,
        corpus_dir / "documents.parquet",
        max_rows_per_file=80,
        row_group_size=80,
    )
    pq.write_table(
        pq.read_table(sample_dir / "benchmark.parquet"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Map each document ID in `corpus` to its text, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }
