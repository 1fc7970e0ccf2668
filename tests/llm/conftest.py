import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, data_root) -> str:
    """Write the smallest document sample plus edge-case rows to a temporary directory and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    edge_cases = [
        {"doc_id": 10_000 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pq.write_table(
        pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)]),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
