import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(data_dir, tmp_path_factory) -> str:
    """Copy the sample corpus, append edge-case texts and nulls, and return the new path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "benchmark": [{"item_id": -1}],
        "labels": [{"doc_id": -1}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def sample(corpus_dir) -> dict[str, dict[int, dict]]:
    """Return the rows of each table in `corpus_dir`, keyed by ID."""
    id_columns = {"documents": "doc_id", "labels": "doc_id", "benchmark": "item_id"}
    return {
        name: {
            row[id_column]: row
            for row in pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        }
        for name, id_column in id_columns.items()
    }
