import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import TABLES


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Write a 1,000-document corpus, adding synthetic null rows and a duplicate with a new ID to each table."""
    directory = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        id_col = table.column_names[0]
        extra_rows = [
            {id_col: 10**6},
            {id_col: 10**6 + 1},
            table.slice(0, 1).to_pylist()[0] | {id_col: 10**6 + 2},
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture(scope="session")
def empty_corpus_dir(data_root, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.01" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), directory / f"{name}.parquet")
    return str(directory)
