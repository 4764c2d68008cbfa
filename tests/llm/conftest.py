from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of empty corpus tables with the same schemas as the sample data."""
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
