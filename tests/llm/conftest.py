import pytest

from tests.llm.corpora import write_documents


@pytest.fixture(autouse=True)
def tiny_batches(configure):
    """Reduce the Arrow batch size so that even small tables span multiple batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})


@pytest.fixture
def empty_dir(tmp_path) -> str:
    return write_documents(tmp_path / "empty", [])
