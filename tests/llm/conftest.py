import pyarrow.parquet as pq
import pytest

from tillroll.llm.cluster import BROADCAST_ROWS_CONF_KEY


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def given_docs(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def given_labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins so that small inputs use the same join strategies as a large corpus."""
    configure(BROADCAST_ROWS_CONF_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
