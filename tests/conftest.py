import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import low_thresholds, create_spark_session, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def awkward():
    """Return small tables of edge-case rows, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_routes():
    with low_thresholds():
        yield
