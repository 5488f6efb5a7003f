import os
import tempfile

import pytest

from callfold.session import local_session
from tests.rows import DuckTables


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="callfold-test-")
    session = local_session("callfold-tests", shuffle_partitions=8, **{"spark.checkpoint.dir": shared, "spark.sql.warehouse.dir": f"{shared}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def duck_tables():
    return DuckTables()
