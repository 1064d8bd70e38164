import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.session import create_local_session
from epitally.sources.tables import RAW_TABLES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import create_arrow_table


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = create_local_session(
        cores=4, memory="6g", settings={"spark.master": "local[4,2]"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows appended, and return their directory."""
    data_dir = tmp_path_factory.mktemp("tables")
    for name, schema in RAW_TABLES.items():
        edge_cases = create_arrow_table(schema, EDGE_CASE_ROWS[name])
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def larger_tables(data_root):
    return str(data_root / "sf0.01")
