"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.tangled_rows import ROW_COUNTS, make_table_with_duplicates

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Jobs on tiny inputs finish too quickly to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # A zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    """Sample extracts large enough for model training and estimation."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(data_root, tmp_path_factory) -> str:
    """The smallest sample extracts with `EDGE_CASE_ROWS` added."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        records = [dict(zip(sample.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def tangled_folder(data_root, tmp_path_factory) -> str:
    """Random raw tables with duplicates, plus the sample's rate responses and lake files."""
    folder = tmp_path_factory.mktemp("tangled")
    for name in EDGE_CASE_ROWS:
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        table = (
            make_table_with_duplicates(name, sample.schema)
            if name in ROW_COUNTS
            else sample
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
