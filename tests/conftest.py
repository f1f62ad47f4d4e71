import os
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.queries.inputs import SCHEMAS
from millrace.session import get_session
from millrace.sources.files import create_literal_df
from millrace.sources.tables import Table
from tests import awkward


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run a lot of generated code only once, so the optimizing JIT compiler wastes time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        # Avoid creating a checksum file for each of the many small files that tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = get_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_data_path("sf0.01")


def _write_tables(output_dir, tables) -> str:
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the small, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins so operators use the same code paths as at scale."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that crashes a job between writing table files and committing."""

    @contextmanager
    def simulate_crash(table: Table):
        original_publish = Table._publish

        def publish_or_crash(self, folders, load_id):
            if self.path == table.path and load_id != "(created)":
                raise SimulatedCrash("simulated stop")
            original_publish(self, folders, load_id)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Table, "_publish", publish_or_crash)
            yield

    return simulate_crash
