import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm import odd_rows


def _write_tables(output_dir, tables) -> str:
    for name, ddl in odd_rows.SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("odd-corpus"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the small, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
