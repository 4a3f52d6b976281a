"""Each query with reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from plateview.plans import jobs
from plateview.plans.oracles import oracle_queries
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root

ORACLES = oracle_queries()
FOLDERS = ["sf0.01", "odd"]
_CONNECTIONS = {}


def connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(f"{data_root()}/{folder}")
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, folder, name):
    data_dir = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    names, expected = duck_rows(connection(folder), ORACLES[name])
    assert df.columns == names
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
