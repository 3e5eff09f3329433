"""Each query with reference SQL equals it on the smallest tables."""

import glob
import os

import duckdb
import pytest

from factorylens import jobs
from factorylens.oracle import RESULT_KEYS, reference_sql
from tests.compare import assert_same_rows



DATA_SETS = ["sf0.001"] + (["odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else [])


@pytest.fixture(scope="module", params=DATA_SETS)
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return folder, con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data, name):
    folder, duck = data
    sql = reference_sql()[name]
    expected = duck.execute(sql).fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df.collect(), expected, df.columns, RESULT_KEYS[name])
