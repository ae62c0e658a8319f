"""Every job with an SQL statement returns exactly what the SQL returns, on the
regular and on the dirty copy of the tables."""

import duckdb
import pytest

from cohortlab import jobs
from cohortlab.plans import modeling
from cohortlab.sql_specs import sql_specs
from tests.conftest import data_root
from tests.frames import duck_rows, register_tables, spark_rows

SQL = sql_specs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_its_sql(spark, name, scale):
    root = data_root(scale)
    job = getattr(jobs, name, None) or getattr(modeling, name)
    df = job(spark, root)
    cols, got = spark_rows(df)
    con = duckdb.connect()
    register_tables(con, root)
    want = duck_rows(con, SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
