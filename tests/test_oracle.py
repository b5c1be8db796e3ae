"""Each job against its own SQL statement, run by an independent engine.

The SQL constants live next to the jobs; here both are run over the small
tables and over the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from framecompare import assert_same_rows, duck_connection
from oracle_cases import CASES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    import os

    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    job, sql = CASES[name]
    con = duck_connection(root)
    expected = con.sql(sql).df()
    got = job(spark, root).toPandas()
    assert_same_rows(got, expected)
