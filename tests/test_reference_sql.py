"""Every job with reference SQL returns exactly the rows DuckDB computes from
the same tables, on regular data and on the table copies with nulls,
repeated rows and repeated keys."""

import os

import duckdb
import pytest

from cafebook.plans.reference_sql import reference_sql
from tests.compare import as_multiset, diff
from tests.registry import JOBS

SQL = reference_sql()
TABLES = ["calendar", "visits", "membership_attempts", "memberships", "idea_attempts", "ideas",
          "suggestions", "state_changes", "access_attempts", "credentials", "messages", "roster",
          "pages"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    got = JOBS[name](spark, root).collect()
    want = duck(root, SQL[name])
    assert as_multiset(got) == as_multiset(want), diff(got, want)
