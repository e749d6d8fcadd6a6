"""Reports over ledgers return the same rows as their SQL statements on DuckDB.

The ledgers themselves are checked against a brute-force replay elsewhere;
here a committed replay is handed to DuckDB as the ``ledgers`` view so that the
report logic (joins, numbering, tie-breaks, links, priors) is compared.
"""

import math

import duckdb
import pytest

from pitwall import jobs
from pitwall.operators.stored_ratings import replayed_ledgers
from pitwall.reference_sql import ledger_reference_sql
from pitwall.session import new_work_dir

TABLES = ("results", "contests", "competitors", "teams", "series")
# Reports whose job needs stand-in input are checked with the entry points.
SQL = {name: sql for name, sql in ledger_reference_sql().items() if hasattr(jobs, name)}


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, v) for v in row
    )


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module")
def ledger_files(spark, request):
    out = {}
    for folder in ("sf_mid", "odd_dir"):
        path = request.getfixturevalue(folder)
        target = new_work_dir(spark, "ledger-view")
        replayed_ledgers(spark, path).write.parquet(target)
        out[folder] = (path, target.removeprefix("file:"))
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, ledger_files, folder, name):
    path, ledger_path = ledger_files[folder]
    df = getattr(jobs, name)(spark, path)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    con.execute(f"CREATE VIEW ledgers AS SELECT * FROM read_parquet('{ledger_path}/*.parquet')")
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    expect = sorted(cur.fetchall(), key=_key)
    assert df.columns == cols
    assert len(got) == len(expect)
    bad = [(g, e) for g, e in zip(got, expect) if not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, bad[:3]
