"""Report queries against their reference SQL (DuckDB) on the copy of the tables with odd rows."""

import duckdb
import pytest

from apledger.plans import jobs
from apledger.plans.compare import same_rows
from apledger.plans.reference_sql import BY_QUERY

TABLES = ["invoice_feed", "supplier_feed", "gl_feed", "invoice_export", "feed_files"]


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    want = con.execute(BY_QUERY[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_variance_is_sorted_by_month(spark, data_root):
    months = [r.month for r in jobs.gold_ap_gl_variance(spark, f"{data_root}/sf0.001").collect()]
    assert months == sorted(months)
