"""Refreshing, undoing, reloading and comparing environments, on small files made up for the tests."""

import os

import pytest
from apledger.plans.pipeline import TABLES, compare_environments, full_reload, refresh_all, roll_back_refresh
from apledger.sources.catalog import Environment

HEADER = "InvoiceID,InvoiceDate,DueDate,PaidDate,SupplierID,Category,CostCenter,InvoiceAmount,Currency,POID,Quantity,UnitPrice_PO,UnitPrice_Invoice"
FIRST = {
    "invoices/a.csv": f'{HEADER}\nINV-1,2024-01-05,2024-02-05,,1,it,cc-1,100.5,USD,PO-1,1,100,100.5\nINV-2,01/20/2024,,,2,it,cc-1,50,USD,PO-2,1,50,50\n',
    "suppliers/a.csv": "SupplierID,Supplier\n1,acme\n",
    "gl_control_totals/a.json": '{"GL_Approved_Spend": 150.0, "Month": "2024-01"}\n',
}
SECOND = {
    "invoices/b.csv": f'{HEADER},TaxAmount\nINV-1,2024-01-05,2024-02-05,2024-02-01,1,it,cc-1,100.5,USD,PO-1,1,100,100.5,7\n' + 'INV-3,2024-02-09,,,1,it,cc-1,1,USD,,,,,3.5\n' * 3,
    "suppliers/b.csv": "Supplier,SupplierID\nbeta,2\n",
}


def land(root, files, at):
    for name, text in files.items():
        path = os.path.join(root, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        os.utime(path, (at, at))


def tables(spark, root, env, stamps=True):
    found = {}
    for layer, name in TABLES:
        rows = Environment(spark, root, env).read(layer, name)
        found[layer, name] = sorted(map(repr, (rows if stamps else rows.drop("ingest_time")).collect()))
    return found


def test_rollback_returns_tables_staged_data_and_checkpoints_together(spark, scratch):
    root = f"{scratch}/warehouse"
    land(scratch, FIRST, 1000)
    refresh_all(spark, root, "dev", scratch)
    refresh_all(spark, root, "prod", scratch)
    with pytest.raises(LookupError):
        roll_back_refresh(spark, root, "dev")
    first, other = tables(spark, root, "dev"), tables(spark, root, "prod")
    land(scratch, SECOND, 2000)
    counts = dict(map(tuple, refresh_all(spark, root, "dev", scratch).collect()))
    second = tables(spark, root, "dev", stamps=False)
    assert counts["silver_ap_invoices"] == 6 and counts["silver_suppliers"] == 2

    undone = dict(map(tuple, roll_back_refresh(spark, root, "dev").collect()))
    assert tables(spark, root, "dev") == first and undone["silver_ap_invoices"] == 2
    assert spark.table("dev_silver.ap_invoices").count() == 2
    refresh_all(spark, root, "dev", scratch)
    assert tables(spark, root, "dev", stamps=False) == second
    refresh_all(spark, root, "dev", scratch)  # nothing new has landed
    assert tables(spark, root, "dev", stamps=False) == second and tables(spark, root, "prod") == other

    compared = {r["table"]: tuple(r)[1:] for r in compare_environments(spark, root, "prod", "dev").collect()}
    swapped = {r["table"]: tuple(r)[1:] for r in compare_environments(spark, root, "dev", "prod").collect()}
    assert compared["bronze_ap_invoices"] == (2, 6, 0, 4) and compared["silver_gl_control_totals"] == (1, 1, 0, 0)
    assert {t: (b, a, d, c) for t, (a, b, c, d) in compared.items()} == swapped and len(compared) == 8
    assert all(r.only_a == r.only_b == 0 for r in compare_environments(spark, root, "dev", "dev").collect())


def test_failed_refresh_changes_nothing_and_reload_drops_old_data(spark, scratch):
    root = f"{scratch}/warehouse"
    land(scratch, FIRST, 1000)
    refresh_all(spark, root, "test", scratch)
    before = tables(spark, root, "test")
    land(scratch, SECOND | {"gl_control_totals/b.json": "{not json"}, 2000)
    # An id table without the column "path" makes staging fail.
    with pytest.raises(Exception):
        refresh_all(spark, root, "test", scratch, files=spark.range(1))
    assert tables(spark, root, "test") == before
    refresh_all(spark, root, "test", scratch)
    incremental = tables(spark, root, "test", stamps=False)
    old = set(os.listdir(f"{root}/test"))
    full_reload(spark, root, "test", scratch)
    assert tables(spark, root, "test", stamps=False) == incremental
    assert {n for n in os.listdir(f"{root}/test") if n.startswith("gen-")}.isdisjoint(old)
    with pytest.raises(LookupError):
        roll_back_refresh(spark, root, "test")
