"""Shares of spend and of rows by supplier, on small tables whose answers are plain to see."""

from apledger.operators.reports import supplier_spend_pareto
from apledger.operators.sketches import approx_heavy_suppliers
from apledger.session import ensure_checkpoint_dir


def test_pareto_runs_on_over_all_ranges(spark):
    ensure_checkpoint_dir(spark)
    amounts = [(i, float(100 - i % 50)) for i in range(200)] + [(None, 5.0), (900, -3.0), (901, None)]
    got = supplier_spend_pareto(spark.createDataFrame(amounts, "supplier_id int, invoice_amount double")).orderBy("position").collect()
    want = sorted(((-a, s) for s, a in amounts if s is not None and a is not None and a > 0))
    total, spent = -sum(a for a, _ in want), 0.0
    assert [(r.position, r.supplier_id) for r in got] == [(i, s) for i, (_, s) in enumerate(want, 1)]
    for row, (amount, _) in zip(got, want):
        prior, spent = spent / total, spent - amount
        assert abs(row.share + amount / total) < 1e-9 and abs(row.cum_share - spent / total) < 1e-9
        assert row["class"] == ("A" if prior < 0.8 else "B" if prior < 0.95 else "C")


def test_heavy_suppliers_hold_their_share_of_known_rows(spark):
    rows = spark.createDataFrame([(1,)] * 6 + [(2,)] * 3 + [(3,), (None,), (None,)], "SupplierID int")
    assert sorted(map(tuple, approx_heavy_suppliers(rows, 0.2).collect())) == [(1, 0.6), (2, 0.3)]
