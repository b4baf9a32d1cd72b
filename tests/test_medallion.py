"""Golden invoices through bronze, silver and gold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apledger.feeds import GL_TOTALS, INVOICES, SUPPLIERS
from apledger.functions.text import title_words
from apledger.operators import payables, reconcile
from apledger.operators.conform import to_bronze
from apledger.sources.tables import staged_view

D = dt.date
# Made-up invoices covering every timeliness outcome; other columns take fixed examples.
GOLDEN = [
    # InvoiceDate, DueDate, PaidDate, SupplierID, InvoiceAmount, on_time, aging, aging_from_due, month
    ("01/05/2025", "02/04/2025", "02/04/2025", "1", "100.10", True, 30, 30, "2025-01"),
    ("1/20/25", "2/19/25", "3/1/25", "2", "200.20", False, 40, 40, "2025-01"),
    ("2025-02-13", "15/03/2025", None, "1", "300.00", False, 30, 0, "2025-02"),
    ("13/02/2025", "2025-03-16", None, "2", "-50.00", None, 30, -1, "2025-02"),
    ("03/01/2025", None, "03/15/2025", "9", "75.50", None, 14, 14, "2025-03"),
    ("n/a", "03/01/2025", "pending", "1", "40.00", False, None, 14, None),
    ("12/15/2024", "01/14/2025", "12/10/2024", None, "60.00", True, -5, -5, "2024-12"),
    ("11/01/2024", "12/01/2024", None, "2", None, False, 134, 104, "2024-11"),
]


def raw_invoices(spark):
    rows = []
    for i, (inv, due, paid, sup, amt, *_rest) in enumerate(GOLDEN):
        rows.append((f"inv-{i + 1}", inv, due, paid, sup, "IT services", "cc-1", amt, "usd", "po-1", "2",
                     "50.0", "50.05", i + 1))
    schema = ", ".join(f"{c} string" for c in INVOICES.columns) + ", file_id bigint"
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def silver(spark):
    bronze = to_bronze(staged_view(raw_invoices(spark), INVOICES), INVOICES, dt.datetime(2025, 1, 1))
    return payables.silver_invoices(bronze)


def suppliers(spark):
    df = spark.createDataFrame([("1", "  acme  widgets llc ", 100), ("2", "BETA co", 100), ("3", None, 100)],
                               "SupplierID string, Supplier string, file_id bigint")
    return payables.silver_suppliers(to_bronze(staged_view(df, SUPPLIERS), SUPPLIERS))


def test_bronze_names_and_stamp(spark):
    bronze = to_bronze(staged_view(raw_invoices(spark), INVOICES), INVOICES, dt.datetime(2025, 1, 2, 3, 4, 5))
    assert bronze.columns == ["invoice_id", "invoice_date", "due_date", "paid_date", "supplier_id", "category",
                              "cost_center", "invoice_amount", "poid", "quantity", "unit_price_po",
                              "unit_price_inv", "file_id", "ingest_time"]
    assert dict(bronze.dtypes)["ingest_time"] == "timestamp_ntz"
    assert {r.ingest_time for r in bronze.collect()} == {dt.datetime(2025, 1, 2, 3, 4, 5)}


def test_bronze_stamp_is_the_build_time(spark):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=5)
    stamps = {r.ingest_time for r in to_bronze(staged_view(raw_invoices(spark), INVOICES), INVOICES).collect()}
    assert len(stamps) == 1 and next(iter(stamps)) >= before


def test_silver_golden(silver):
    rows = sorted(silver.collect(), key=lambda r: int(r.file_id))
    assert len(rows) == len(GOLDEN)
    for r, g in zip(rows, GOLDEN):
        assert (r.on_time_payment, r.aging_days, r.month) == (g[5], g[6], g[8]), r
    assert rows[0].category == "It Services" and rows[0].invoice_id == "INV-1" and rows[0].poid == "PO-1"
    assert rows[0].po_amount == 100.0


def test_as_of_is_whole_table(silver):
    assert silver.transform(payables.as_of_date).first().as_of == D(2025, 3, 15)


def test_gold_invoice_supplier_keeps_known_keys(spark, silver):
    gold = reconcile.gold_invoice_supplier(silver, suppliers(spark))
    assert gold.columns[4] == "supplier" and "supplier_id" not in gold.columns
    assert sorted(int(r.file_id) for r in gold.collect()) == [1, 2, 3, 4, 6, 8]


def test_gold_variance(spark, silver):
    gl = spark.createDataFrame([(10.0, "2024-11", 1), (300.0, "2025-01", 1), (250.0, "2025-02", 1),
                                (100.0, "2025-03", 1), (500.0, "2025-04", 1)],
                               "GL_Approved_Spend double, Month string, file_id bigint")
    silver_gl = payables.silver_gl_totals(to_bronze(staged_view(gl, GL_TOTALS), GL_TOTALS))
    out = [tuple(r) for r in reconcile.gold_ap_gl_variance(silver, silver_gl).collect()]
    assert out == [("2024-11", None, 10.0, None), ("2025-01", 300.3, 300.0, 300.3 - 300.0),
                   ("2025-02", 250.0, 250.0, 0.0), ("2025-03", 75.5, 100.0, -24.5)]


def test_title_words(spark):
    df = spark.createDataFrame([("  o'BRIEN  smith-JONES llc ",), ("IT services",), ("3M co",), ("",), (None,),
                                ("a\tb",)], "s string")
    out = [r.t for r in df.select(title_words(F.col("s")).alias("t")).collect()]
    assert out == ["O'brien  Smith-jones Llc", "It Services", "3m Co", "", None, "A\tb"]


def test_silver_plan_has_no_python(silver):
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
