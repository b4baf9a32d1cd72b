"""Small hand-written cases for learned estimates, the enriched export and JSON scans."""

import datetime as dt
import json
import os

from apledger.operators import models
from apledger.plans import jobs

INVOICES = "invoice_id string, file_id long, supplier_id int, invoice_date date, due_date date, paid_date date"
DAY = dt.date(2024, 3, 1)
AFTER = dt.date(2025, 3, 1)


def days(start, count):
    return start + dt.timedelta(days=count)


def test_late_payment_follows_supplier_then_terms(spark):
    rows = [(f"i{n}", 1, 1, DAY, days(DAY, 30), days(DAY, 40 if n < 2 else 20)) for n in range(4)]
    rows += [("new", 1, 2, AFTER, days(AFTER, 30), None), ("no due date", 1, 1, AFTER, None, None)]
    found = {r.invoice_id: round(r.p_late, 9) for r in models.late_payment_classifier(spark.createDataFrame(rows, INVOICES)).collect()}
    assert found == {**{f"i{n}": 0.5 for n in range(4)}, "new": 0.5}


def test_days_to_pay_are_terms_plus_usual_delay(spark):
    rows = [(f"i{n}", 1, 1, days(DAY, n), days(DAY, n + 30), days(DAY, n + 35)) for n in range(3)]
    rows += [("short", 1, 1, AFTER, days(AFTER, 10), None), ("no due date", 1, 1, AFTER, None, None)]
    found = {r.invoice_id: round(r.predicted_days, 9) for r in models.days_to_pay_regression(spark.createDataFrame(rows, INVOICES)).collect()}
    assert found == {"i0": 35, "i1": 35, "i2": 35, "short": 15, "no due date": 35}


def test_category_comes_from_pair_then_supplier_then_all(spark):
    rows = [(f"a{n}", 1, 1, "c1", "Rent", DAY) for n in range(3)] + [(f"b{n}", 1, 1, "c2", "Travel", DAY) for n in range(4)]
    rows += [("pair", 1, 1, "c1", None, AFTER), ("supplier", 1, 1, "c9", None, AFTER), ("all", 1, 9, None, None, AFTER)]
    frame = spark.createDataFrame(rows, "invoice_id string, file_id long, supplier_id int, cost_center string, category string, invoice_date date")
    found = {r.invoice_id: r.predicted_category for r in models.category_inference(frame).where("category IS NULL").collect()}
    assert found == {"pair": "Rent", "supplier": "Travel", "all": "Travel"}


def test_forecast_scales_last_year_by_growth(spark):
    months = [(f"{year}-{month:02d}", 100.0 * factor) for year, factor in ((2023, 1), (2024, 2)) for month in range(1, 13)]
    found = models.spend_forecast(spark.createDataFrame([*months, (None, 5.0)], "month string, actual_spend double")).collect()
    assert sorted(map(tuple, found)) == [(f"2025-{n:02d}", n, 400.0, "seasonal_trend") for n in (1, 2, 3)]
    few = models.spend_forecast(spark.createDataFrame(months[-2:], "month string, actual_spend double")).collect()
    assert sorted(map(tuple, few)) == [(f"2025-{n:02d}", n, 200.0, "recent_mean") for n in (1, 2, 3)]


def test_enriched_export_reads_strict_dates_and_ages_from_due_date(spark, scratch):
    columns = ["InvoiceID", "InvoiceDate", "DueDate", "PaidDate", "SupplierID", "Category", "CostCenter", "InvoiceAmount", "Currency",
               "POID", "Quantity", "UnitPrice_PO", "UnitPrice_Invoice", "Supplier"]
    rest = ("7", "office SUPPLIES", "cc1", "8", "USD", "p1", "3", "2.5", "2.5", "acme")
    dates = [("paid", "01/10/2024", "02/10/2024", "2024-02-05"), ("overdue", "2024/03/01", "2024/03/31", None),
             ("open", "2024-04-10", "2024-05-10", None), ("unpadded", "1/2/2024", "2024-03-31", None)]
    rows = spark.createDataFrame([(*d, *rest, 1) for d in dates], ", ".join(f"{c} string" for c in columns) + ", file_id long")
    rows.write.parquet(f"{scratch}/invoice_export.parquet")
    found = {r.InvoiceID.lower(): (r.OnTimePayment, r.AgingDays, r.Month, r.POAmount) for r in jobs.silver_invoices_enriched(spark, scratch).collect()}
    assert found == {"paid": (True, 26, "2024-01", 7.5), "overdue": (False, 10, "2024-03", 7.5),
                     "open": (None, -30, "2024-04", 7.5), "unpadded": (False, 10, None, 7.5)}
