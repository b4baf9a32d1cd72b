"""Continuously kept results over files that land in several loads; all of them are made up for the tests."""

import datetime as dt
import os
import statistics

from pyspark.sql import functions as F
from apledger.operators.reports import exact_median


def land(root, number, rows):
    path = f"landing/invoices/{number}.csv"
    os.makedirs(os.path.join(root, "landing/invoices"), exist_ok=True)
    with open(os.path.join(root, path), "w", encoding="utf-8") as file:
        file.write("InvoiceID,SupplierID,InvoiceAmount\n" + "".join(f"{a},{b},{c}\n" for a, b, c in rows))
    os.utime(os.path.join(root, path), (1000 * number, 1000 * number))
    return number, path, dt.datetime(2024, 1, number)


def test_exact_median_with_a_coarse_sketch(spark):
    groups = {"large": [(7919 * i) % 10007 / 4 for i in range(6000)], "same": [2.5] * 500 + [1.0], "even": [1.0, 2.0, 4.0, 9.0], "one": [-3.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "name string, amount double")
    for accuracy in (20, 10_000):
        found = {r.name: r.median for r in exact_median(rows, "name", "amount", accuracy).collect()}
        assert found == {k: statistics.median(values) for k, values in groups.items()}
    assert exact_median(rows.where(F.lit(False)), "name", "amount").collect() == []
