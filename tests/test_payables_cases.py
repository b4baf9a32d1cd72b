"""Small hand-written cases for entity resolution, split billing, samples, table builds and CSV scans."""

import datetime as dt
import os

from apledger.operators.lineage import supplier_entity_resolution
from apledger.operators.reports import split_invoice_candidates
from apledger.operators.sketches import audit_sample_by_supplier
from apledger.plans import jobs


def test_entities_join_over_chains_and_need_a_name(spark):
    chain = [(i, f"name {j}") for i in range(1, 40) for j in (i, i + 1)]
    rows = chain + [(50, "Other-Co"), (51, " OTHER co"), (60, None), (61, "--"), (62, "--"), (None, "name 1")]
    found = {r.supplier_id: (r.entity_id, r["size"]) for r in supplier_entity_resolution(
        spark.createDataFrame(rows, "supplier_id int, supplier string")).collect()}
    assert found == {**{i: (1, 39) for i in range(1, 40)}, 50: (50, 2), 51: (50, 2), 61: (61, 1), 62: (62, 1)}


def test_split_billing_compares_rounded_totals(spark):
    day = dt.date(2024, 5, 1)
    rows = [(1, f"i{n}", day, a) for n, a in enumerate((701.93, 200.70, 97.37))] + [(2, "a", day, 999.0), (2, "b", day, 0.99)]
    frame = spark.createDataFrame(rows, "supplier_id int, invoice_id string, invoice_date date, invoice_amount double")
    assert [(r.supplier_id, r.invoices, r.total) for r in split_invoice_candidates(frame, 1000.0).collect()] == [(1, 3, 1000.0)]


def test_samples_do_not_depend_on_partitions(spark):
    rows = [(i % 3, f"i{i // 2}", 1, None, 5.0) for i in range(90)] + [(7, "x", 1, None, 1.0)] * 2 + [(None, "y", 1, None, 1.0)]
    frame = spark.createDataFrame(rows, "supplier_id int, invoice_id string, file_id long, invoice_date date, invoice_amount double")
    one, many = (sorted(map(tuple, audit_sample_by_supplier(frame.repartition(n)).collect()), key=str) for n in (1, 7))
    assert one == many and len(one) == 17


def test_builds_write_their_tables(spark, data_root):
    built = jobs.silver_suppliers(spark, f"{data_root}/sf0.001")
    assert spark.table("dev_silver.suppliers").count() == built.count() > 0
