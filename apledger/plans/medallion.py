"""Bronze, silver and gold built straight from the feed tables.

These are the batch definitions each report starts from: the staged rows
typed by their hints, conformed to bronze, refined to silver, joined or
aggregated to gold.  All are lazy; nothing runs until a caller writes or
collects.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from apledger.feeds import GL_TOTALS, INVOICES, SUPPLIERS
from apledger.operators import payables, reconcile
from apledger.operators.conform import to_bronze
from apledger.sources.tables import read_table, staged_view


def staged_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_view(read_table(spark, data_dir, "invoice_feed"), INVOICES)


def staged_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_view(read_table(spark, data_dir, "supplier_feed"), SUPPLIERS)


def staged_gl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_view(read_table(spark, data_dir, "gl_feed"), GL_TOTALS)


def bronze_invoices(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return to_bronze(staged_invoices(spark, data_dir), INVOICES, at)


def bronze_suppliers(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return to_bronze(staged_suppliers(spark, data_dir), SUPPLIERS, at)


def bronze_gl_totals(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return to_bronze(staged_gl_totals(spark, data_dir), GL_TOTALS, at)


def silver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return payables.silver_invoices(bronze_invoices(spark, data_dir))


def reported_invoices(spark: SparkSession, data_dir: str, currency: bool = False) -> DataFrame:
    """Silver invoices with the feed's own columns only, for reports.

    Columns that senders have added are left out, as finding their types
    takes a pass over the table.  The currency, which silver drops, is kept on demand.
    """
    spec = replace(INVOICES, bronze_drops=("_rescued_data",)) if currency else INVOICES
    rows = read_table(spark, data_dir, "invoice_feed").select(*INVOICES.columns, "file_id")
    return payables.silver_invoices(to_bronze(staged_view(rows, INVOICES), spec))


def silver_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return payables.silver_suppliers(bronze_suppliers(spark, data_dir))


def silver_gl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return payables.silver_gl_totals(bronze_gl_totals(spark, data_dir))


def gold_invoice_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.gold_invoice_supplier(silver_invoices(spark, data_dir), silver_suppliers(spark, data_dir))


def gold_ap_gl_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship answer: in which months does AP spend differ from the ledger, and by how much?"""
    return reconcile.gold_ap_gl_variance(silver_invoices(spark, data_dir), silver_gl_totals(spark, data_dir))
