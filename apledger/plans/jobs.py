"""Report queries over the feed tables in a data folder.

Each function takes a session and the folder holding the feed tables
(``invoice_feed``, ``supplier_feed``, ``gl_feed``, ``invoice_export`` and the
landing manifest ``feed_files``, one Parquet table each) and returns a lazy
DataFrame.  They read the tables as given and derive everything else with
Spark, so their work grows with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.feeds import INVOICES
from apledger.functions.dates import month_key, parse_strict_date
from apledger.functions.text import clean_id, strip_whitespace, title_words
from apledger.operators import closing, lineage, models, orders, quality, reconcile, reports, sketches
from apledger.operators.payables import aging_days_from_due, on_time_payment
from apledger.plans import medallion as m
from apledger.session import ensure_checkpoint_dir, new_run_dir, shared_dir
from apledger.sources.catalog import Environment
from apledger.sources.tables import manifest, read_table, typed_export

# --- medallion tables -------------------------------------------------------

def _rebuilt(spark: SparkSession, rows: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite a table of the development environment and return it read back."""
    env = Environment(spark, f"{shared_dir(spark)}/warehouse", "dev")
    env.write(rows, layer, name)
    return env.read(layer, name)


def bronze_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices as staged, stamped and under plain names; rebuilds the table."""
    return _rebuilt(spark, m.bronze_invoices(spark, data_dir), "bronze", "ap_invoices")


def bronze_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers as staged, stamped and under plain names; rebuilds the table."""
    return _rebuilt(spark, m.bronze_suppliers(spark, data_dir), "bronze", "suppliers")


def bronze_gl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals as staged, stamped; rebuilds the table."""
    return _rebuilt(spark, m.bronze_gl_totals(spark, data_dir), "bronze", "gl_control_totals")


def silver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with parsed dates, cleaned text and derived measures; rebuilds the table."""
    return _rebuilt(spark, m.silver_invoices(spark, data_dir), "silver", "ap_invoices")


def silver_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers with cleaned names; rebuilds the table."""
    return _rebuilt(spark, m.silver_suppliers(spark, data_dir), "silver", "suppliers")


def silver_gl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals for reconciliation; rebuilds the table."""
    return _rebuilt(spark, m.silver_gl_totals(spark, data_dir), "silver", "gl_control_totals")


def gold_invoice_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with their supplier's name; rebuilds the table."""
    return _rebuilt(spark, m.gold_invoice_supplier(spark, data_dir), "gold", "ap_inv_sup")


def gold_ap_gl_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which months AP spend differs from the ledger, and by how much; rebuilds the table."""
    return _rebuilt(spark, m.gold_ap_gl_variance(spark, data_dir), "gold", "variance_ap_gl")


def silver_invoices_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalized export enriched under its raw names: strict date patterns, due-based aging."""
    typed = typed_export(read_table(spark, data_dir, "invoice_export"))
    dated = typed.withColumns({c: parse_strict_date(F.col(c)) for c in ("InvoiceDate", "DueDate", "PaidDate")})
    cleaned = dated.withColumns({
        **{c: title_words(F.col(c)) for c in ("Supplier", "Category")},
        **{c: clean_id(F.col(c)) for c in ("InvoiceID", "CostCenter", "POID", "Currency")}})
    as_of = cleaned.agg(F.greatest(F.max("InvoiceDate"), F.max("PaidDate")).alias("_as_of"))
    withd = cleaned.crossJoin(F.broadcast(as_of))
    out = withd.withColumns({
        "POAmount": F.col("Quantity") * F.col("UnitPrice_PO"),
        "OnTimePayment": on_time_payment(F.col("PaidDate"), F.col("DueDate"), F.col("_as_of")),
        "AgingDays": aging_days_from_due(F.col("InvoiceDate"), F.col("DueDate"), F.col("PaidDate"), F.col("_as_of")),
        "Month": month_key(F.col("InvoiceDate")),
    }).drop("_as_of")
    cols = ["InvoiceID", "InvoiceDate", "DueDate", "PaidDate", "SupplierID", "Category", "CostCenter",
            "InvoiceAmount", "Currency", "POID", "Quantity", "UnitPrice_PO", "UnitPrice_Invoice", "Supplier",
            "file_id", "POAmount", "OnTimePayment", "AgingDays", "Month"]
    return _rebuilt(spark, out.select(*cols), "silver", "ap_invoices_enriched")


# --- inputs of reports that pass over their rows several times ---------------

def _invoices_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver invoices parsed once and written, so that every further pass reads only typed columns."""
    path = f"{new_run_dir(spark, 'invoices')}/rows"
    m.reported_invoices(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def _months_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by month, one row each, computed once."""
    ensure_checkpoint_dir(spark)
    return monthly_spend(spark, data_dir).checkpoint()


# --- staging view of the feed tables ----------------------------------------

def schema_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved staged invoice schema: one row per column with its type and position."""
    staged = m.staged_invoices(spark, data_dir)
    rows = [(name, type_name, i) for i, (name, type_name) in enumerate(staged.dtypes)]
    return spark.createDataFrame(rows, "column string, type string, position int")


def rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged invoice rows with values that did not fit their hinted types, original text kept."""
    staged = m.staged_invoices(spark, data_dir)
    return staged.where(F.col("_rescued_data").isNotNull()).select("file_id", "InvoiceID", "_rescued_data")


# --- dates and audits -------------------------------------------------------

def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_date_texts(read_table(spark, data_dir, "invoice_feed"))


def unparsed_date_rows(spark: SparkSession, data_dir: str, column: str = "InvoiceDate") -> DataFrame:
    return quality.unparsed_date_rows(read_table(spark, data_dir, "invoice_feed"), column)


def null_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_date_audit(m.reported_invoices(spark, data_dir))


def as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.as_of_date(m.reported_invoices(spark, data_dir))


# --- spend and reconciliation ----------------------------------------------

def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.monthly_spend(m.reported_invoices(spark, data_dir))


def ap_gl_reconciliation_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.ap_gl_reconciliation_full(m.reported_invoices(spark, data_dir), m.silver_gl_totals(spark, data_dir))


def gl_variance_alerts(spark: SparkSession, data_dir: str, p: float = 0.05) -> DataFrame:
    return reconcile.gl_variance_alerts(m.gold_ap_gl_variance(spark, data_dir), p)


def spend_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.spend_month_over_month(_months_once(spark, data_dir))


def running_spend_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.running_spend_ytd(monthly_spend(spark, data_dir))


def moving_average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.moving_average_spend(monthly_spend(spark, data_dir))


def currency_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.currency_mix_by_month(m.staged_invoices(spark, data_dir))


def spend_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_by_category_month(m.reported_invoices(spark, data_dir))


def spend_rollup_category_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_rollup_category_cost_center(m.reported_invoices(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_cube(m.reported_invoices(spark, data_dir))


def top_suppliers_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_suppliers_per_month(m.reported_invoices(spark, data_dir), k)


def supplier_spend_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return reports.supplier_spend_pareto(m.reported_invoices(spark, data_dir))


# --- payables ---------------------------------------------------------------

def supplier_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_spend_summary(m.reported_invoices(spark, data_dir))


def ap_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ap_aging_buckets(m.reported_invoices(spark, data_dir))


# Default point in time for the open-payables snapshot: the end of 2024.
DEFAULT_AGING_DATE = dt.date(2024, 12, 31)


def aging_as_of_date(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_AGING_DATE) -> DataFrame:
    return reports.aging_as_of_date(m.reported_invoices(spark, data_dir), on)


def on_time_rate_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.on_time_rate_by_supplier(m.reported_invoices(spark, data_dir))


def days_to_pay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_to_pay_by_month(m.reported_invoices(spark, data_dir))


def payment_terms_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_terms_profile(m.reported_invoices(spark, data_dir))


def upcoming_payments_by_due_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.upcoming_payments_by_due_month(m.reported_invoices(spark, data_dir))


def cash_out_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cash_out_by_week(m.reported_invoices(spark, data_dir))


def paid_before_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.paid_before_invoice(m.reported_invoices(spark, data_dir))


def credit_notes_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.credit_notes_by_supplier(m.reported_invoices(spark, data_dir))


def duplicate_invoice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_invoice_candidates(m.reported_invoices(spark, data_dir))


def supplier_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_activity_span(m.reported_invoices(spark, data_dir))


def po_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.po_price_variance(m.reported_invoices(spark, data_dir))


def po_billing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.po_billing_check(m.reported_invoices(spark, data_dir))


def _canonical_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.canonical_invoices(m.reported_invoices(spark, data_dir), manifest(spark, data_dir))


def open_po_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the company is still committed to pay, per purchase order."""
    return orders.open_po_exposure(read_table(spark, data_dir, "purchase_orders"), _canonical_invoices(spark, data_dir))


def po_invoice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which invoices their purchase orders no longer cover, so that they can be held before payment."""
    ensure_checkpoint_dir(spark)
    numbered = _canonical_invoices(spark, data_dir).where("invoice_id != ''")
    return orders.po_invoice_match(read_table(spark, data_dir, "purchase_orders"), numbered)


# --- month-end close --------------------------------------------------------

def month_end_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to accrue at each month's close for invoices that have not arrived yet."""
    ensure_checkpoint_dir(spark)
    return closing.month_end_accrual(m.reported_invoices(spark, data_dir), manifest(spark, data_dir))


def payables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open payables from month to month."""
    return closing.payables_rollforward(_canonical_invoices(spark, data_dir))


def ap_gl_variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What explains each month's gap between AP spend and the ledger."""
    silver = m.reported_invoices(spark, data_dir, currency=True).withColumn("currency", F.upper(strip_whitespace(F.col("currency"))))
    files = manifest(spark, data_dir)
    return closing.ap_gl_variance_drivers(silver, lineage.canonical_invoices(silver, files), m.silver_suppliers(spark, data_dir),
                                          m.silver_gl_totals(spark, data_dir), files)


# --- lineage, versions and the supplier master ------------------------------

def invoice_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.invoice_file_lineage(m.reported_invoices(spark, data_dir), manifest(spark, data_dir))


def latest_invoice_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.latest_invoice_version(m.reported_invoices(spark, data_dir), manifest(spark, data_dir))


def supplier_current_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.supplier_current_names(m.silver_suppliers(spark, data_dir), manifest(spark, data_dir))


def supplier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.supplier_name_history(m.silver_suppliers(spark, data_dir), manifest(spark, data_dir))


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.orphan_invoices(m.reported_invoices(spark, data_dir), m.silver_suppliers(spark, data_dir))


def suppliers_without_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.suppliers_without_invoices(m.silver_suppliers(spark, data_dir), m.reported_invoices(spark, data_dir),
                                              supplier_current_names(spark, data_dir))


def export_supplier_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    export = typed_export(read_table(spark, data_dir, "invoice_export"))
    return lineage.export_supplier_name_mismatch(export, supplier_current_names(spark, data_dir))


def supplier_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return lineage.supplier_entity_resolution(m.silver_suppliers(spark, data_dir))


# --- feed quality -----------------------------------------------------------

def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_quality_by_file(m.staged_invoices(spark, data_dir), manifest(spark, data_dir))


def quarantine_bad_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable invoice rows with their reasons; rebuilds their table and that of the valid rows."""
    valid, bad = quality.split_quarantine(m.staged_invoices(spark, data_dir))
    _rebuilt(spark, valid, "bronze", "ap_invoices_valid")
    return _rebuilt(spark, bad, "bronze", "ap_invoices_quarantine")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.header_drift_report(manifest(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_file_detection(read_table(spark, data_dir, "invoice_feed"), manifest(spark, data_dir))


def gl_month_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gl_month_validation(read_table(spark, data_dir, "gl_feed"))


def duplicate_gl_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_gl_months(read_table(spark, data_dir, "gl_feed"), manifest(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(m.reported_invoices(spark, data_dir), manifest(spark, data_dir))


# --- audit analytics --------------------------------------------------------

def benford_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.benford_first_digit(m.reported_invoices(spark, data_dir))


def amount_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_outliers_by_category(m.reported_invoices(spark, data_dir))


# Approval limit used by the split-billing check when none is given.
DEFAULT_APPROVAL_LIMIT = 1000.0


def split_invoice_candidates(spark: SparkSession, data_dir: str, limit: float = DEFAULT_APPROVAL_LIMIT) -> DataFrame:
    return reports.split_invoice_candidates(m.reported_invoices(spark, data_dir), limit)


def audit_sample_by_supplier(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    return sketches.audit_sample_by_supplier(m.reported_invoices(spark, data_dir), k, seed)


def approx_distinct_suppliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_suppliers_by_month(m.reported_invoices(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(m.reported_invoices(spark, data_dir))


def approx_heavy_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_suppliers(m.staged_invoices(spark, data_dir))


# --- learned estimates ------------------------------------------------------

def late_payment_classifier(spark: SparkSession, data_dir: str, cutoff=models.DEFAULT_CUTOFF) -> DataFrame:
    return models.late_payment_classifier(_invoices_once(spark, data_dir), cutoff)


def days_to_pay_regression(spark: SparkSession, data_dir: str, cutoff=models.DEFAULT_CUTOFF) -> DataFrame:
    return models.days_to_pay_regression(_invoices_once(spark, data_dir), cutoff)


def category_inference(spark: SparkSession, data_dir: str, cutoff=models.DEFAULT_CUTOFF) -> DataFrame:
    return models.category_inference(_invoices_once(spark, data_dir), cutoff)


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.invoice_anomaly_scores(_invoices_once(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    return models.spend_forecast(_months_once(spark, data_dir), horizon)
