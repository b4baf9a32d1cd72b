"""Silver builds: parsed dates, cleaned text, and derived payables measures.

The as-of date is derived from the data (the latest invoice or payment date
of the whole table), never from the clock.  It is a one-row aggregate joined
back by broadcast, so it stays inside one Spark plan and is computed before
any join or filter touches the invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.functions.dates import month_key, with_parsed_dates
from apledger.functions.text import clean_id, title_words

DATE_COLUMNS = ("invoice_date", "due_date", "paid_date")
TEXT_COLUMNS = ("category",)
ID_COLUMNS = ("invoice_id", "cost_center", "poid")


def standardize_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Parse the named date columns in place by the flexible rule; absent columns are skipped."""
    return with_parsed_dates(df, {c: c for c in columns if c in df.columns})


def clean_text(df: DataFrame, text_columns=TEXT_COLUMNS, id_columns=ID_COLUMNS) -> DataFrame:
    """Title-case free text and upper-case identifiers, both trimmed of spaces."""
    exprs = {c: title_words(F.col(c)) for c in text_columns if c in df.columns}
    exprs.update({c: clean_id(F.col(c)) for c in id_columns if c in df.columns})
    return df.withColumns(exprs) if exprs else df


def as_of_date(df: DataFrame, invoice: str = "invoice_date", paid: str = "paid_date") -> DataFrame:
    """One row, ``as_of``: the latest parsed invoice or payment date; due dates do not count."""
    return df.agg(F.greatest(F.max(invoice), F.max(paid)).alias("as_of"))


def with_as_of(df: DataFrame, invoice: str = "invoice_date", paid: str = "paid_date") -> DataFrame:
    """Attach the as-of date to every row as a scalar subquery.

    The one-row aggregate runs once per query; when no output column uses the
    as-of date, Catalyst prunes the subquery and the extra scan with it.
    """
    return df.withColumn("_as_of", as_of_date(df, invoice, paid).scalar())


def on_time_payment(paid: Column, due: Column, as_of: Column) -> Column:
    """TRUE if paid by the due date; FALSE if paid late or unpaid and due by the as-of date."""
    return (F.when(due.isNull(), F.lit(None).cast("boolean"))
            .when(paid.isNotNull(), paid <= due)
            .when(due <= as_of, F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def aging_days(invoice: Column, paid: Column, as_of: Column) -> Column:
    """Days from invoice date to payment, or to the as-of date while unpaid; not clamped."""
    return F.datediff(F.coalesce(paid, as_of), invoice).cast("int")


def aging_days_from_due(invoice: Column, due: Column, paid: Column, as_of: Column) -> Column:
    """Paid invoices age from invoice to payment; unpaid ones from the due date to the as-of date."""
    return F.when(paid.isNull(), F.datediff(as_of, due)).otherwise(F.datediff(paid, invoice)).cast("int")


def enrich(df: DataFrame) -> DataFrame:
    """Add po_amount, on_time_payment, aging_days and month."""
    dated = with_as_of(df)
    as_of = F.col("_as_of")
    out = dated.withColumns({
        "po_amount": F.col("quantity") * F.col("unit_price_po"),
        "on_time_payment": on_time_payment(F.col("paid_date"), F.col("due_date"), as_of),
        "aging_days": aging_days(F.col("invoice_date"), F.col("paid_date"), as_of),
        "month": month_key(F.col("invoice_date")),
    })
    return out.drop("_as_of")


def silver_invoices(bronze: DataFrame) -> DataFrame:
    """Bronze invoices -> silver: every row kept, dates parsed, text cleaned, measures added."""
    return (bronze
            .transform(standardize_dates)
            .transform(clean_text)
            .transform(enrich)
            .drop("ingest_time"))


def silver_suppliers(bronze: DataFrame) -> DataFrame:
    """Bronze suppliers -> silver: names title-cased; repeated keys and rows stay."""
    return bronze.withColumn("supplier", title_words(F.col("supplier"))).drop("ingest_time")


def silver_gl_totals(bronze: DataFrame) -> DataFrame:
    """Bronze GL totals -> silver: the build stamp dropped, month text left as it came."""
    renamed = bronze.withColumnsRenamed({"Month": "month"}) if "Month" in bronze.columns else bronze
    return renamed.drop("ingest_time")
