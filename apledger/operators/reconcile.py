"""Gold builds and month-level reconciliation of AP spend against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.functions.money import round_cents
from apledger.operators.conform import move_column


def monthly_spend(silver: DataFrame) -> DataFrame:
    """Actual spend per invoice month (NULL month is one group), paid or not.

    Sums skip NULL amounts, net credits and are rounded after summing; a month
    whose amounts are all NULL gives NULL.  Partial aggregation runs before the
    shuffle, so a month holding most rows costs no more than any other.
    """
    return silver.groupBy("month").agg(round_cents(F.sum("invoice_amount")).alias("actual_spend"))


def sort_by_month(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("month").asc_nulls_first())


def gold_ap_gl_variance(silver_invoices: DataFrame, silver_gl: DataFrame) -> DataFrame:
    """Monthly AP spend joined to GL approved spend on the exact month text.

    A month with two GL rows gives two rows; a NULL or malformed month matches
    nothing.  ``difference`` = actual - approved, unrounded.  The AP side has one
    row per month; Spark broadcasts a side if it knows that side to be small.
    """
    monthly = monthly_spend(silver_invoices)
    gl = silver_gl.select("month", "gl_approved_spend")
    joined = monthly.join(gl, "month", "inner")
    out = joined.withColumn("difference", F.col("actual_spend") - F.col("gl_approved_spend"))
    return sort_by_month(out.select("month", "actual_spend", "gl_approved_spend", "difference"))


def gold_invoice_supplier(silver_invoices: DataFrame, silver_suppliers: DataFrame) -> DataFrame:
    """Invoice facts with the supplier's name in place of its key (inner join).

    A key sent twice in the supplier master doubles its invoices; invoices with
    NULL or unknown keys drop out.  Spark picks the join by the supplier side's size.
    """
    suppliers = (silver_suppliers.select("supplier_id", "supplier")
                 .where(F.col("supplier_id").isNotNull()))
    joined = silver_invoices.join(suppliers, "supplier_id", "inner").drop("supplier_id")
    ordered = [c for c in silver_invoices.columns if c != "supplier_id"]
    ordered.insert(4, "supplier")
    return joined.select(*ordered)


def ap_gl_reconciliation_full(silver_invoices: DataFrame, silver_gl: DataFrame) -> DataFrame:
    """Full outer match of monthly spend and GL rows, with a status per row."""
    monthly = monthly_spend(silver_invoices).where(F.col("month").isNotNull())
    gl = silver_gl.where(F.col("month").isNotNull()).select("month", "gl_approved_spend",
                                                            F.lit(True).alias("_gl"))
    monthly = monthly.withColumn("_ap", F.lit(True))
    joined = monthly.join(gl, "month", "full_outer")
    status = (F.when(F.col("_ap") & F.col("_gl"), "matched")
              .when(F.col("_gl"), "gl_only").otherwise("ap_only"))
    return joined.select(
        "month", "actual_spend", "gl_approved_spend",
        F.when(status == "matched", F.col("actual_spend") - F.col("gl_approved_spend")).alias("difference"),
        status.alias("status"))


def gl_variance_alerts(variance: DataFrame, p: float = 0.05) -> DataFrame:
    """Variance rows whose |difference| exceeds ``p`` times |approved spend|."""
    if p < 0:
        raise ValueError("p must be non-negative")
    d, g = F.col("difference"), F.col("gl_approved_spend")
    return (variance.where(d.isNotNull() & g.isNotNull() & (F.abs(d) > F.lit(p) * F.abs(g)))
            .select("month", "actual_spend", "gl_approved_spend", "difference",
                    F.when(g != 0, d / g).alias("ratio")))


def month_index(month_col):
    """Months since year 0, so calendar neighbours differ by one."""
    return (F.substring(month_col, 1, 4).cast("int") * 12 + F.substring(month_col, 6, 2).cast("int") - 1)


def spend_month_over_month(monthly: DataFrame) -> DataFrame:
    """Change against the calendar month just before; a gap month breaks the chain.

    ``monthly`` has one row per month, so the self-join input is bounded by
    the calendar and is broadcast.
    """
    cur = monthly.where(F.col("month").isNotNull()).withColumn("_idx", month_index(F.col("month")))
    prev = cur.select((F.col("_idx") + 1).alias("_idx"), F.col("actual_spend").alias("prev_spend"))
    joined = cur.join(F.broadcast(prev), "_idx", "left")
    change = F.col("actual_spend") - F.col("prev_spend")
    return joined.select(
        "month", "actual_spend", "prev_spend", change.alias("change"),
        F.when(F.col("prev_spend").isNotNull() & (F.col("prev_spend") != 0),
               change / F.abs(F.col("prev_spend"))).alias("pct_change"))


def running_spend_ytd(monthly: DataFrame) -> DataFrame:
    """Year-to-date cumulative spend at each month; a NULL month total counts as 0."""
    m = monthly.where(F.col("month").isNotNull())
    w = (Window.partitionBy(F.substring("month", 1, 4)).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select("month", "actual_spend",
                    round_cents(F.sum(F.coalesce("actual_spend", F.lit(0.0))).over(w)).alias("ytd_spend"))


def moving_average_spend(monthly: DataFrame) -> DataFrame:
    """Three-month trailing average; missing months and NULL totals count as 0, always over 3."""
    m = monthly.where(F.col("month").isNotNull()).withColumn("_idx", month_index(F.col("month")))
    # Months are bounded by the calendar (a dozen a year), so one ordered window is small.
    w = Window.orderBy("_idx").rangeBetween(-2, 0)
    return m.select("month", "actual_spend",
                    (F.sum(F.coalesce("actual_spend", F.lit(0.0))).over(w) / 3.0).alias("avg_3m"))
