"""Month-end close: accruals for invoices still to arrive, roll-forward of payables, and causes of ledger gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.functions.dates import month_key
from apledger.functions.money import round_cents, sum_cents, sum_cents_where
from apledger.operators.lineage import with_arrival
from apledger.operators.reconcile import month_index, monthly_spend

# Months of history that an estimate of late invoices looks back on.
HISTORY_MONTHS = 12


def month_end_accrual(silver: DataFrame, files: DataFrame, history: int = HISTORY_MONTHS) -> DataFrame:
    """Per invoice month, what was known at its close, an estimate of its final spend, and the final spend.

    The estimate adds to the known spend what usually arrives later, read off
    a development triangle: amounts by invoice month and by delay, the number
    of months from that month to the file's arrival.  For each delay it takes
    the mean over the latest `history` months for which that delay had passed at the close.
    Only files that had arrived by then count, so later ones never change an estimate.

    Rows are first added up by month and arrival month; all that follows works on that small table,
    which is checkpointed, as it is used several times and invoices should be read once.
    """
    arrived = F.month(F.col("arrived_at")) + 12 * F.year(F.col("arrived_at")) - 1
    amounts = (with_arrival(silver.where("month IS NOT NULL").select("month", "invoice_amount", "file_id"), files)
               .groupBy("month", arrived.alias("arrived")).agg(F.sum("invoice_amount").alias("amount"))
               .withColumn("close", month_index(F.col("month"))).checkpoint())
    spend = amounts.groupBy("month", "close").agg(
        sum_cents_where(F.col("arrived") <= F.col("close"), F.col("amount")).alias("known_spend"),
        sum_cents(F.col("amount"), empty_as_zero=True).alias("final_spend"))

    delay = F.col("arrived") - F.col("close")
    late = amounts.where((delay > 0) & F.col("amount").isNotNull()).select(delay.alias("delay"), "arrived", "amount")
    # An amount that arrived in some month counts for that close and the following ones.
    seen = late.withColumn("at", F.explode(F.sequence("arrived", F.col("arrived") + history - 1))).groupBy("at", "delay").agg(F.sum("amount").alias("amount"))
    # The earliest invoice month known at each close, which limits how many months a mean may cover.
    starts = amounts.groupBy("arrived").agg(F.min("close").alias("first"))
    known = spend.select(F.col("close").alias("at"), F.lit(None).cast("int").alias("first")).union(starts.select("arrived", "first"))
    first = known.groupBy("at").agg(F.min("first").alias("first")).select(
        "at", F.min("first").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first"))
    months = F.least(F.lit(history), F.col("at") - F.col("delay") - F.col("first") + 1)
    expected = seen.join(first, "at").groupBy(F.col("at").alias("close")).agg(F.sum(F.col("amount") / months).alias("expected"))

    estimated = round_cents(F.col("known_spend") + F.coalesce("expected", F.lit(0.0)))
    return spend.join(expected, "close", "left").select("month", "known_spend", estimated.alias("estimated_spend"),
                                                        round_cents(estimated - F.col("known_spend")).alias("accrual"), "final_spend")


def payables_rollforward(invoices: DataFrame) -> DataFrame:
    """Opening balance, invoiced, paid and closing balance for every calendar month, also those in which nothing happened."""
    dated = invoices.where("invoice_date IS NOT NULL")
    event = lambda date, invoiced, paid: F.struct(F.trunc(date, "month").alias("start"), invoiced.alias("invoiced"), paid.alias("paid"))
    amount, nothing = F.col("invoice_amount"), F.lit(None).cast("double")
    events = dated.select(F.inline(F.array(event("invoice_date", amount, nothing), event("paid_date", nothing, amount)))).where("start IS NOT NULL")
    monthly = events.groupBy("start").agg(F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid"))
    calendar = monthly.agg(F.min("start").alias("low"), F.max("start").alias("high")).where("low IS NOT NULL").select(
        F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("start"))
    # One row per calendar month: a single ordered window is small.
    so_far = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(monthly, "start", "left").select("start", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("invoiced", "paid")])
    closed = filled.withColumn("closing", round_cents(F.sum(F.col("invoiced") - F.col("paid")).over(so_far)))
    return closed.select(month_key(F.col("start")).alias("month"), F.coalesce(F.lag("closing").over(Window.orderBy("start")), F.lit(0.0)).alias("opening"),
                         round_cents(F.col("invoiced")).alias("invoiced"), round_cents(F.col("paid")).alias("paid"), "closing")


def latest_ledger_amounts(silver_gl: DataFrame, files: DataFrame) -> DataFrame:
    """(month, gl_approved_spend): each month's amount in the latest ledger file that holds it."""
    rank = F.struct("arrived_at", "file_id", "gl_approved_spend")
    return with_arrival(silver_gl.where("month IS NOT NULL"), files).groupBy("month").agg(F.max_by("gl_approved_spend", rank).alias("gl_approved_spend"))


def ap_gl_variance_drivers(silver: DataFrame, canonical: DataFrame, silver_suppliers: DataFrame, silver_gl: DataFrame, files: DataFrame) -> DataFrame:
    """Why each month's spend differs from the ledger: re-sent invoices, foreign currency, unknown suppliers, and the rest.

    Every amount has exactly one cause, in that order.  `canonical` holds each
    invoice once, with its currency.  Amounts are added up per month, supplier
    and currency kind before suppliers are looked up.
    """
    foreign = F.coalesce(~F.col("currency").isin("", "USD"), F.lit(False))
    amounts = canonical.groupBy("month", "supplier_id", foreign.alias("foreign")).agg(F.sum("invoice_amount").alias("amount"))
    known = silver_suppliers.where("supplier_id IS NOT NULL").select("supplier_id", F.lit(True).alias("known")).distinct()
    causes = amounts.join(known, "supplier_id", "left").groupBy("month").agg(
        sum_cents(F.col("amount"), empty_as_zero=True).alias("once"), sum_cents_where(F.col("foreign"), F.col("amount")).alias("foreign_amount"),
        sum_cents_where(~F.col("foreign") & F.col("known").isNull(), F.col("amount")).alias("orphan_amount"))
    ledger = latest_ledger_amounts(silver_gl, files)
    # All three tables have one row per month; a NULL month of spend stays a row of its own.
    monthly = (monthly_spend(silver).withColumn("gl_approved_spend", F.lit(None).cast("double"))
               .unionByName(ledger.withColumn("actual_spend", F.lit(None).cast("double")))
               .groupBy("month").agg(F.max("actual_spend").alias("actual_spend"), F.max("gl_approved_spend").alias("gl_approved_spend")))
    joined = monthly.join(causes.withColumnRenamed("month", "_month"), F.equal_null("month", "_month"), "left").withColumns(
        {c: F.coalesce(c, F.lit(0.0)) for c in ("actual_spend", "once", "foreign_amount", "orphan_amount")})
    resent = round_cents(F.col("actual_spend") - F.col("once"))
    own = round_cents(F.col("actual_spend") - resent - F.col("foreign_amount") - F.col("orphan_amount"))
    return joined.select("month", "actual_spend", resent.alias("resent_amount"), "foreign_amount", "orphan_amount", own.alias("own_spend"),
                         "gl_approved_spend", round_cents(own - F.col("gl_approved_spend")).alias("unexplained"))
