"""Learned payables estimates: late payment, days to pay, missing categories,
anomaly scores and a spend forecast.

The models are built from grouped statistics of the training rows
(smoothed target encodings and per-group modes), so "training" is a few
partially aggregated Spark jobs over any amount of history, and scoring is a
broadcast join of tables bounded by the number of suppliers, terms values or
(supplier, cost center) pairs.  Training rows are only those dated before the
cutoff; the columns that reveal the answer (paid date, timeliness, aging, or
the category itself) are never used as features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_CUTOFF = dt.date(2025, 1, 1)
# Prior weight (in rows) that pulls a small group's estimate toward its parent's.
SMOOTHING = 20.0


def _terms(df: DataFrame):
    return F.datediff(F.col("due_date"), F.col("invoice_date"))


def late_payment_classifier(silver: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Probability that an invoice is paid after its due date.

    Estimate: the supplier's late rate, smoothed toward the late rate of the
    invoice's payment terms (days from invoice to due date), which is itself
    smoothed toward the overall late rate.
    """
    c = F.lit(cutoff).cast("date")
    train = silver.where((F.col("invoice_date") < c) & F.col("paid_date").isNotNull() & F.col("due_date").isNotNull())
    train = train.select("supplier_id", _terms(train).alias("terms"),
                         (F.col("paid_date") > F.col("due_date")).cast("double").alias("late"))
    overall = train.agg(F.avg("late").alias("p0"))
    by_terms = train.groupBy("terms").agg(F.sum("late").alias("tl"), F.count(F.lit(1)).alias("tn"))
    by_supplier = train.groupBy("supplier_id").agg(F.sum("late").alias("sl"), F.count(F.lit(1)).alias("sn"))
    rows = silver.where(F.col("due_date").isNotNull() & F.col("invoice_date").isNotNull()).select(
        "invoice_id", "file_id", "supplier_id", "invoice_date", _terms(silver).alias("terms"))
    scored = (rows.crossJoin(F.broadcast(overall))
              .join(F.broadcast(by_terms), "terms", "left")
              .join(by_supplier, "supplier_id", "left"))
    k = F.lit(SMOOTHING)
    p_terms = (F.coalesce("tl", F.lit(0.0)) + k * F.coalesce("p0", F.lit(0.5))) / (F.coalesce("tn", F.lit(0)) + k)
    p = (F.coalesce("sl", F.lit(0.0)) + k * p_terms) / (F.coalesce("sn", F.lit(0)) + k)
    return scored.select("invoice_id", "file_id", "supplier_id", "invoice_date",
                         F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_late"))


def days_to_pay_regression(silver: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Predicted days from invoice date to payment.

    With a due date: the payment terms plus the supplier's usual delay past
    the due date (smoothed toward the delay of all suppliers).  Without one:
    the supplier's mean days to pay, smoothed toward the overall mean.
    """
    c = F.lit(cutoff).cast("date")
    train = silver.where((F.col("invoice_date") < c) & F.col("paid_date").isNotNull()).select(
        "supplier_id", F.datediff("paid_date", "invoice_date").alias("dtp"),
        F.datediff("paid_date", "due_date").alias("delay"))
    overall = train.agg(F.avg("dtp").alias("d0"), F.avg("delay").alias("g0"))
    by_supplier = train.groupBy("supplier_id").agg(
        F.sum("dtp").alias("sd"), F.count("dtp").alias("sn"),
        F.sum("delay").alias("sg"), F.count("delay").alias("sgn"))
    rows = silver.where(F.col("invoice_date").isNotNull()).select(
        "invoice_id", "file_id", "supplier_id", "invoice_date", _terms(silver).alias("terms"))
    scored = rows.crossJoin(F.broadcast(overall)).join(by_supplier, "supplier_id", "left")
    k = F.lit(SMOOTHING)
    delay = (F.coalesce("sg", F.lit(0.0)) + k * F.coalesce("g0", F.lit(0.0))) / (F.coalesce("sgn", F.lit(0)) + k)
    mean = (F.coalesce("sd", F.lit(0.0)) + k * F.coalesce("d0", F.lit(0.0))) / (F.coalesce("sn", F.lit(0)) + k)
    pred = F.when(F.col("terms").isNotNull(), F.col("terms") + delay).otherwise(mean)
    return scored.select("invoice_id", "file_id", "supplier_id", "invoice_date", pred.cast("double").alias("predicted_days"))


def _modes(train: DataFrame, keys: list[str], label: str, min_rows: int) -> DataFrame:
    """Most frequent label per key (ties to the smallest label), for keys with enough rows."""
    counts = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(F.sum("n").alias("total"), F.max("n").alias("bn"))
    top = counts.join(best, keys).where(F.col("n") == F.col("bn"))
    pick = top.groupBy(*keys).agg(F.min(label).alias("mode"), F.first("total").alias("total"))
    return pick.where(F.col("total") >= min_rows)


def category_inference(silver: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Predicted spend category: the usual category of the invoice's (supplier, cost
    center) when that pair has history, else of the supplier, else the overall mode."""
    c = F.lit(cutoff).cast("date")
    train = silver.where(F.col("category").isNotNull() & (F.col("invoice_date") < c))
    pair = _modes(train, ["supplier_id", "cost_center"], "category", 3).select(
        "supplier_id", "cost_center", F.col("mode").alias("pair_mode"))
    supplier = _modes(train, ["supplier_id"], "category", 1).select("supplier_id", F.col("mode").alias("sup_mode"))
    overall = (train.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), "category").limit(1).select(F.col("category").alias("all_mode")))
    rows = silver.where(F.col("invoice_date").isNotNull()).select("invoice_id", "file_id", "category",
                                                                  "supplier_id", "cost_center")
    scored = (rows.join(pair, ["supplier_id", "cost_center"], "left")
              .join(supplier, "supplier_id", "left")
              .crossJoin(F.broadcast(overall)))
    return scored.select("invoice_id", "file_id", "category",
                         F.coalesce("pair_mode", "sup_mode", "all_mode").alias("predicted_category"))


def invoice_anomaly_scores(silver: DataFrame) -> DataFrame:
    """How unusual each invoice is for its supplier: amount, category and timing.

    * amount_z - robust z-score of log10(|amount|) against the supplier's
      approximate median and median absolute deviation (mergeable quantile
      sketches, so a very large supplier is no harder than a small one);
    * category_rarity - 1 minus the share of the supplier's invoices in this
      invoice's category;
    * terms_gap - days between this invoice's payment terms and the
      supplier's usual terms;
    * flags for payment before the invoice date and for credit notes.
    ``score`` adds the capped components; higher is more unusual.
    """
    base = silver.select("invoice_id", "file_id", "supplier_id", "category", "invoice_amount",
                         "invoice_date", "due_date", "paid_date",
                         F.log10(F.abs(F.col("invoice_amount")) + F.lit(1.0)).alias("_la"),
                         _terms(silver).alias("_terms"))
    med = base.groupBy("supplier_id").agg(
        F.percentile_approx("_la", 0.5, 1000).alias("_med"),
        F.percentile_approx("_terms", 0.5, 1000).alias("_usual_terms"),
        F.count(F.lit(1)).alias("_n"))
    dev = base.join(med, "supplier_id", "left").withColumn("_dev", F.abs(F.col("_la") - F.col("_med")))
    mad = dev.groupBy("supplier_id").agg(F.percentile_approx("_dev", 0.5, 1000).alias("_mad"))
    cat = base.groupBy("supplier_id", "category").agg(F.count(F.lit(1)).alias("_cn"))
    scored = (dev.join(mad, "supplier_id", "left")
              .join(cat, ["supplier_id", "category"], "left"))
    amount_z = (F.col("_la") - F.col("_med")) / (F.lit(1.4826) * F.greatest(F.col("_mad"), F.lit(0.01)))
    rarity = F.lit(1.0) - F.col("_cn") / F.col("_n")
    terms_gap = F.abs(F.col("_terms") - F.col("_usual_terms"))
    paid_early = F.coalesce(F.col("paid_date") < F.col("invoice_date"), F.lit(False))
    credit = F.coalesce(F.col("invoice_amount") < 0, F.lit(False))
    out = scored.select("invoice_id", "file_id", "supplier_id", "category", "invoice_amount",
                        amount_z.alias("amount_z"), rarity.alias("category_rarity"),
                        terms_gap.cast("int").alias("terms_gap"), paid_early.alias("paid_before_invoice"),
                        credit.alias("credit_note"))
    score = (F.least(F.abs(F.coalesce("amount_z", F.lit(0.0))) / 3.5, F.lit(3.0))
             + F.coalesce("category_rarity", F.lit(0.0))
             + F.least(F.coalesce("terms_gap", F.lit(0)) / 30.0, F.lit(3.0))
             + F.col("paid_before_invoice").cast("double") + 0.5 * F.col("credit_note").cast("double"))
    return out.withColumn("score", score)


def spend_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast monthly AP spend for the ``horizon`` months after the last month with invoices.

    Seasonal naive with trend: the spend of the same month a year earlier,
    scaled by the ratio of the last twelve months' spend to the twelve months
    before them.  Months without a year-earlier value use the mean of the last
    three months.  Works on the monthly table (one row per month).
    """
    m = monthly.where(F.col("month").isNotNull()).select(
        (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1).alias("idx"),
        F.coalesce("actual_spend", F.lit(0.0)).alias("spend"))
    last = m.agg(F.max("idx").alias("last"))
    recent = m.crossJoin(F.broadcast(last)).agg(
        F.sum(F.when(F.col("idx") > F.col("last") - 12, F.col("spend"))).alias("y1"),
        F.sum(F.when((F.col("idx") <= F.col("last") - 12) & (F.col("idx") > F.col("last") - 24),
                     F.col("spend"))).alias("y0"),
        F.avg(F.when(F.col("idx") > F.col("last") - 3, F.col("spend"))).alias("m3"),
        F.first("last").alias("last"))
    steps = m.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    ahead = steps.crossJoin(F.broadcast(recent)).withColumn("idx", F.col("last") + F.col("step"))
    year_ago = m.select((F.col("idx") + 12).alias("idx"), F.col("spend").alias("ly"))
    joined = ahead.join(F.broadcast(year_ago), "idx", "left")
    growth = F.when(F.col("y0") > 0, F.col("y1") / F.col("y0")).otherwise(F.lit(1.0))
    forecast = F.when(F.col("ly").isNotNull(), F.col("ly") * growth).otherwise(F.col("m3"))
    month = F.format_string("%04d-%02d", (F.col("idx") / 12).cast("int"), (F.col("idx") % 12 + 1).cast("int"))
    return joined.select(month.alias("month"), F.col("step"), F.round(forecast, 2).alias("forecast_spend"),
                         F.when(F.col("ly").isNotNull(), "seasonal_trend").otherwise("recent_mean").alias("method"))
