"""Payables reports over silver invoices.

Every report is a grouped aggregate or a filter.  Aggregations are partial
before the shuffle (map-side combine), so a supplier or month holding a third
of all rows costs one pre-aggregated row per task, not a hot reducer.  Exact
medians of integer day counts are taken from per-value histograms, which are
bounded by the number of distinct day counts, never by the group's row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.functions.dates import month_key, week_start
from apledger.functions.money import round_cents, sum_cents, sum_cents_where
from apledger.functions.text import compact_id
from apledger.operators.payables import with_as_of


def lower_median_of_counts(hist: DataFrame, keys: list[str], value: str, count: str = "n") -> DataFrame:
    """Smallest value v with at least half of the group's values <= v, from a histogram.

    ``hist`` has one row per (keys, value) with the number of occurrences in
    ``count``.  The window runs over distinct values only.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    ranked = hist.select(*keys, value, F.sum(count).over(w).alias("_cum"), F.sum(count).over(total).alias("_tot"))
    return (ranked.where(F.col("_cum") * 2 >= F.col("_tot"))
            .groupBy(*keys).agg(F.min(value).alias("median")))


def as_of_date(silver: DataFrame) -> DataFrame:
    from apledger.operators.payables import as_of_date as _as_of
    return _as_of(silver)


def null_date_audit(silver: DataFrame) -> DataFrame:
    """NULL counts of the three parsed date columns in one pass, one row per column."""
    counts = silver.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("invoice_date", "due_date", "paid_date")])
    long = counts.unpivot([], ["invoice_date", "due_date", "paid_date"], "column", "nulls")
    return long.select("column", F.col("nulls").cast("bigint").alias("nulls"), (F.col("nulls") > 0).alias("warn"))


def supplier_spend_summary(silver: DataFrame) -> DataFrame:
    paid = F.col("paid_date").isNotNull()
    return silver.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("total_amount"),
        sum_cents_where(paid, F.col("invoice_amount")).alias("paid_amount"),
        sum_cents_where(~paid, F.col("invoice_amount")).alias("open_amount"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"))


def aging_bucket(days_past_due: Column, due: Column) -> Column:
    return (F.when(due.isNull(), "no_due_date")
            .when(days_past_due <= 0, "current")
            .when(days_past_due <= 30, "1-30")
            .when(days_past_due <= 60, "31-60")
            .when(days_past_due <= 90, "61-90")
            .otherwise("over_90"))


def ap_aging_buckets(silver: DataFrame) -> DataFrame:
    """Unpaid invoices per supplier and past-due bucket at the data's as-of date."""
    dated = with_as_of(silver)
    open_rows = dated.where(F.col("paid_date").isNull())
    dpd = F.datediff(F.col("_as_of"), F.col("due_date"))
    return (open_rows.groupBy("supplier_id", aging_bucket(dpd, F.col("due_date")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("open_amount")))


def aging_as_of_date(silver: DataFrame, on: dt.date | str) -> DataFrame:
    """Invoices open on a past date ``on`` (dated by then, not yet paid), per supplier."""
    d = F.lit(on).cast("date")
    open_rows = silver.where((F.col("invoice_date") <= d)
                             & (F.col("paid_date").isNull() | (F.col("paid_date") > d)))
    return open_rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        sum_cents(F.col("invoice_amount")).alias("open_amount"),
        F.avg(F.datediff(d, F.col("invoice_date"))).cast("double").alias("avg_age_days"))


def on_time_rate_by_supplier(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("paid_date").isNotNull() & F.col("due_date").isNotNull())
    late = F.greatest(F.lit(0), F.datediff("paid_date", "due_date"))
    agg = rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.count_if(F.col("paid_date") <= F.col("due_date")).alias("on_time"),
        F.avg(late).cast("double").alias("avg_days_late"))
    return agg.select("supplier_id", "paid_invoices", "on_time",
                      (F.col("on_time") / F.col("paid_invoices")).alias("on_time_rate"), "avg_days_late")


def days_to_pay_by_month(silver: DataFrame) -> DataFrame:
    """Per payment month: paid invoices, mean and lower-median days to pay, mean days past due.

    One aggregation to a (payment month, days to pay) histogram carries every
    measure; the per-month figures and the median are both read from it, so
    silver is computed once (the two readers share the histogram's shuffle).
    """
    paid = silver.where(F.col("paid_date").isNotNull()).select(
        month_key(F.col("paid_date")).alias("pay_month"),
        F.datediff("paid_date", "invoice_date").alias("dtp"),
        F.datediff("paid_date", "due_date").alias("dpd"))
    hist = paid.groupBy("pay_month", "dtp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dpd").alias("dpd_sum"), F.count("dpd").alias("dpd_n"))
    main = hist.groupBy("pay_month").agg(
        F.sum("n").alias("paid_invoices"),
        (F.sum(F.col("dtp") * F.col("n")) / F.sum(F.when(F.col("dtp").isNotNull(), F.col("n")))).alias("avg_days_to_pay"),
        (F.sum("dpd_sum") / F.sum("dpd_n")).alias("avg_days_past_due"))
    med = lower_median_of_counts(hist.where(F.col("dtp").isNotNull()), ["pay_month"], "dtp").withColumnRenamed(
        "median", "median_days_to_pay")
    return (main.join(med, "pay_month", "left")
            .select("pay_month", F.col("paid_invoices").cast("bigint"), F.col("avg_days_to_pay").cast("double"),
                    F.col("median_days_to_pay").cast("int"), F.col("avg_days_past_due").cast("double")))


def payment_terms_profile(silver: DataFrame) -> DataFrame:
    """Most frequent invoice-to-due days per supplier (ties to the smallest) and its share."""
    terms = silver.where(F.col("invoice_date").isNotNull() & F.col("due_date").isNotNull()).select(
        "supplier_id", F.datediff("due_date", "invoice_date").alias("terms"))
    hist = terms.groupBy("supplier_id", "terms").agg(F.count(F.lit(1)).alias("n"))
    best = hist.groupBy("supplier_id").agg(
        F.sum("n").alias("rows"),
        F.max(F.struct(F.col("n"), (-F.col("terms")).alias("neg_terms"))).alias("_top"))
    return best.select("supplier_id", F.col("rows").cast("bigint"),
                       (-F.col("_top.neg_terms")).cast("int").alias("usual_terms"),
                       (F.col("_top.n") / F.col("rows")).alias("share"))


def upcoming_payments_by_due_month(silver: DataFrame) -> DataFrame:
    dated = with_as_of(silver)
    rows = dated.where(F.col("paid_date").isNull() & (F.col("due_date") > F.col("_as_of")))
    return rows.groupBy(month_key(F.col("due_date")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("amount"))


def cash_out_by_week(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("paid_date").isNotNull())
    return rows.groupBy(week_start(F.col("paid_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("amount"))


def paid_before_invoice(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("paid_date") < F.col("invoice_date"))
    return rows.select("invoice_id", "supplier_id", "invoice_date", "paid_date",
                       F.datediff("invoice_date", "paid_date").alias("days_early"))


def credit_notes_by_supplier(silver: DataFrame) -> DataFrame:
    credit = F.col("invoice_amount") < 0
    agg = silver.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(credit).alias("credit_notes"),
        sum_cents_where(credit, F.col("invoice_amount")).alias("credit_amount"))
    return agg.withColumn("credit_share", F.col("credit_notes") / F.col("invoices"))


def duplicate_invoice_candidates(silver: DataFrame) -> DataFrame:
    """The same supplier billing the same (normalized) invoice number more than once."""
    rows = silver.withColumn("norm_id", compact_id(F.col("invoice_id"))).where(
        F.col("supplier_id").isNotNull() & F.col("norm_id").isNotNull() & (F.col("norm_id") != ""))
    agg = rows.groupBy("supplier_id", "norm_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("invoice_amount").alias("amounts"),
        F.count("paid_date").alias("paid_versions"),
        sum_cents(F.col("invoice_amount")).alias("total_amount"))
    return agg.where(F.col("rows") > 1)


def spend_by_category_month(silver: DataFrame) -> DataFrame:
    return silver.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("spend"))


def spend_rollup_category_cost_center(silver: DataFrame) -> DataFrame:
    """Subtotals per (category, cost center), per category and overall.

    The detail level is aggregated first; the rollup then runs over that
    small table, so the raw rows are never expanded three-fold.
    """
    detail = silver.groupBy("category", "cost_center").agg(
        F.count(F.lit(1)).alias("n"), F.sum("invoice_amount").alias("s"))
    rolled = detail.rollup("category", "cost_center").agg(
        F.sum("n").alias("invoices"), F.sum("s").alias("s"), F.grouping_id().alias("gid"))
    return rolled.select("category", "cost_center", (F.lit(2) - F.bit_count("gid")).cast("int").alias("level"),
                         F.col("invoices").cast("bigint"), round_cents(F.col("s")).alias("spend"))


def spend_cube(silver: DataFrame) -> DataFrame:
    """All eight grouping sets of supplier, category and invoice year (cube over a pre-aggregate)."""
    detail = silver.groupBy("supplier_id", "category", F.year("invoice_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("invoice_amount").alias("s"))
    cubed = detail.cube("supplier_id", "category", "year").agg(
        F.sum("n").alias("invoices"), F.sum("s").alias("s"), F.grouping_id().alias("grouping"))
    return cubed.select("supplier_id", "category", F.col("year").cast("int"), F.col("grouping").cast("int"),
                        F.col("invoices").cast("bigint"), round_cents(F.col("s")).alias("spend"))


def top_suppliers_per_month(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k largest suppliers by spend per month; ties at the border all stay."""
    spend = (silver.where(F.col("month").isNotNull() & F.col("supplier_id").isNotNull())
             .groupBy("month", "supplier_id")
             .agg(sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("spend")))
    w = Window.partitionBy("month").orderBy(F.col("spend").desc())
    return spend.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def supplier_spend_pareto(silver: DataFrame) -> DataFrame:
    """ABC classes by cumulative share of spend (A below 80% before the supplier, B below 95%).

    Suppliers are dealt out by ranges of spend and summed range by range; a
    range starts from the sums of those before it.  The ranges are written by
    checkpoint(), as they could differ if they were computed again.
    """
    spend = (silver.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id")
             .agg(sum_cents(F.col("invoice_amount")).alias("spend")).where(F.col("spend") > 0))
    order = [F.col("spend").desc(), F.col("supplier_id").asc()]
    ranged = spend.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # One row per range, so these windows are small.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum("spend").alias("_sum"), F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_spent"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead"),
        F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_range").orderBy(*order)
    running = F.sum("spend").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranged.join(F.broadcast(ranges), "_range").select(
        "supplier_id", "spend", (F.col("spend") / F.col("_total")).alias("share"),
        ((F.col("_spent") + running) / F.col("_total")).alias("cum_share"),
        (F.col("_ahead") + F.row_number().over(within)).cast("bigint").alias("position"))
    prior = F.col("cum_share") - F.col("share")
    return ranked.withColumn("class", F.when(prior < 0.8, "A").when(prior < 0.95, "B").otherwise("C"))


def supplier_activity_span(silver: DataFrame) -> DataFrame:
    """First and last month, active months, span and longest run of empty months per supplier."""
    months = (silver.where(F.col("supplier_id").isNotNull() & F.col("month").isNotNull())
              .groupBy("supplier_id", "month").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_idx", F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")))
    # At most one row per calendar month and supplier, so the window input is bounded.
    w = Window.partitionBy("supplier_id").orderBy("_idx")
    gaps = months.withColumn("_gap", F.col("_idx") - F.lag("_idx").over(w) - 1)
    return gaps.groupBy("supplier_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        (F.max("_idx") - F.min("_idx") + 1).cast("int").alias("span_months"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"))


def po_price_variance(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("quantity").isNotNull() & F.col("unit_price_po").isNotNull()
                        & F.col("unit_price_inv").isNotNull())
    over = F.col("unit_price_inv") > F.col("unit_price_po")
    return rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(over).alias("over_lines"),
        F.count_if(F.col("unit_price_inv") < F.col("unit_price_po")).alias("under_lines"),
        sum_cents_where(over, F.col("quantity") * (F.col("unit_price_inv") - F.col("unit_price_po"))).alias("over_billed"))


def po_billing_check(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("poid").isNotNull() & (F.col("poid") != ""))
    agg = rows.groupBy("poid").agg(
        F.count(F.lit(1)).alias("invoices"),
        sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("billed"),
        sum_cents(F.col("po_amount"), empty_as_zero=True).alias("ordered"))
    gap = round_cents(F.col("billed") - F.col("ordered"))
    return agg.select("poid", "invoices", "billed", "ordered", gap.alias("gap"), (gap > 0).alias("over_billed"))


def benford_first_digit(silver: DataFrame) -> DataFrame:
    """First significant digit of non-zero amounts against Benford's expected shares; always nine rows."""
    amounts = silver.where(F.col("invoice_amount").isNotNull() & (F.col("invoice_amount") != 0))
    digit = F.regexp_extract(F.abs(F.col("invoice_amount")).cast("string"), "[1-9]", 0).cast("int")
    counts = amounts.groupBy(digit.alias("digit")).agg(F.count(F.lit(1)).alias("rows"))
    spark = silver.sparkSession
    digits = spark.range(1, 10).select(F.col("id").cast("int").alias("digit"))
    full = digits.join(F.broadcast(counts), "digit", "left").select(
        "digit", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return full.select("digit", "rows",
                       F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).alias("share"),
                       F.log10(1 + 1 / F.col("digit")).alias("expected"))


# Rank error of the sketch that brackets a median, as one part in so many.
SKETCH_ACCURACY = 10_000


def exact_median(values: DataFrame, key: str, value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median per key (mean of the two middle values for an even count); neither column may be NULL.

    A quantile sketch gives a lower and an upper bound for the median.  Values
    below the bounds are only counted, and those within them, a few in
    `accuracy`, are sorted, so no task sorts a whole key.
    """
    margin = 2 / accuracy
    bounds = values.groupBy(key).agg(
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("_bounds"), F.count(F.lit(1)).alias("_total"))
    bracketed = values.join(bounds.withColumns({"_low": F.get("_bounds", F.lit(0)), "_high": F.get("_bounds", F.lit(1))}), key)
    # Everything below the bounds falls into one group with a NULL value.
    within = F.when(F.col(value) >= F.col("_low"), F.col(value))
    counted = (bracketed.where(F.col(value) <= F.col("_high")).groupBy(key, within.alias("_value"))
               .agg(F.count(F.lit(1)).alias("_n"), F.first("_total").alias("_total")))
    so_far = Window.partitionBy(key).orderBy(F.col("_value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_last", F.sum("_n").over(so_far))
    holds = lambda rank: (F.col("_last") - F.col("_n") < rank) & (F.col("_last") >= rank)
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return ranked.groupBy(key).agg(((F.max(F.when(holds(lower), F.col("_value"))) + F.max(F.when(holds(upper), F.col("_value")))) / 2.0).alias("median"))


def amount_outliers_by_category(silver: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Rows whose robust z-score (median and MAD of their category) exceeds ``threshold``."""
    rows = silver.where(F.col("category").isNotNull() & F.col("invoice_amount").isNotNull()).select(
        "invoice_id", "file_id", "category", "invoice_amount")
    med = exact_median(rows, "category", "invoice_amount")
    with_med = rows.join(med, "category")
    dev = with_med.select("category", F.abs(F.col("invoice_amount") - F.col("median")).alias("_dev"))
    mad = exact_median(dev, "category", "_dev").withColumnRenamed("median", "mad")
    scored = with_med.join(mad, "category").withColumn(
        "z", F.when(F.col("mad") != 0, (F.col("invoice_amount") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))))
    out = scored.where(F.when(F.col("mad") != 0, F.abs(F.col("z")) > threshold)
                       .otherwise(F.col("invoice_amount") != F.col("median")))
    return out.select("invoice_id", "file_id", "category", "invoice_amount", "median", "z")


def split_invoice_candidates(silver: DataFrame, limit: float) -> DataFrame:
    """Several invoices from one supplier on one day, each below ``limit`` but together at or above it."""
    rows = silver.where(F.col("supplier_id").isNotNull() & F.col("invoice_date").isNotNull()
                        & F.col("invoice_id").isNotNull() & (F.col("invoice_amount") > 0)
                        & (F.col("invoice_amount") < limit))
    per_id = rows.groupBy("supplier_id", "invoice_date", "invoice_id").agg(F.max("invoice_amount").alias("amount"))
    per_day = per_id.groupBy("supplier_id", "invoice_date").agg(
        F.count(F.lit(1)).alias("invoices"), round_cents(F.sum("amount")).alias("total"))
    return per_day.where((F.col("invoices") >= 2) & (F.col("total") >= limit))
