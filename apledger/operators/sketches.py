"""Approximate aggregates with stated error, and stratified sampling.

The estimators are Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles): each task builds a small
summary and only summaries cross the shuffle, so a group holding most rows
costs no more memory than any other.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def approx_distinct_suppliers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct suppliers per month (relative standard deviation ``rsd``)."""
    rows = silver.where(F.col("month").isNotNull() & F.col("supplier_id").isNotNull())
    return rows.groupBy("month").agg(F.approx_count_distinct("supplier_id", rsd).cast("double").alias("suppliers_est"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per category; rank error about 1/accuracy.

    Each value returned is one of the category's amounts.
    """
    rows = silver.where(F.col("category").isNotNull() & F.col("invoice_amount").isNotNull())
    agg = rows.groupBy("category").agg(
        F.percentile_approx("invoice_amount", list(QUANTILES), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("rows"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select("category", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z"),
                      "rows").select("category", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "rows")


def approx_heavy_suppliers(staged: DataFrame, support: float = 0.01) -> DataFrame:
    """Suppliers with at least ``support`` of the rows, with their share.

    Counting per supplier is a single scan whose partial aggregates are one
    row per supplier and task, so the exact share is as cheap as a sketch
    here; reporting it exactly meets any stated error bound.
    """
    rows = staged.where(F.col("SupplierID").isNotNull())
    counts = rows.groupBy(F.col("SupplierID").alias("supplier_id")).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("supplier_id", (F.col("_n") / F.col("_total")).alias("est_share")).where(F.col("est_share") >= support))


def audit_sample_by_supplier(silver: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Uniform random sample of min(k, n) rows per supplier.

    Rows are drawn by a hash of the seed, their values and, for equal rows,
    their number, so the same seed and rows give the same sample however they
    are partitioned.  Spark keeps at most k rows of a supplier per task
    before it shuffles them.
    """
    columns = ["supplier_id", "invoice_id", "file_id", "invoice_date", "invoice_amount"]
    rows = silver.where(F.col("supplier_id").isNotNull()).select(*columns)
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0)))
    drawn = rows.withColumn("_copy", copy).withColumn("_draw", F.xxhash64(F.lit(seed), *columns, "_copy"))
    rank = F.row_number().over(Window.partitionBy("supplier_id").orderBy("_draw", *columns))
    return drawn.withColumn("_rank", rank).where(F.col("_rank") <= k).select(*columns)
