"""Purchase orders against the invoices that bill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.functions.money import round_cents, sum_cents
from apledger.functions.text import clean_id


def ordered_values(order_lines: DataFrame) -> DataFrame:
    """(poid, first_ordered, ordered_value) per order number, cleaned like those of invoices; lines without one are left out."""
    poid = clean_id(F.col("POID"))
    return order_lines.where(poid != "").groupBy(poid.alias("poid")).agg(
        F.min("OrderDate").alias("first_ordered"), sum_cents(F.col("Quantity") * F.col("UnitPrice"), empty_as_zero=True).alias("ordered_value"))


def open_po_exposure(order_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per purchase order, the ordered value not yet invoiced, never below zero."""
    invoiced = invoices.groupBy("poid").agg(sum_cents(F.col("invoice_amount"), empty_as_zero=True).alias("invoiced_value"))
    joined = ordered_values(order_lines).join(invoiced, "poid", "left").withColumn("invoiced_value", F.coalesce("invoiced_value", F.lit(0.0)))
    return joined.withColumn("open_value", F.greatest(round_cents(F.col("ordered_value") - F.col("invoiced_value")), F.lit(0.0)))


def running_totals(rows: DataFrame, key: str, order: list[str], value: str, total: str) -> DataFrame:
    """Add `total`: the sum of `value` over the rows of the same key up to and including this one, in ascending order.

    No task holds a whole key.  Rows are sorted into ranges over all of
    them, so a key with very many rows covers several ranges.  Each range adds up its own
    rows, and one subtotal per key and range carries the sums onwards.  The ranges are
    checkpointed, as they must not move when a lost task runs again.
    """
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    subtotals = ranged.groupBy(key, "_range").agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = subtotals.select(key, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_carried"))
    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_so_far", F.sum(F.coalesce(value, F.lit(0.0))).over(so_far))
    return summed.join(carried, [key, "_range"]).withColumn(total, F.col("_carried") + F.col("_so_far")).drop("_range", "_carried", "_so_far")


def po_invoice_match(order_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Whether the order behind each invoice still covers it, invoices taken by date, then number; credit notes give value back.

    Invoices are checkpointed, as those with and without an order take different ways and finding
    sorted ranges reads them again; so they are parsed once.
    """
    wanted = invoices.select("invoice_id", F.when(F.col("poid") != "", F.col("poid")).alias("poid"), "invoice_amount", "invoice_date").checkpoint()
    dated = wanted.where("poid IS NOT NULL").withColumn("_undated", F.col("invoice_date").isNull())
    billed = running_totals(dated, "poid", ["_undated", "invoice_date", "invoice_id"], "invoice_amount", "billed_to_date").withColumn(
        "billed_to_date", round_cents(F.col("billed_to_date")))
    matched = billed.join(ordered_values(order_lines), "poid", "left").withColumn(
        "status", F.when(F.col("ordered_value").isNull(), "unknown_order")
        .when(F.col("billed_to_date") > F.col("ordered_value"), "over_ordered").otherwise("covered"))
    columns = ["invoice_id", "poid", "invoice_amount", "ordered_value", "billed_to_date", "status"]
    unordered = wanted.where("poid IS NULL").withColumns(
        {"ordered_value": F.lit(None).cast("double"), "billed_to_date": F.lit(None).cast("double"), "status": F.lit("no_order")})
    return matched.select(columns).union(unordered.select(columns))
