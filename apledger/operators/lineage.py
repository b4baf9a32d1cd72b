"""File lineage, current versions and supplier master history.

Rows are tied to the landed file they came from through ``file_id`` and the
landing manifest (path, arrival time).  "Latest" always means the latest
arrival, ties going to the larger file id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.functions.text import alnum_casefold, squash_casefold
from apledger.operators.components import connected_components

CURRENT_COLUMNS = ["invoice_id", "supplier_id", "invoice_date", "due_date", "paid_date",
                   "invoice_amount", "file_id", "arrived_at"]


def with_arrival(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``arrived_at`` (and ``path``) of each row's landed file.

    The manifest has one row per file; it is broadcast when its size is
    checked small, else joined by shuffle (adaptive execution splits a file
    that holds a large share of the rows).
    """
    m = files.select("file_id", "path", "arrived_at")
    return rows.join(m, "file_id", "left")


def invoice_file_lineage(silver: DataFrame, files: DataFrame) -> DataFrame:
    joined = with_arrival(silver.select("invoice_id", "supplier_id", "file_id", "invoice_date"), files)
    return joined.select("invoice_id", "supplier_id", "file_id", "path", "arrived_at",
                         F.datediff(F.to_date("arrived_at"), F.col("invoice_date")).alias("lag_days"))


def latest_versions(rows: DataFrame, key: str = "invoice_id") -> DataFrame:
    """One row per key: the row from the latest-arrived file (ties to the larger file id).

    ``max_by`` is a partial aggregate, so a key repeated across many files is
    reduced on the map side before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns if c != key])
    order = F.struct(F.col("arrived_at"), F.col("file_id"))
    picked = rows.groupBy(key).agg(F.max_by(payload, order).alias("_row"))
    return picked.select(key, "_row.*")


def latest_invoice_version(silver: DataFrame, files: DataFrame) -> DataFrame:
    rows = silver.where(F.col("invoice_id").isNotNull() & (F.col("invoice_id") != ""))
    rows = with_arrival(rows.select(*[c for c in CURRENT_COLUMNS if c != "arrived_at"]), files).drop("path")
    return latest_versions(rows).select(*CURRENT_COLUMNS)


def canonical_invoices(silver: DataFrame, files: DataFrame) -> DataFrame:
    """Each invoice once, as its latest-arrived file has it; rows without an invoice number stay, each on its own.

    Where that file holds differing rows for the number, every column takes
    its greatest value that is not NULL.  So sending an invoice again, in one file or in many,
    doesn't count it twice.  Both steps are partial aggregates.
    """
    numbered = F.col("invoice_id").isNotNull() & (F.col("invoice_id") != "")
    values = [c for c in silver.columns if c not in ("invoice_id", "file_id")]
    in_file = silver.where(numbered).groupBy("invoice_id", "file_id").agg(*[F.max(c).alias(c) for c in values])
    latest = latest_versions(with_arrival(in_file, files).drop("path")).select(silver.columns)
    return latest.unionByName(silver.where(~numbered | F.col("invoice_id").isNull()))


def merge_current(current: DataFrame, incoming: DataFrame, key: str = "invoice_id") -> DataFrame:
    """Upsert: ids in ``incoming`` are replaced when the new file arrived later; others stay.

    Only keys present in the new rows are re-decided; the rest of the current
    table passes through an anti join untouched.  Rerunning with the same
    files changes nothing.
    """
    new_keys = incoming.select(key).distinct()
    untouched = current.join(new_keys, key, "left_anti")
    touched = current.join(new_keys, key, "left_semi")
    decided = latest_versions(touched.unionByName(incoming.select(*current.columns)), key)
    return untouched.unionByName(decided.select(*current.columns))


def supplier_current_names(silver_suppliers: DataFrame, files: DataFrame) -> DataFrame:
    """Latest non-NULL cleaned name per supplier key; NULL name if the key never had one."""
    rows = with_arrival(silver_suppliers.where(F.col("supplier_id").isNotNull())
                        .select("supplier_id", "supplier", "file_id"), files)
    named = F.when(F.col("supplier").isNotNull(), F.struct("arrived_at", "file_id", "supplier"))
    agg = rows.groupBy("supplier_id").agg(
        F.max(named).alias("_best"), F.max("arrived_at").alias("_last"))
    return agg.select("supplier_id", F.col("_best.supplier").alias("supplier"),
                      F.coalesce(F.col("_best.arrived_at"), F.col("_last")).alias("updated_at"))


def supplier_name_history(silver_suppliers: DataFrame, files: DataFrame) -> DataFrame:
    """Periods in which a key carried one cleaned name (type-2 history).

    Rows are first reduced to distinct (key, arrival, file, name), so the
    ordered window runs over the files that sent a key, not over raw rows.
    """
    rows = with_arrival(silver_suppliers.where(F.col("supplier_id").isNotNull() & F.col("supplier").isNotNull())
                        .select("supplier_id", "supplier", "file_id"), files)
    distinct = rows.groupBy("supplier_id", "arrived_at", "file_id", "supplier").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("supplier_id").orderBy("arrived_at", "file_id", "supplier")
    starts = distinct.withColumn("_prev", F.lag("supplier").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("supplier")))
    w2 = Window.partitionBy("supplier_id").orderBy("arrived_at", "file_id", "supplier")
    periods = starts.select("supplier_id", "supplier", F.col("arrived_at").alias("valid_from"),
                            F.lead("arrived_at").over(w2).alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def orphan_invoices(silver_invoices: DataFrame, silver_suppliers: DataFrame) -> DataFrame:
    """Invoice keys the supplier join loses (NULL or unknown), aggregated before the anti join."""
    per_key = silver_invoices.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("invoice_amount").alias("_s"))
    known = silver_suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    orphans = per_key.join(known, "supplier_id", "left_anti")
    return orphans.select("supplier_id", "invoices", F.coalesce(F.round("_s", 2), F.lit(0.0)).alias("amount"))


def suppliers_without_invoices(silver_suppliers: DataFrame, silver_invoices: DataFrame,
                               current_names: DataFrame) -> DataFrame:
    keys = silver_suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    used = silver_invoices.where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    idle = keys.join(used, "supplier_id", "left_anti")
    return idle.join(current_names.select("supplier_id", "supplier"), "supplier_id", "left")


def export_supplier_name_mismatch(export: DataFrame, current_names: DataFrame) -> DataFrame:
    """Names typed in the export that differ from the master's current name beyond case and spacing."""
    typed = export.where(F.col("SupplierID").isNotNull() & F.col("Supplier").isNotNull())
    per_name = typed.groupBy(F.col("SupplierID").alias("supplier_id"),
                             squash_casefold(F.col("Supplier")).alias("export_name")).agg(
        F.count(F.lit(1)).alias("rows"))
    master = current_names.where(F.col("supplier").isNotNull()).select(
        "supplier_id", squash_casefold(F.col("supplier")).alias("master_name"))
    joined = per_name.join(master, "supplier_id", "inner")
    return joined.where(F.col("export_name") != F.col("master_name")).select(
        "supplier_id", "export_name", "master_name", "rows")


def supplier_entity_resolution(silver_suppliers: DataFrame) -> DataFrame:
    """Connected components of supplier keys linked by equal normalized names.

    Every key of a name is linked to the smallest key with that name, so a
    name shared by many keys gives as many links, not pairs.  Keys that never
    had a name are left out; names without a letter or digit link nothing.
    """
    named = (silver_suppliers.where(F.col("supplier_id").isNotNull() & F.col("supplier").isNotNull())
             .select("supplier_id", alnum_casefold(F.col("supplier")).alias("norm")).distinct())
    lowest = named.where("norm != ''").groupBy("norm").agg(F.min("supplier_id").alias("lowest"))
    entities = connected_components(named.join(lowest, "norm"), "supplier_id", "lowest")
    labels = (named.select("supplier_id").distinct()
              .join(entities.withColumnRenamed("node", "supplier_id"), "supplier_id", "left")
              .select("supplier_id", F.coalesce("component", "supplier_id").alias("entity_id")))
    sizes = labels.groupBy("entity_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "entity_id").select("supplier_id", F.col("entity_id").cast("int").alias("entity_id"), "size")
