"""Feed tables as given (one Parquet table per feed) and their typed, staged view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.feeds import INVOICE_EXPORT_HINTS, FeedSpec
from apledger.functions.hints import apply_hints, narrowest_type
from apledger.session import keep_functions_compiled

# Columns that carry lineage rather than feed content.
LINEAGE = ["file_id"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    A table stored in fewer splits than the cluster has task slots (one small
    file, one row group) is spread round-robin over the slots, so the
    per-row parsing that follows runs on every core.  Large tables already
    have many more splits than slots and are read as they are.
    """
    keep_functions_compiled(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df


def staged_view(rows: DataFrame, spec: FeedSpec, extra_types: dict[str, str] | None = None) -> DataFrame:
    """Type landed feed rows as staging does: hinted columns by their hints,
    other columns by inference (narrowest of int, bigint, double, string),
    plus ``_rescued_data``; ``file_id`` stays last.

    Hinted columns come first in feed order, then extra columns in the order found.
    """
    hinted = [c for c in spec.columns if c in rows.columns]
    extra = [c for c in rows.columns if c not in spec.hints and c not in LINEAGE]
    types = dict(spec.hints)
    if extra:
        known = extra_types or {}
        unknown = [c for c in extra if c not in known]
        types.update(known)
        types.update({c: t or "string" for c, t in narrowest_type(rows, unknown).items()})
    ordered = rows.select(*hinted, *extra, *[c for c in LINEAGE if c in rows.columns])
    return apply_hints(ordered, types, keep=LINEAGE)


def typed_export(export: DataFrame) -> DataFrame:
    """The denormalized invoice export typed by the staging hint rule (no rescued column)."""
    return apply_hints(export, INVOICE_EXPORT_HINTS, keep=LINEAGE).drop("_rescued_data")


def manifest(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    files = read_table(spark, data_dir, "feed_files")
    return files.where(F.col("feed") == feed) if feed else files
