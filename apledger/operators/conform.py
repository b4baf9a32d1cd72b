"""Bronze conforming: build stamp, column pruning, lower-casing and renaming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.feeds import FeedSpec


def stamp_ingest_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``ingest_time``: one value for every row, the build time without zone.

    ``at`` fixes the stamp, so that a rebuild can be compared with an earlier one.
    """
    stamp = F.lit(at).cast("timestamp_ntz") if at is not None else F.current_timestamp().cast("timestamp_ntz")
    return df.withColumn("ingest_time", stamp)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop columns by name, ignoring case; a missing column is ignored."""
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Apply a name map; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def move_column(df: DataFrame, name: str, index: int) -> DataFrame:
    """Move ``name`` to zero-based position ``index``."""
    rest = [c for c in df.columns if c != name]
    rest.insert(index, name)
    return df.select(*rest)


def to_bronze(staged: DataFrame, spec: FeedSpec, at: dt.datetime | None = None) -> DataFrame:
    """Staged feed rows -> bronze rows: stamp, drop, lower-case, rename."""
    return (staged
            .transform(stamp_ingest_time, at)
            .transform(drop_columns, spec.bronze_drops)
            .transform(lowercase_columns)
            .transform(rename_columns, spec.bronze_renames))
