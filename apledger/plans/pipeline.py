"""The refresh job: newly landed files through staging, bronze, silver and gold.

``refresh_all`` stages the three feeds in a fixed order (stopping at the first
failure, so gold is never built from stale input), then rebuilds the three
bronze, three silver and two gold tables of one environment, each step
reading only what the step before it wrote.  All of it takes effect at once,
when the last table is written.  ``roll_back_refresh`` undoes the latest
refresh, and ``full_reload`` starts the environment over from every landed file.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.feeds import ALL_FEEDS, GL_TOTALS, INVOICES, SUPPLIERS, FeedSpec
from apledger.operators import payables, reconcile
from apledger.operators.conform import to_bronze
from apledger.operators.difference import multiset_difference
from apledger.sources.catalog import Environment
from apledger.streaming.ingest import BATCH_FILES, FeedLayout, FeedStager

# (layer, table) in the order a refresh writes them.
TABLES = [("bronze", "ap_invoices"), ("bronze", "suppliers"), ("bronze", "gl_control_totals"),
          ("silver", "ap_invoices"), ("silver", "suppliers"), ("silver", "gl_control_totals"),
          ("gold", "ap_inv_sup"), ("gold", "variance_ap_gl")]


def feed_stager(spark: SparkSession, env: Environment, spec: FeedSpec, landing_root: str,
                files: DataFrame | None, max_files_per_trigger: int = BATCH_FILES) -> FeedStager:
    layout = FeedLayout(landing_root=landing_root, feed_dir=f"{landing_root.rstrip('/')}/landing/{spec.name}",
                        staged_dir=env.staged_dir(spec.name), checkpoint_dir=env.checkpoint_dir(spec.name),
                        earlier_dirs=env.earlier_staged_dirs(spec.name))
    return FeedStager(spark, spec, layout, files, max_files_per_trigger)


def stage_all(spark: SparkSession, env: Environment, landing_root: str, files: DataFrame | None,
              feeds=ALL_FEEDS) -> dict[str, FeedStager]:
    """Stage each feed with its own format, hints and checkpoint; raise on the first failure."""
    stagers = {}
    for spec in feeds:
        stager = feed_stager(spark, env, spec, landing_root, files)
        stager.run()
        stagers[spec.name] = stager
    return stagers


def build_layers(spark: SparkSession, env: Environment, stagers: dict[str, FeedStager],
                 at: dt.datetime | None = None) -> None:
    """Overwrite bronze, silver and gold, each from the tables the previous layer wrote."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for spec in (INVOICES, SUPPLIERS, GL_TOTALS):
        env.write(to_bronze(stagers[spec.name].staged_table(), spec, at), "bronze", spec.table)
    env.write(payables.silver_invoices(env.read("bronze", INVOICES.table)), "silver", INVOICES.table)
    env.write(payables.silver_suppliers(env.read("bronze", SUPPLIERS.table)), "silver", SUPPLIERS.table)
    env.write(payables.silver_gl_totals(env.read("bronze", GL_TOTALS.table)), "silver", GL_TOTALS.table)
    inv, sup, gl = (env.read("silver", t) for t in (INVOICES.table, SUPPLIERS.table, GL_TOTALS.table))
    env.write(reconcile.gold_invoice_supplier(inv, sup), "gold", "ap_inv_sup")
    env.write(reconcile.gold_ap_gl_variance(inv, gl), "gold", "variance_ap_gl")


def table_counts(spark: SparkSession, env: Environment) -> DataFrame:
    rows = [(f"{layer}_{name}", env.read(layer, name).count()) for layer, name in TABLES]
    return spark.createDataFrame(rows, "table string, rows long")


def _build(draft: Environment, landing_root: str, files: DataFrame | None, at: dt.datetime | None) -> None:
    """Stage newly landed files into a draft and build its tables."""
    build_layers(draft.spark, draft, stage_all(draft.spark, draft, landing_root, files), at)


def refresh_all(spark: SparkSession, root: str, env_name: str, landing_root: str,
                files: DataFrame | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Take newly landed files through every layer of one environment; (table, rows) per table.

    A refresh that fails leaves the environment as it was, and the next one takes the same files.
    """
    env = Environment(spark, root, env_name)
    draft = env.draft()
    _build(draft, landing_root, files, at)
    env.publish(draft)
    return table_counts(spark, env)


def roll_back_refresh(spark: SparkSession, root: str, env_name: str) -> DataFrame:
    """Undo an environment's latest refresh; (table, rows) per table as it is again.

    Tables, staged data and checkpoints return together, so the next refresh takes the undone files again.
    """
    env = Environment(spark, root, env_name)
    env.roll_back()
    return table_counts(spark, env)


def full_reload(spark: SparkSession, root: str, env_name: str, landing_root: str,
                files: DataFrame | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Replay every landed file into fresh staged data, checkpoints and tables, which then replace the old ones.

    The old ones are deleted if this process made them; folders that an
    earlier process made are out of use but stay for their owner to remove.
    Other environments are untouched.
    """
    env = Environment(spark, root, env_name)
    draft = env.draft(afresh=True)
    _build(draft, landing_root, files, at)
    env.drop_tables()
    env.publish(draft)
    env.remove_abandoned()
    return table_counts(spark, env)


def compare_environments(spark: SparkSession, root: str, env_a: str, env_b: str) -> DataFrame:
    """(table, rows_a, rows_b, only_a, only_b) for every table that a refresh writes; build times don't count."""
    a, b = Environment(spark, root, env_a), Environment(spark, root, env_b)
    found = [multiset_difference(a.read(layer, name).drop("ingest_time"), b.read(layer, name).drop("ingest_time"))
             .select(F.lit(f"{layer}_{name}").alias("table"), "*") for layer, name in TABLES]
    return reduce(DataFrame.union, found)
