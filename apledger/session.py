"""Session helpers and the shared working folder.

Jobs that must cut lineage or keep state (staged tables, stream checkpoints,
intermediate tables) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Nothing here falls back to a machine-local folder:
callers that run without that setting (unit tests) set it themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}


# Spark's own limit is the longest function that Java can hold.  The JVM only interprets functions of over 8,000
# bytes, which makes parsing dates and numbers several times slower; below that, Spark splits the work up.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
LONGEST_POSSIBLE, LONGEST_COMPILED = "65535", "8000"


def keep_functions_compiled(spark: SparkSession) -> None:
    """Have Spark generate only functions that the JVM compiles; a limit that the session was given stays."""
    if spark.conf.get(METHOD_LIMIT, LONGEST_POSSIBLE) == LONGEST_POSSIBLE:
        spark.conf.set(METHOD_LIMIT, LONGEST_COMPILED)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "apledger",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or path.startswith("/"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
