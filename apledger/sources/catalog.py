"""Environment catalog: named tables per environment and layer, replaced safely.

An environment (dev, test, prod) owns one root folder.  Its state is a chain
of *generations*, one for each refresh.  A generation holds what its refresh
added: newly staged rows, table versions, and stream checkpoints that go on
from those of the generation before.  The file CURRENT names the newest one.
So a refresh takes effect, or is undone, by one change of that file: tables,
staged data and checkpoints always move together, a failed refresh changes
nothing, and other environments are never touched.  A full reload starts a
chain of its own.

Tables are registered in the session catalog as ``<env>_<layer>.<table>``.
A table write goes to a new version folder; only when it has succeeded is the
catalog entry pointed at it, so a failed write leaves the previous version
readable.  Where two roots hold an environment of the same name, the catalog
entry is the one written last, while ``read`` always stays below its own root.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from apledger.session import keep_functions_compiled
from apledger.sources import fs

LAYERS = ("bronze", "silver", "gold")


# Generations that this process has made; only these may be removed again.
_made_here: set[str] = set()


class Environment:
    def __init__(self, spark: SparkSession, root: str, env: str, generation: str | None = None):
        """The environment as it stands, or one of its generations if that is given."""
        if not env.isidentifier():
            raise ValueError(f"bad environment name: {env!r}")
        keep_functions_compiled(spark)
        self.spark, self.root, self.env = spark, root.rstrip("/"), env
        self.home = f"{self.root}/{env}"
        self._generation = generation

    # -- generations -----------------------------------------------------
    def generation(self) -> str:
        """The current generation (created on first use)."""
        current = self._generation or fs.read_text(self.spark, f"{self.home}/CURRENT")
        if current:
            return current.strip()
        first = self.draft()
        fs.write_text(self.spark, f"{self.home}/CURRENT", first.generation())
        return first.generation()

    def chain(self) -> list[str]:
        """The current generation and those it builds on, newest first."""
        current = self._generation or fs.read_text(self.spark, f"{self.home}/CURRENT")
        return (fs.read_text(self.spark, f"{self.home}/{current.strip()}/CHAIN") or current).split() if current else []

    def draft(self, afresh: bool = False) -> Environment:
        """A new generation on top of the current one, or of none; it takes effect when it is published."""
        name = f"gen-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:6]}"
        before = [] if afresh else self.chain()
        if before:
            fs.copy(self.spark, f"{self.home}/{before[0]}/checkpoints", f"{self.home}/{name}/checkpoints")
        fs.write_text(self.spark, f"{self.home}/{name}/CHAIN", "\n".join([name, *before]))
        _made_here.add(f"{self.home}/{name}")
        return Environment(self.spark, self.root, self.env, name)

    def publish(self, draft: Environment) -> None:
        """Let a draft take effect as a whole."""
        fs.write_text(self.spark, f"{self.home}/CURRENT", draft.generation())
        self._register_all()

    def roll_back(self) -> None:
        """Return to the generation before the current one: tables, staged data and checkpoints together."""
        chain = self.chain()
        if len(chain) < 2:
            raise LookupError(f"environment {self.env} has no earlier refresh to return to")
        self.publish(Environment(self.spark, self.root, self.env, chain[1]))

    def remove_abandoned(self) -> list[str]:
        """Delete generations outside the current chain; returns those that stay, as another process made them."""
        kept = set(self.chain())
        abandoned = [g for g in fs.list_dirs(self.spark, self.home) if g.startswith("gen-") and g not in kept]
        for generation in abandoned:
            if f"{self.home}/{generation}" in _made_here:
                fs.delete(self.spark, f"{self.home}/{generation}")
        return [g for g in abandoned if f"{self.home}/{g}" not in _made_here]

    def gen_dir(self) -> str:
        return f"{self.home}/{self.generation()}"

    def staged_dir(self, feed: str) -> str:
        return f"{self.gen_dir()}/staging/{feed}"

    def earlier_staged_dirs(self, feed: str) -> list[str]:
        """Where the generations below this one staged rows of the feed."""
        below = [f"{self.home}/{g}/staging/{feed}" for g in self.chain()[1:]]
        return [d for d in below if fs.exists(self.spark, d)]

    def checkpoint_dir(self, feed: str) -> str:
        return f"{self.gen_dir()}/checkpoints/{feed}"

    # -- tables ------------------------------------------------------------
    def qualified(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer: {layer}")
        return f"{self.env}_{layer}.{name}"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.gen_dir()}/tables/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> str:
        """Create or fully replace a table; readers see the old or the new version, never a mix."""
        version = f"{self.table_dir(layer, name)}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:6]}"
        df.write.mode("errorifexists").parquet(version)
        if self._generation is None:
            self._register(layer, name, version)
        return version

    def _register_all(self) -> None:
        for layer in LAYERS:
            names = {t for g in self.chain() for t in fs.list_dirs(self.spark, f"{self.home}/{g}/tables/{layer}")}
            for name in sorted(names):
                if version := self.latest_version(layer, name):
                    self._register(layer, name, version)

    def _register(self, layer: str, name: str, location: str) -> None:
        """Point the catalog entry at ``location``.

        With an unchanged schema the entry is repointed in place (readers
        never find it missing); a changed schema re-creates the entry.
        """
        qualified = self.qualified(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.env}_{layer}")
        if self.spark.catalog.tableExists(qualified):
            new_schema = self.spark.read.parquet(location).schema
            if self.spark.table(qualified).schema == new_schema:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
                self.spark.sql(f"REFRESH TABLE {qualified}")
                return
            self.spark.sql(f"DROP TABLE {qualified}")
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")

    def latest_version(self, layer: str, name: str) -> str | None:
        for generation in self.chain():
            base = f"{self.home}/{generation}/tables/{layer}/{name}"
            for v in reversed(fs.list_dirs(self.spark, base)):
                if fs.has_success_marker(self.spark, f"{base}/{v}"):
                    return f"{base}/{v}"
        return None

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest complete version under this environment's root, whatever the catalog entry points at."""
        version = self.latest_version(layer, name)
        if version is None:
            raise LookupError(f"no table {self.qualified(layer, name)} under {self.home}")
        return self.spark.read.parquet(version)

    def drop_tables(self) -> None:
        """Remove the catalog entries that point below this root (their files stay with their generation)."""
        for layer in LAYERS:
            db = f"{self.env}_{layer}"
            if self.spark.catalog.databaseExists(db):
                for t in self.spark.catalog.listTables(db):
                    if self._is_below_home(f"{db}.{t.name}"):
                        self.spark.sql(f"DROP TABLE IF EXISTS {db}.{t.name}")

    def _is_below_home(self, qualified: str) -> bool:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").first()
        return described is not None and fs.is_below(self.spark, described.data_type, self.home)
