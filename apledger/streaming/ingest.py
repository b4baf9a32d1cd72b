"""Incremental staging of landed feed files with Structured Streaming.

Design
------
* The stream source is the landing folder itself, read with the
  ``binaryFile`` format but projecting only ``path``: Spark's file source
  tracks which files are new (its offsets live in the checkpoint) without
  reading any content.  Files are taken oldest modification time first.
* Each micro-batch is handled in ``foreachBatch``:
  1. CSV: the header line of every file in the batch is read with one Spark
     job (first line of the block at offset 0).  Files are grouped by header
     layout and each group is read with its own header as the schema, so
     values bind to columns **by name** even when a sender swaps columns or
     adds one.  Groups are combined with ``unionByName``.
     JSON: keys are read as text and bound by name the same way.
  2. Every file's rows get the file's ``file_id`` from the landing manifest
     (the batch's slice of the manifest is small and is broadcast).
  3. The stored schema of the feed is extended by new columns, and hinted
     columns are typed by the hint rule with ``_rescued_data`` for values
     that do not fit.  Other columns are staged as text; the stored schema
     keeps the narrowest type that fits all their values so far, and
     ``staged_table`` applies it, so a type can widen without losing values.
  4. The rows are written to ``<staged>/batch=<id>``, overwriting that folder,
     so a batch replayed after a crash replaces its own partial output.
* ``trigger(availableNow=True)`` takes the backlog in bounded batches and
  stops; a rerun with no new file adds nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apledger.feeds import FeedSpec
from apledger.functions.hints import RESCUED, apply_hints, narrowest_type, typed_value
from apledger.session import keep_functions_compiled
from apledger.sources import fs

BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# CSV dialect of the landed files: RFC 4180 quoting; an unquoted empty field
# is NULL and a quoted empty field is the empty string.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000",
               "mode": "PERMISSIVE", "multiLine": "false"}
SCHEMA_FILE = "_schema.json"
# Files of one micro-batch.  Each batch has fixed costs, while its list of paths passes through the driver.
BATCH_FILES = 10_000
# Bytes up to which a CSV file is read whole: opening it as a stream of lines takes longer than reading it.
SMALL_FILE = 1 << 20
# Bytes of small files that one task reads when there are many.
TASK_BYTES = 32 << 20
FIRST_LINE = "^[^\\r\\n]*"
WIDENING = (None, "int", "bigint", "double", "string")


@contextmanager
def listing_by_slots(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark looks up the files of a long list in as many tasks as there are slots, not in one task each."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(spark.sparkContext.defaultParallelism, 1))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def take_backlog(spark: SparkSession, start: Callable[[], StreamingQuery], label: str) -> None:
    """Start a stream over the files that are there and wait for its end; raise if it failed."""
    with listing_by_slots(spark):
        query = start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{label} failed: {query.exception()}")


@dataclass
class FeedLayout:
    """Where one feed lands and where its staged rows and checkpoint live."""
    landing_root: str          # root the manifest's relative paths start from
    feed_dir: str              # folder (under the root) the feed's files land in
    staged_dir: str
    checkpoint_dir: str
    earlier_dirs: list[str] = field(default_factory=list)  # rows staged by earlier refreshes


def _glob_for(spec: FeedSpec) -> str:
    return "*.json" if spec.fmt == "json" else "*.csv"


class SchemaStore:
    """The feed's resolved columns and types, kept next to the stream checkpoint.

    Hinted columns come first in feed order; columns a feed adds later are
    appended without a type.  They get one from the first batch that has
    values for them, and a wider one when a later batch needs it.
    """

    def __init__(self, spark: SparkSession, spec: FeedSpec, checkpoint_dir: str):
        self.spark, self.spec = spark, spec
        self.path = f"{checkpoint_dir}/{SCHEMA_FILE}"

    def load(self) -> list[tuple[str, str | None]]:
        text = fs.read_text(self.spark, self.path)
        if text:
            return [tuple(x) for x in json.loads(text)]
        return [(c, self.spec.hints[c]) for c in self.spec.columns]

    def extend(self, found: list[str]) -> list[str]:
        """Names of all columns, after adding those that are new."""
        current = self.load()
        known = {c for c, _ in current}
        new = [c for c in found if c not in known and c not in ("file_id", RESCUED)]
        if new or not fs.exists(self.spark, self.path):
            current = current + [(c, None) for c in new]
            fs.write_text(self.spark, self.path, json.dumps(current))
        return [c for c, _ in current]

    def widen(self, staged_dir: str) -> None:
        """Let the types of unhinted columns also fit the values of a staged batch."""
        current = self.load()
        open_ = [c for c, t in current if c not in self.spec.hints and t != "string"]
        if not open_:
            return
        found = narrowest_type(self.spark.read.parquet(staged_dir), open_)
        wider = [(c, max(t, found[c], key=WIDENING.index) if c in found else t) for c, t in current]
        if wider != current:
            fs.write_text(self.spark, self.path, json.dumps(wider))


def header_names(line: str | None) -> list[str]:
    if not line:
        return []
    return [n.strip().strip('"') for n in line.lstrip("﻿").split(",")]


def header_lines(lines: DataFrame) -> DataFrame:
    """(path, header): first line of each text file (the line that starts the block at offset 0)."""
    return (lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                         F.monotonically_increasing_id().alias("_rid"), "value")
            .where(F.col("start") == 0)
            .groupBy("path").agg(F.min_by("value", "_rid").alias("header")))


@dataclass
class CsvFiles:
    """CSV files by size: small ones as rows (_path, _text), larger ones as a list of paths."""
    small: DataFrame
    large: list[str]

    def headers(self) -> DataFrame:
        """(path, header): first line of every file."""
        first = self.small.select(F.col("_path").alias("path"), F.regexp_extract("_text", FIRST_LINE, 0).alias("header"))
        return first.union(header_lines(self.small.sparkSession.read.text(self.large))) if self.large else first


def csv_files(reader: DataFrameReader, paths: str | list[str]) -> CsvFiles:
    """Look up CSV files.  Many small ones share a task, as each task has fixed costs and later writes a file of its own."""
    files = reader.format("binaryFile").load(paths)
    spark, path, is_small = files.sparkSession, F.col("_metadata.file_path").alias("_path"), F.col("length") <= SMALL_FILE
    found = files.agg(F.sum(F.when(is_small, F.col("length"))).alias("size"), F.collect_list(F.when(~is_small, F.col("path"))).alias("large")).first()
    tasks = max(2 * spark.sparkContext.defaultParallelism, (found.size or 0) // TASK_BYTES)
    text = F.ltrim(F.col("content").cast("string"), F.lit("\ufeff")).alias("_text")
    return CsvFiles(files.where(is_small).select(path, text).coalesce(tasks), found.large)


def data_lines(files: CsvFiles, width: int) -> DataFrame:
    """The lines of CSV files below their headers: `width` positional text columns, _path and _header.

    Small files are read whole and split into lines, larger ones are scanned
    in blocks.  Both drop blank lines and end lines at CR, LF or both.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    lines = F.filter(F.split("_text", "\r\n|\r|\n"), lambda line: line.rlike("[^\\x00-\\x20]"))
    rows = (files.small.select("_path", F.regexp_extract("_text", FIRST_LINE, 0).alias("_header"), F.posexplode(lines).alias("_line", "_row_text")).where("_line > 0")
            .select(F.from_csv("_row_text", schema, {**CSV_OPTIONS, "header": "false"}).alias("_row"), "_path", "_header")
            .select("_row.*", "_path", "_header"))
    if not files.large:
        return rows
    read = files.small.sparkSession.read
    headers = header_lines(read.text(files.large)).select(F.col("path").alias("_path"), F.ltrim("header", F.lit("\ufeff")).alias("_header"))
    scanned = read.schema(schema).options(**CSV_OPTIONS).csv(files.large).select("*", F.col("_metadata.file_path").alias("_path"))
    return rows.union(scanned.join(F.broadcast(headers), "_path", "left").select(*rows.columns))


def bind_by_header(files: CsvFiles, layouts: list[list[str]], layout: DataFrame) -> DataFrame:
    """CSV files in one scan, each value under the name that its own file's header gives it; all columns as text.

    ``data_lines`` gives positional columns; each row then picks its values through ``layout``, which has the names
    (_hdr) by file (_path) or by header line (_header).  ``layouts`` lists the different headers, which
    fix the columns and their order.
    """
    width = max(map(len, layouts))
    positions: dict[str, set[int]] = {}
    for layout_names in layouts:
        for name in layout_names:
            positions.setdefault(name, set()).add(layout_names.index(name))
    key = layout.columns[0]
    # Positions are looked up once per file or header; a row only compares numbers.
    at = layout.select(key, *[(F.array_position("_hdr", name) - 1).cast("int").alias(f"_at{i}")
                              for i, name in enumerate(positions)])
    joined = data_lines(files, width).join(F.broadcast(at), key, "left")
    picked = [F.coalesce(*[F.when(F.col(f"_at{i}") == p, F.col(f"_c{p}")) for p in sorted(places)]).alias(name)
              for i, (name, places) in enumerate(positions.items())]
    return joined.select(*picked, "_path")


def read_csv_batch(spark: SparkSession, paths: list[str], headers: dict[str, str] | None = None) -> DataFrame | None:
    """Read the CSV files of one batch, values bound by each file's own header.

    ``headers`` maps file path to header line; when not given, the header
    lines are read from the files.  A batch has a limited number of files, so
    their headers are broadcast.
    """
    if headers is None:
        headers = {r.path: r.header for r in header_lines(spark.read.text(paths)).collect()}
    names_by_path = {p: names for p in paths if (names := header_names(headers.get(p)))}
    if not names_by_path:
        return None
    layout = spark.createDataFrame(pa.table({"_path": list(names_by_path), "_hdr": list(names_by_path.values())}))
    layouts = [list(names) for names in dict.fromkeys(map(tuple, names_by_path.values()))]
    return bind_by_header(csv_files(spark.read, list(names_by_path)), layouts, layout)


def read_json_batch(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read line-delimited JSON with every value kept as text, bound by key name."""
    df = spark.read.option("primitivesAsString", "true").json(paths)
    return df.withColumn("_path", F.col("_metadata.file_path"))


class FeedStager:
    """Stages one feed: landing folder -> append-only staged Parquet table."""

    def __init__(self, spark: SparkSession, spec: FeedSpec, layout: FeedLayout,
                 files: DataFrame | None = None, max_files_per_trigger: int = BATCH_FILES):
        keep_functions_compiled(spark)
        self.spark, self.spec, self.layout = spark, spec, layout
        self.files = files
        self.max_files = max_files_per_trigger
        self.schema = SchemaStore(spark, spec, layout.checkpoint_dir)
        self.batches: list[int] = []

    # -- reading one batch -------------------------------------------------
    def _batch_files(self, paths: list[str]) -> DataFrame:
        """(_path, _rel) per landed file of the batch; an Arrow table needs no Python worker to be read."""
        found = self._relative(paths)
        return self.spark.createDataFrame(pa.table({"_path": [p for p, _ in found], "_rel": [r for _, r in found]}))

    def _file_ids(self, paths: list[str]) -> DataFrame:
        batch_files = self._batch_files(paths)
        if self.files is None:
            return batch_files.select("_path", F.xxhash64("_rel").alias("file_id"))
        m = self.manifest_rows(paths, self.files).select(F.col("path").alias("_rel"), "file_id")
        return batch_files.join(m, "_rel", "left").select("_path", "file_id")

    def manifest_rows(self, paths: list[str], files: DataFrame) -> DataFrame:
        """The rows of a manifest for the landed files of one batch."""
        wanted = self._batch_files(paths).select(F.col("_rel").alias("path"))
        return files.join(F.broadcast(wanted), "path", "left_semi")

    def _relative(self, paths: list[str]) -> list[tuple[str, str]]:
        base = self.layout.landing_root.rstrip("/").removeprefix("file:")
        out = []
        for p in paths:
            plain = p.removeprefix("file:")
            out.append((p, plain[len(base):].lstrip("/") if plain.startswith(base) else plain))
        return out

    def _manifest_headers(self, paths: list[str]) -> dict[str, str] | None:
        """Header lines recorded in the landing manifest for these files, if it records them all."""
        if self.files is None or "header" not in self.files.columns:
            return None
        wanted = F.broadcast(self._batch_files(paths))
        found = {r._path: r.header for r in self.files.select(F.col("path").alias("_rel"), "header").join(wanted, "_rel")
                 .select("_path", "header").collect()}
        return found if all(found.get(p) is not None for p in paths) else None

    def typed_batch(self, paths: list[str]) -> DataFrame | None:
        """The typed rows of the given landed files (values bound by name, file_id attached)."""
        with listing_by_slots(self.spark):
            if self.spec.fmt == "json":
                raw = read_json_batch(self.spark, paths)
            else:
                raw = read_csv_batch(self.spark, paths, self._manifest_headers(paths))
        if raw is None:
            return None
        found = [c for c in raw.columns if c != "_path" and not c.startswith("_corrupt")]
        cols = []
        for name in self.schema.extend(found):
            cols.append(F.col(name).cast("string").alias(name) if name in raw.columns
                        else F.lit(None).cast("string").alias(name))
        ids = F.broadcast(self._file_ids(paths))  # one row per file of this batch
        text = raw.join(ids, "_path", "left").select(*cols, "file_id")
        return apply_hints(text, self.spec.hints, keep=["file_id"])

    # -- the stream ----------------------------------------------------------
    def _source(self) -> DataFrame:
        return (self.spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", _glob_for(self.spec))
                .option("maxFilesPerTrigger", self.max_files)
                .option("maxFileAge", "36500d")
                .load(self.layout.feed_dir)
                .select("path"))

    def stage_batch(self, batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        rows = self.typed_batch(paths)
        if rows is None:
            return
        target = f"{self.layout.staged_dir}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(target)
        self.schema.widen(target)
        self.batches.append(batch_id)

    def start(self, handler: Callable[[DataFrame, int], None] | None = None,
              name: str | None = None) -> StreamingQuery:
        writer = (self._source().writeStream
                  .foreachBatch(handler or self.stage_batch)
                  .option("checkpointLocation", f"{self.layout.checkpoint_dir}/stream")
                  .trigger(availableNow=True))
        if name:
            writer = writer.queryName(name)
        return writer.start()

    def staged_table(self) -> DataFrame:
        """The staged rows so far, columns in the stored order and types; one without any value yet is left out."""
        df = staged_scan(self.spark, self.layout.staged_dir, *self.layout.earlier_dirs)
        typed = [F.col(c) if c in self.spec.hints else typed_value(F.col(c), t).alias(c)
                 for c, t in self.schema.load() if t and c in df.columns]
        return df.select(*typed, RESCUED, "file_id")

    def run(self, handler: Callable[[DataFrame, int], None] | None = None) -> list[int]:
        """Take the available backlog exactly once, then stop; raise if the stream failed."""
        take_backlog(self.spark, lambda: self.start(handler), f"staging of feed {self.spec.name}")
        return list(self.batches)


def staged_scan(spark: SparkSession, *staged_dirs: str) -> DataFrame:
    """Everything staged so far, across runs and schema versions, as one table.

    Older batches lack columns added later; ``mergeSchema`` reads them as NULL.
    Columns without a hint are text.  Folders in which nothing was staged may be missing.
    """
    present = [d for d in staged_dirs if fs.exists(spark, d)]
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(*(present or staged_dirs))


def stage_feeds(stagers: list[FeedStager]) -> dict[str, list[int]]:
    """Stage feeds one after another; the first failure is raised and later feeds do not start."""
    done = {}
    for stager in stagers:
        done[stager.spec.name] = stager.run()
    return done
