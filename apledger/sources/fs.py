"""Small file-system helpers over Hadoop's FileSystem API (works for any
scheme the cluster can reach: local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_below(spark: SparkSession, path: str, folder: str) -> bool:
    """Whether `path` lies inside `folder`, however either is spelled."""
    full = [fs.makeQualified(p).toUri().getPath() for p, fs in (_path(spark, path), _path(spark, folder))]
    return full[0].startswith(full[1].rstrip("/") + "/")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: to a temporary name first, then renamed over the old one, which never goes missing."""
    p, fs = _path(spark, path)
    tmp, _ = _path(spark, path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), options)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder of small files, such as a stream's checkpoint; nothing happens where it doesn't exist."""
    (s, source_fs), (t, target_fs) = _path(spark, source), _path(spark, target)
    if source_fs.exists(s):
        target_fs.mkdirs(t.getParent())
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            source_fs, s, target_fs, t, False, spark.sparkContext._jsc.hadoopConfiguration())


def delete(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.delete(p, True)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")
