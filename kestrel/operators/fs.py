"""Small file-system operations through the session's Hadoop configuration.

Besides existence checks and globs, this holds the commit record used by resumable
jobs: a small JSON file written by the driver under a temporary name and renamed into
place, so it is either absent or complete. Committing costs no Spark job.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished its job commit."""
    return path_exists(spark, f"{path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (empty when none match)."""
    hpath, fs = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return [] if found is None else sorted(str(s.getPath().toString()) for s in found)


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder and what it holds; only for folders that the caller made itself."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def write_record(spark: SparkSession, path: str, record: dict) -> bool:
    """Commit ``record`` as JSON at ``path``; False if a record was already there.

    The bytes go to a temporary sibling first, which is then renamed to ``path``.
    """
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        return False
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if fs.rename(tmp, hpath):
        return True
    fs.delete(tmp, False)
    if fs.exists(hpath):
        return False
    raise OSError(f"could not commit record {path}")


def read_record(spark: SparkSession, path: str) -> dict | None:
    """The committed record at ``path``, or None when there is none."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)
