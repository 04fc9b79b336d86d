"""Session-level helpers: table loading, the shared work folder and materialization."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Iterative jobs cut lineage there and streaming jobs keep their state and
    outputs there, so it must be visible to every executor.  On a local master
    with no folder configured, a fresh temporary folder is created and set, which
    is what single-machine runs and tests need; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative and streaming jobs need a "
            "folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="gradwell-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create the small file ``path`` holding ``text``, unless it exists.

    The text is written to a temporary name first and renamed into place, so
    readers see the whole file or none.  Returns False, leaving the existing
    file untouched, when ``path`` is already there.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    moved = bool(fs.rename(tmp, target))
    if not moved:
        fs.delete(tmp, False)  # the temporary file written just above
    return moved


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file through the Hadoop file system, or None when missing."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def layout_partitions(df: DataFrame, bytes_per_partition: int = 64 * 1024 * 1024) -> int:
    """Partitions for rows that are laid out anew, from the size of the tables that ``df`` reads.

    One partition per ``bytes_per_partition`` of input, and at least the default
    parallelism, so every core works.  The number follows the input without a
    ceiling: small inputs get a handful of partitions however large the session's
    shuffle width is, and large ones stay at a size that a task can hold.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    known = sum(size for size in sizes if size < 1 << 62)  # a leaf of unknown size reports the largest number
    return max(1, df.sparkSession.sparkContext.defaultParallelism, -(-known // bytes_per_partition))


@contextmanager
def session_conf(spark: SparkSession, values: dict[str, str]):
    """Temporarily set SQL settings, restoring the caller's values afterwards."""
    saved = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` and compute it once, so later actions reuse the blocks."""
    df = df.persist(level)
    df.count()
    return df


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers pass only paths their own run created."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)
