"""Where jobs keep what they write, and how a write becomes visible.

Every job output lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  A write goes to a fresh ``attempt-*`` folder and
counts only once Spark has left its ``_SUCCESS`` marker there, so a job that is
stopped half way leaves nothing a reader would pick up, and a rerun either
reuses the committed attempt or writes a new one.  Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for job outputs below the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  When the session names
    none, a local-mode session (tests, a laptop) gets a fresh temporary
    folder; a cluster session raises, since a folder on one machine's disk
    would not survive the loss of that machine.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder; stored tables are written below it")
        base = tempfile.mkdtemp(prefix="clicklens-")
        spark.conf.set(CHECKPOINT_KEY, base)
        spark.sparkContext.setCheckpointDir(base)
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part}"
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")
    return base


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest) in one piece."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that ends in here, rather than at some later time.

    For jobs that write one large result after another: their disk use is that of the largest.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """Stable id of some input files and job parameters.

    It covers the name, length and modification time of each input file, however
    deep in a folder it lies, so a cached result is reused only for unchanged
    input and equal parameters.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, jpath = _fs(spark, path)
        found, files = fs.listFiles(jpath, True), []
        while found.hasNext():
            status = found.next()
            files.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
        files.sort()
        digest.update(repr((path, files)).encode())
    digest.update(repr(params).encode())
    return digest.hexdigest()[:16]


def new_attempt_name() -> str:
    return f"attempt-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def committed_attempt(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The earliest attempt below ``base`` that finished, or None.

    ``marker`` is the relative path of the file that proves completion.
    """
    for name in list_children(spark, base):
        if name.startswith("attempt-") and path_exists(spark, f"{base}/{name}/{marker}"):
            return f"{base}/{name}"
    return None


def latest_committed_attempt(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The most recent finished attempt below ``base``, or None."""
    for name in reversed(list_children(spark, base)):
        if name.startswith("attempt-") and path_exists(spark, f"{base}/{name}/{marker}"):
            return f"{base}/{name}"
    return None


def write_parquet_once(
    spark: SparkSession,
    base: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet below ``base`` unless an earlier run already did.

    Returns the committed folder.  A stopped earlier attempt is ignored and a
    new one is written, so a rerun never yields duplicate rows.
    """
    done = committed_attempt(spark, base)
    if done:
        return done
    target = f"{base}/{new_attempt_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffle_files_removed(spark):
        writer.parquet(target)
    return target
