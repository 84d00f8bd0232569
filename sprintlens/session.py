"""Where jobs keep checkpoints and written outputs.

On a cluster these must live in shared storage, never on one machine's local
disk.  The shared folder is the one the session names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="sprintlens-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's written output under the shared folder."""
    return "/".join([shared_dir(spark), "outputs", *parts])


def job_folder(spark: SparkSession, job: str, given: str | None = None) -> str:
    """Where ``job`` keeps its outputs and state: the folder ``given``, or a fresh one for this call.

    A given folder outlives the session, so a later run replaces the outputs
    there, or goes on from the state.  A fresh one never meets what an earlier
    run left behind.
    """
    return given.rstrip("/") if given else output_path(spark, job, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The package is zipped once per application into the shared folder and
    added with ``addPyFile``; Python UDFs then import it by name, so their
    per-worker caches live as long as the worker.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = "/".join([shared_dir(spark), "pyfiles", app, "sprintlens.zip"])
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(app)


_FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this block as soon as the query ends.

    Spark otherwise keeps them until the driver happens to collect its
    garbage, so they lie beside whatever a job writes next.  Meant for writes
    that are not run again.
    """
    before = spark.conf.get(_FREE_SHUFFLES_CONF)
    spark.conf.set(_FREE_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES_CONF, before)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over all cores when it arrives in too few partitions.

    A small file is read as one partition; work on it would then run on one
    core.  Inputs already split at least ``defaultParallelism`` ways are left
    alone, so large inputs pay no extra shuffle.  ``df`` must be a table scan
    with narrow steps at most: counting the partitions of a join would run it.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
