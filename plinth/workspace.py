"""Where jobs keep the files, tables and stream checkpoints they produce.

On a cluster every job writes below the shared folder named by the session setting
``spark.checkpoint.dir``; nothing goes to a machine-local temporary folder.  Only when the
setting is unset *and* Spark runs in local mode (tests, a laptop) does the library choose a
folder of its own, remembered per application so that later calls agree.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

# Bumped whenever the on-disk layout of job outputs changes, so that output written by
# an older layout is never mistaken for a finished run of the current one.
LAYOUT_VERSION = "v7"


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs: the session's ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor "
                "can reach (HDFS, S3, ...) before running plinth jobs on a cluster")
        app = context.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="plinth-")
        root = _LOCAL_ROOTS[app]
    if context.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def fingerprint(*parts: object) -> str:
    """Short stable digest of the given values, used to keep outputs of different inputs apart."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, *inputs: object) -> str:
    """Folder owned by one job over one input; reruns over the same input reuse it."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    return f"{shared_root(spark)}/plinth/{LAYOUT_VERSION}/{safe}/{fingerprint(*inputs)}"


def job_database(spark: SparkSession, job: str, *inputs: object) -> str:
    """Create (if needed) and return a catalog database located in the job's folder.

    Managed tables of the job live there instead of the session warehouse, so separate jobs
    and separate inputs never collide on a table name.  The location is specific to the
    Spark application: a session catalog that does not persist between applications would
    otherwise meet table folders it has no record of.  Tables that must outlive the
    application are created as external tables over a stable folder instead
    (see ``external_table``).
    """
    name = "plinth_" + re.sub(r"[^a-z0-9_]", "_", job.lower()) + "_" + fingerprint(*inputs)
    app = re.sub(r"[^A-Za-z0-9_.-]", "_", spark.sparkContext.applicationId)
    location = job_folder(spark, job, *inputs) + f"/warehouse/{app}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def external_table(spark: SparkSession, table: str, columns_ddl: str, location: str,
                   partition_col: str | None = None) -> str:
    """Register (if needed) a Parquet table over ``location`` and pick up its partitions.

    Used for outputs that must persist across applications (stream sinks, merge targets):
    the files stay at a stable folder and any session can re-attach them.
    """
    partitioned = f" PARTITIONED BY ({partition_col})" if partition_col else ""
    escaped = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet"
              f"{partitioned} LOCATION '{escaped}'")
    if partition_col and is_directory(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
