"""Session helpers: a local session for development and a shared work folder.

Jobs that write intermediate tables (staging of parsed feed pages, stream
checkpoints, rewritten tables) place them under the folder the cluster names
in ``spark.checkpoint.dir``.  On a local master with no such setting a fresh
temporary folder is created and registered as the checkpoint folder; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "crashcast") -> SparkSession:
    """A local session with adaptive execution on, UTC timestamps and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _has_context(spark: SparkSession) -> bool:
    try:
        spark.sparkContext
    except Exception:
        return False
    return True


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = None
    if _has_context(spark):
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not _has_context(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors "
            "(for example on HDFS or object storage) before running jobs that stage data"
        )
    root = tempfile.mkdtemp(prefix="crashcast-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark).rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def stage_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the work folder and reads it back, so that later steps do not compute it again."""
    path = fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per Spark application).

    The package is zipped on the driver and handed to ``addPyFile``, which
    serves it to every executor; only the per-series model solve needs it.
    """
    connect = not _has_context(spark)
    app = spark.conf.get("spark.app.id", "connect") if connect else spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="crashcast-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    if connect:
        spark.addArtifacts(archive, pyfile=True)
    else:
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
