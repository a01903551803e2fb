"""Session helpers: building a session and finding shared working folders.

Jobs that must write a table (a replica, a log, a new version of a
collection) write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so
written tables survive the loss of any executor.  Only in local mode, when
the setting is missing, do we create a private folder for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "recordflow", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private folder is created once and registered as the
    checkpoint folder.  On a cluster without the setting this raises, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="recordflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared working folder."""
    return f"{work_root(spark)}/recordflow-out/{name}/{uuid.uuid4().hex}"
