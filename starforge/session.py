"""Session settings every job relies on, and the shared work folder.

All formatting of dates and times is done in UTC, and casts stay explicit with
ANSI mode on, so jobs pin both settings on the session they are given.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Plans over the nested event schema carry long chains of labelled,
    # hashed columns; inferring constraints over them costs more planning time
    # and driver memory than the not-null filters it could add. Lookups filter
    # null keys themselves.
    "spark.sql.constraintPropagation.enabled": "false",
    # Streams keep a row for each key they have seen, on disk rather than in the executor's heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves what it changed in that state; whole copies are saved in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on (UTC, ANSI, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="starforge-")
        spark.conf.set("spark.checkpoint.dir", path)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for a job's own tables."""
    return os.path.join(checkpoint_dir(spark), "starforge", *parts)


def tables_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables that later runs build on.

    They lie where ``spark.starforge.tables.dir`` says, and without that setting in the
    work folder. Clusters may clear checkpoints, so a real warehouse sets it.
    """
    root = spark.conf.get("spark.starforge.tables.dir", None)
    return os.path.join(root, *parts) if root else work_dir(spark, *parts)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    The lineage is cut, so later rounds or readers neither recompute its plan
    nor keep it in memory, and a lost executor's work is re-read from storage.
    Columns get fresh identities, so the result can be joined or unioned with
    the plan it came from.
    """
    from pyspark.sql import functions as F

    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])

