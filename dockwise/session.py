"""Session helpers: the shared work folder and the settings the jobs expect."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for.  ANSI mode makes bad casts raise unless
# try_cast is used; all wall-clock times are zone-less, so UTC keeps Spark and
# other engines in step when a timestamp is shown.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """``builder`` with the settings the jobs are written for (``RECOMMENDED_CONF``)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def workspace(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts go there, because
    every executor can reach it.  When the setting is missing, the session's
    checkpoint folder is used if one was set with ``setCheckpointDir``; in
    local mode a fresh temporary one is taken (the setting itself cannot be
    changed on a running session).  On a cluster the setting is required.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set: name a folder that every executor shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockwise-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the workspace for one run's output."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table ``read`` opens, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
