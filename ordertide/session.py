"""Session construction and the shared work folder.

Jobs that must cut lineage or keep durable intermediate results write them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder is read
from the session; the library never falls back to a machine-local temporary
folder, because on a cluster such a folder is not shared between executors.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "ordertide",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with settings suited to order analytics.

    AQE stays on so that shuffle partitions coalesce at small scale and skewed
    joins split at large scale.  The session time zone is UTC; the library's own
    time expressions do not depend on it, but displayed timestamps then read as
    UTC.  ``checkpoint_dir`` is only applied when given (tests and local runs);
    clusters are expected to configure ``spark.checkpoint.dir`` themselves.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: durable intermediate results must live on
    storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "durable intermediate tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return posixpath.join(checkpoint_root(spark), "ordertide", f"{name}-{uuid.uuid4().hex[:12]}")
