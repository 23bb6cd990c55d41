"""Where stored tables, checkpoints and stream progress live.

Stored outputs go under ``spark.acctflow.warehouse`` when the session sets it,
else under the session's SQL warehouse folder. Lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; a checkpoint folder is only chosen here when the
session has none, and then it lies under the warehouse, never on a
machine-local temporary path.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.acctflow.warehouse"
CLIENT_GROUPS_CONF = "spark.acctflow.clientGroups"


def require_shared(spark: SparkSession, setting: str) -> None:
    """On a cluster, files under an unset (machine-local) folder would be missing on other machines."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {setting} to a folder that the driver and all executors share")


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/acctflow"
    return root.rstrip("/")


def client_groups(spark: SparkSession) -> int:
    """How many groups of clients tables that are kept current are stored in; more groups for more clients."""
    return int(spark.conf.get(CLIENT_GROUPS_CONF, "64"))


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the stored outputs built from one input folder."""
    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm))
    return f"{warehouse_root(spark)}/{name}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        require_shared(spark, "spark.checkpoint.dir")
    target = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
