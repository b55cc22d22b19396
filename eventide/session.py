"""Session settings the library relies on.

All time arithmetic in the library is done in UTC.  ``pin_settings`` sets the
session time zone so that date and hour buckets, parsing of zone-less text
and formatting agree on every executor regardless of machine locale.  It also
lets a JSON object repeat a member name, as the format allows; the last one
counts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


PINNED = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def pin_settings(spark: SparkSession) -> SparkSession:
    """Give the session the settings that results depend on, and return it."""
    for name, value in PINNED.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "eventide",
                  extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the library expects.

    AQE is on so shuffle partitions coalesce and skewed joins split at run
    time; the UI is off because jobs run unattended.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in {**PINNED, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint dir).  Only when neither is set, as in a local test session,
    a fresh folder under the system temp dir is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
