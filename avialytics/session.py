"""Session settings suited to these jobs.

Adaptive execution is the backbone of the join strategy: dimension tables
(airports, aircraft models, seat maps) are joined by broadcast only when Spark
measures them under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; anything
larger falls back to a shuffled join.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints written to cut lineage are removed by Spark once the DataFrame
    # holding them is garbage collected, instead of piling up in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "avialytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should follow the data: about one partition per
    128-256 MB of shuffled data on a cluster, about the core count locally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or leave intermediate tables write below it, so the
    files survive the loss of any executor.  The setting is read, never invented:
    a session without it raises, because a machine-local fallback would break on a
    cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def folder_digest(folder: str) -> str:
    """A short name for what is derived from ``folder``: the same from every working
    directory for a URI, and for a plain path by its absolute form."""
    plain = folder if ":/" in folder else os.path.abspath(folder)
    return hashlib.sha1(plain.encode("utf-8")).hexdigest()[:12]
