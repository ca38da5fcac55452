"""Spark session settings and the shared work folder.

Jobs that keep state (streams, incremental refreshes, exports) write under
the folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster deployment sizes the shuffle
# partitions to its data (about 128-256 MB per partition) and lets AQE
# coalesce small ones and split skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


PACKAGE = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        folder = tempfile.mkdtemp(prefix="daylog-package-")
        parent, name = os.path.split(PACKAGE)
        context.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", parent, name))
        _shipped.add(context.applicationId)


def build_session(master: str | None = None, app_name: str = "daylog", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state, from ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when it was set with
    ``setCheckpointDir``. When neither is set, a session on one machine gets a
    temporary folder, and a cluster session an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="daylog-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for job state"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/daylog/{purpose}/{uuid.uuid4().hex}"
