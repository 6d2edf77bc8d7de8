"""Session settings the jobs rely on, and the job workspace."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from driftwise import __version__

# Settings every job assumes: UTC rendering of timestamps, ANSI arithmetic,
# adaptive execution (runtime broadcast, partition coalescing, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "driftwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for the tables the jobs write.

    It lives under ``spark.checkpoint.dir``, the shared folder a cluster names
    for lineage cuts. When that is unset (a local session), a private folder is
    made under the system temporary directory; a cluster session must set it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="driftwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/driftwise"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of one job's outputs, keyed by the inputs it read.

    Two runs over the same input folder share the folder (a re-run replaces
    its tables, a stream resumes from its checkpoint); runs over different
    inputs, or by another release of the package, never mix.
    """
    parts = [__version__, *(os.path.abspath(p) if "://" not in p else p for p in inputs)]
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
    return f"{workspace_root(spark)}/{job}/{key}"
