"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on.  AQE re-plans joins at runtime (broadcast when a
#: side turns out small, split skewed partitions) and coalesces small shuffle
#: partitions; ANSI mode makes bad casts fail loudly instead of yielding nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "trafficlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster ``master`` stays ``None`` so that ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write there, because it
    is the one location every executor can reach.  In local mode (one machine)
    an unset folder is replaced by a fresh temporary one; on a cluster an unset
    folder is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running this job")
        root = tempfile.mkdtemp(prefix="trafficlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder.

    All paths of one application share a folder named after it, so what a
    finished run has left can be expired as a whole.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"
