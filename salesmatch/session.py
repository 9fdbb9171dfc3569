"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC timestamps, adaptive execution (coalescing
# small shuffle partitions, splitting skewed join partitions, turning
# shuffle joins into broadcast joins when a side proves small at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def local_session(master: str = "local[*]", app: str = "salesmatch", **conf: str) -> SparkSession:
    """A session for local runs with the recommended settings and the UI off."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep staged tables, stream checkpoints and their outputs' scratch
    copies there, so every executor can reach them and they outlive a lost
    executor. On a cluster the setting is required. A local session without
    it gets a new temporary folder of its own, set for the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="salesmatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of ``name`` under :func:`work_root`."""
    return f"{work_root(spark)}/salesmatch/{name}/{uuid.uuid4().hex}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`work_dir` named, with all that the run wrote there."""
    if not path.startswith(f"{work_root(spark)}/salesmatch/"):
        raise ValueError(f"not a work folder: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to, set from :func:`work_root` when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/salesmatch/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
