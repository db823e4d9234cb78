"""Session settings the jobs rely on, and the shared work area for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Wall-clock arithmetic never depends on the zone,
# but pinning UTC keeps displayed timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session configured for these jobs (used by tests and the command line)."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local session may leave both unset; it gets a fresh folder.
    On a cluster that folder would be another one on every machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cityline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def keep_methods_compiled(spark: SparkSession) -> None:
    """Have the session split generated code from now on where a method passes 8000 bytes, since HotSpot only interprets larger ones."""
    setting = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(setting)) > 8000:
        spark.conf.set(setting, 8000)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint area for one run of a job."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def write_and_read(frame: DataFrame, name: str) -> DataFrame:
    """Write a result as a table into a new folder of the shared work area, and return the stored rows."""
    path = os.path.join(work_dir(frame.sparkSession, name), f"{name}.parquet")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
