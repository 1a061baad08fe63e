"""Where jobs keep the tables, checkpoints and stream state they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the same
files. Each run takes a fresh sub-folder, so a run never removes or overwrites
what an earlier run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"
