"""Where jobs keep checkpoints and written outputs.

Both live under the shared folder the session names in ``spark.checkpoint.dir``
(the cluster's shared file system).  Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.herdbook.outputDir"
AS_OF_CONF = "spark.herdbook.asOf"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session: the server owns the checkpoint setting.
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="herdbook-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system through a Spark read."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    An eager checkpoint computes the plan once, writing the files as it goes,
    so the frame is not persisted first.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their datasets."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/herdbook-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: never the folder a job reads from."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"


def report_date(spark: SparkSession, default: str) -> str:
    """The reporting date: ``spark.herdbook.asOf`` when set, else ``default``."""
    return spark.conf.get(AS_OF_CONF, None) or default
