"""A SparkSession configured for the herdbook jobs.

The jobs rely on adaptive query execution: it turns joins against small
derived sets (missing ids, current lots) into broadcasts at run time, splits
the partitions of hot keys (the bulk hay lot, the auction house) in sort-merge
joins, and coalesces small shuffle partitions.  Partition sizes are set so
that a task handles about 128 MB, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-key stream state (latest weighing per animal) grows with the herd:
    # keep it in RocksDB on local disk, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "herdbook", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, output_dir: str | None = None) -> SparkSession:
    """Create (or get) a session with the settings above.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it down per stage, so size it for the largest shuffle (about the
    largest table's bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if output_dir:
        builder = builder.config("spark.herdbook.outputDir", output_dir)
    return builder.getOrCreate()
