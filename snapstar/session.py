"""Session settings and the shared scratch folder.

Jobs cut lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Most rows in one file of a checkpointed table.
FILE_ROWS = 50_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "snapstar") -> SparkSession:
    """A session tuned for the warehouse jobs; the web UI stays off."""
    builder = SparkSession.builder
    if master.startswith("local"):  # a cluster keeps its own setting
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # JVM case mapping instead of ICU: several times faster for lower().
        .config("spark.sql.icu.caseMappings.enabled", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; a local session without it gets a new
    temporary folder. A cluster session without it is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running warehouse jobs")
        configured = tempfile.mkdtemp(prefix="snapstar-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared checkpoint folder.

    Reading the table back cuts the lineage: later steps, and tasks retried
    after an executor is lost, read the same rows instead of recomputing
    them. Parquet is written and read column-wise and vectorised, which is
    much cheaper than checkpointing serialised rows.

    Parquet packs repetitive rows so tightly that one split of a large file can hold
    tens of millions. Files of a bounded number of rows keep the tasks that read them,
    and sort or group what they read, within bounded memory at any size.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.mode("errorifexists").option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return spark.read.parquet(path)
