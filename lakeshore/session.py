"""Session settings and the shared folder for materialised state.

Jobs cut long lineages with reliable checkpoints or written tables in the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage that survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all parsing and key text, adaptive
# execution for runtime re-planning, coalescing and skew splitting, and open
# files for a few partitions at once, so that rows need no sort before a write.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# Codec of written tables; payloads and text take much less room than by default.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "lakeshore", **settings: str) -> SparkSession:
    """Get or create a session with the settings the operators rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_SETTINGS, "spark.ui.enabled": "false", **settings}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_settings(spark)
    return spark


def apply_required_settings(spark: SparkSession) -> None:
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Uses the folder Spark already has, else ``spark.checkpoint.dir``.  When
    neither is set, a session with a ``local`` master (one machine, nothing to
    lose) gets a fresh temporary folder; any other session fails, since a
    machine-local folder would not survive executor loss on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="lakeshore-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for tables of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write the rows once as a table in the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, computes the rows only
    once, keeps them safe from executor loss, and gives later joins the real
    size of the data.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)
