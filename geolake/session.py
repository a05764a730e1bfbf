"""Session helpers: a tuned local session for tests and a shared work folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job expects: UTC time, ANSI SQL, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: CSV writer options that keep spaces at the ends of values, which Spark trims by default.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "geolake") -> SparkSession:
    """A local session for tests and single-machine runs (the UI stays off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder of ``spark.checkpoint.dir``, which a cluster places on shared storage.

    Only a local session may lack the setting; it gets a private folder. Elsewhere the missing
    setting is an error, since executors could not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="geolake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder for an intermediate table that Spark writes."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is used several times to the shared folder and read it back.

    This cuts the lineage: a lost executor costs at most the read of its part. Small tables have a
    known size afterwards, so Spark broadcasts them in joins only below its threshold.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables.

    Jobs write under ``geolake.output.dir`` when set, else under the checkpoint folder, which a
    cluster places on shared storage. Each call gets a new sub-folder so reruns never collide.
    """
    root = spark.conf.get("geolake.output.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/geolake-output"
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
