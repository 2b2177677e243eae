"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "race_info",
    "race_result",
    "race_pay",
    "race_pages",
    "card_snapshots",
    "model_outputs",
    "bus_messages",
)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to when no target is given.

    It is the cluster's ``spark.checkpoint.dir``; when that is unset the
    warehouse folder is used, unless it is a folder of one machine of a cluster.
    The checkpoint directory of the context is set to the same place when it
    has none, so ``DataFrame.checkpoint`` works everywhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_paddock_work"
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/_checkpoints")
    return root.rstrip("/")


def staged(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, so that what reads them several times works them out once."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
