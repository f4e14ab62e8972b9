"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, where jobs cut lineage and keep intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    Only when neither is set does it choose one, under the session's
    ``spark.sql.warehouse.dir``, which clusters place on shared storage.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    chosen = f"{base}/_panelmart_checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def stash(df: DataFrame, label: str = "stash") -> DataFrame:
    """Store an intermediate result once in the checkpoint folder and continue from the stored copy.

    One job computes and writes the rows; later reads scan the files, so a lost
    executor never forces the work to be redone and the plan's lineage ends here.
    (An eager ``checkpoint()`` would compute the plan twice: once to count, once
    to write.)
    """
    spark = df.sparkSession
    # Grouped by application, so a retention job can drop a finished application's folder whole.
    app = spark.sparkContext.applicationId
    path = f"{checkpoint_dir(spark).rstrip('/')}/panelmart-stash/{app}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored_at(df: DataFrame) -> str:
    """The folder of a result that :func:`stash` stored."""
    return df.inputFiles()[0].rpartition("/")[0]
