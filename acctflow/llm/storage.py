"""Intermediate tables in the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from acctflow.config import ensure_checkpoint_dir


def stored(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows as Parquet in the shared checkpoint folder and return a frame that reads them.

    Later steps then start from the files: nothing is computed twice and a lost
    executor costs only its running tasks. The schema is given on reading, so an
    empty table reads back as an empty table.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
