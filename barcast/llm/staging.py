"""Cutting lineage through the checkpoint folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from barcast.plans.storage import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored below ``spark.checkpoint.dir``.

    Later steps read the stored rows, so a lost executor never costs the steps before.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in a new folder below the shared folder, and read back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
