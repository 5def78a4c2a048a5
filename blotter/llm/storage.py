"""Where intermediate results are kept while a job runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Use the shared folder that the session names in spark.checkpoint.dir; a local session without one gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="blotter-checkpoints-")
        context.setCheckpointDir(folder)


def settle(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there, so that lost executors cost no earlier work.

    Unlike checkpoint(), which counts the rows first and then computes them again, this computes them once.
    """
    spark = df.sparkSession
    use_checkpoint_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/rows-{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
