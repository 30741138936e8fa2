"""Results between the steps of a job, kept as compressed tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wardwatch.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but it
    takes a fraction of the disk.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
