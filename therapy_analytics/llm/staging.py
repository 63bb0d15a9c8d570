"""Intermediate tables in the shared folder that the session names.

A staged table ends the lineage before it, so a lost executor costs only the
tasks after it, and Spark knows the table's real size when it plans a join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from therapy_analytics.plans.storage import stage_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table under a new name and read it back; removed as the session ends."""
    spark = df.sparkSession
    folder = f"{stage_root(spark)}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
