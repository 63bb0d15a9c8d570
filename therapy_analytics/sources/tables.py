"""Reading the input tables from a folder of Parquet datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from therapy_analytics.sources.schemas import SCHEMAS, wide_extract


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    The wide sales extracts have a column for each month or quarter they cover,
    and each file may cover others. Their schema has the columns of all files.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        schema = wide_extract(spark.read.option("mergeSchema", True).parquet(path).columns)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Inputs:
    """Lazy handles on every input table of one data folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
