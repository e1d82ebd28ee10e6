"""Stored tables as Parquet under one folder, one dataset per table name.

Reads pass the declared schema, so Spark never infers types and column
pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldline import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(_nullable(schema)).parquet(table_path(folder, name))
    return df.select([df[f.name] for f in schema.fields])


def _nullable(schema):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, dir).readings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read(self.spark, self.folder, name)
        raise AttributeError(name)
