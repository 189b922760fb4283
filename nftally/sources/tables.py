"""Ledger and summary tables stored as Parquet, one folder or file per table.

``read_table`` reads with the declared schema so Catalyst can prune columns and
push filters into the scan.  ``read_jdbc`` is the same for a database source,
split into parallel range reads on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftally import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a ledger table from a database in ``partitions`` parallel range queries."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


class Tables:
    """Lazy access to the tables under one root folder: ``Tables(spark, root).offers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
