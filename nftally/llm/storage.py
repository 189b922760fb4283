"""Intermediate tables of a running job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nftally.session import run_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it from there.

    Later steps neither compute it again nor depend on the executors that did.
    """
    folder = run_folder(df.sparkSession, "llm")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
