"""Write-once folders made visible by an append-only commit table.

Every write goes to a new folder ``<root>/<key>/v=<version>-<tag>`` that did not
exist before, and only after the data is written is a row ``(key, version,
path)`` appended to ``<root>/commits``.  Readers take the committed path with the
greatest version per key.  Rewriting a key therefore replaces what readers see
(a rerun replaces its hour or its table) without deleting or overwriting
anything, and a write that fails half way is simply never committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_ROW = T.StructType([T.StructField("key", T.StringType()), T.StructField("version", T.LongType()),
                           T.StructField("path", T.StringType())])


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class CommittedFolder:
    """Keyed write-once folders under ``root`` (keys such as ``hour_key=2024-01-30-23``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_ROW).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], COMMIT_ROW)

    def latest(self) -> DataFrame:
        """Per key, the committed path of the greatest version."""
        # Ties (two writers that picked the same version) go to the greatest path, so every reader agrees.
        pick = F.max_by("path", F.struct("version", "path"))
        return self.commits().groupBy("key").agg(F.max("version").alias("version"), pick.alias("path"))

    def latest_paths(self, keys: list[str] | None = None) -> dict[str, str]:
        """Committed paths of ``keys`` (all keys when None), from the commit rows of those
        keys: metadata only, a handful of rows per key."""
        # Without keys, Spark reduces the commits to one row per key first.
        rows = self.latest() if keys is None else self.commits().filter(F.col("key").isin(keys))
        best: dict[str, tuple[int, str]] = {}
        for r in rows.collect():
            if r.key not in best or (r.version, r.path) > best[r.key]:
                best[r.key] = (r.version, r.path)
        return {k: v[1] for k, v in best.items()}

    def write(self, df: DataFrame, key: str, fmt: str = "parquet", options: dict | None = None,
              partition_by=()) -> str:
        """Write ``df`` as a new version of ``key`` and commit it; returns its path.

        Versions are commit times in microseconds, and always above the held version:
        a writer whose clock is behind still replaces what was there.
        """
        version = self._next_version([key])
        path = f"{self.root}/{key}/v={version:017d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.record([(key, version, path)])
        return path

    def _next_version(self, keys: list[str]) -> int:
        held = [r.version for r in self.commits().filter(F.col("key").isin(keys)).select("version").collect()]
        return max([time.time_ns() // 1000, *[v + 1 for v in held]])

    def record(self, rows: list[tuple[str, int, str]]) -> None:
        """Append commit rows for folders already written in full."""
        self.spark.createDataFrame(rows, COMMIT_ROW).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def write_partitioned(self, df: DataFrame, column: str, fmt: str = "parquet",
                          options: dict | None = None) -> str:
        """Write ``df`` once, split by ``column``, and commit every value as its own key
        (``column=value``), each as that key's next version."""
        run = f"{self.root}/run={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").format(fmt).options(**(options or {})).partitionBy(column).save(run)
        values = [r[0] for r in self.spark.read.format(fmt).options(**(options or {})).load(run)
                  .select(column).distinct().collect()]
        version = self._next_version([f"{column}={v}" for v in values])
        self.record([(f"{column}={v}", version, f"{run}/{column}={v}") for v in values])
        return run

    def read(self, keys: list[str] | None = None, fmt: str = "parquet", schema: T.StructType | None = None,
             options: dict | None = None) -> DataFrame | None:
        """The latest committed data of ``keys`` (all when None) in one scan; a ``name=value``
        key becomes column ``name``.  None when none of them is committed."""
        paths = self.latest_paths(keys)
        if not paths:
            return None
        reader = self.spark.read.format(fmt).options(**(options or {})).option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(sorted(paths.values()))
        return df.drop(*[c for c in ("v", "run") if c in df.columns])
