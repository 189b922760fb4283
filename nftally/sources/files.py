"""Landed files: the registry sheet, fetched JSON documents, hourly snapshot files,
key lists and the listing of published objects.

Readers declare their schema.  Hourly files keep their hour in the path
(``hour_key=YYYY-MM-DD-HH`` folders); partition discovery turns it into a column.
Reading "the last N hours" of published output opens only those hours' committed
folders; for plain landed folders the filter on the column prunes the others.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftally import schemas
from nftally.functions import ledger as fx
from nftally.sources.committed import CommittedFolder

SNAPSHOT_CSV = T.StructType([T.StructField(n, t) for n, t in [
    ("ISSUER", T.StringType()), ("NAME", T.StringType()), ("WEBSITE", T.StringType()), ("TWITTER", T.StringType()),
    ("PRICEXRP", T.DoubleType()), ("FLOOR_PRICE_XRP", T.DoubleType()), ("MID_PRICE_XRP", T.DoubleType()),
    ("MAX_BUY_OFFER_XRP", T.DoubleType()), ("VOLUME", T.LongType()), ("SUPPLY", T.LongType()),
    ("CIRCULATION", T.LongType()), ("HOLDER_COUNT", T.LongType()), ("TOKENS_HELD", T.LongType()),
    ("MARKET_CAP", T.DoubleType()), ("HELD_0", T.LongType())]])


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tracked-issuer sheet as CSV; columns are found by their names in the header row."""
    sheet = spark.read.option("header", "true").csv(path)
    return sheet.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.REGISTRY_CSV.fields])


def read_inventory_documents(spark: SparkSession, path: str) -> DataFrame:
    """Fetched per-issuer inventory documents ``{issuer, nfts: [...]}``.

    The document's ``issuer`` and its tokens' ``Issuer`` differ only in case but sit at
    different nesting levels; :func:`nftally.operators.inventory.flatten_inventory_documents`
    renames the token fields so the flat rows never hold both.
    """
    return spark.read.schema(schemas.INVENTORY_DOC).option("multiLine", "true").json(path)


def read_key_list(spark: SparkSession, path: str, column: str, sep: str = ",") -> DataFrame:
    """A CSV or TSV list of hashes or accounts with a header naming ``column``."""
    return spark.read.option("header", "true").option("sep", sep).csv(path).select(column)


def hour_keys(as_of: datetime, hours: int) -> list[str]:
    """The ``hours`` hour keys ending at ``as_of``, oldest first."""
    return [(as_of - timedelta(hours=k)).strftime("%Y-%m-%d-%H") for k in range(hours - 1, -1, -1)]


def _hourly(spark: SparkSession, root: str, fmt: str, schema: T.StructType, options: dict,
            keys: list[str] | None) -> DataFrame:
    """Hourly files under ``root``: published versions when ``root`` has a commit table,
    else plain ``hour_key=...`` folders landed by another writer."""
    full = T.StructType(schema.fields + [T.StructField("hour_key", T.StringType())])
    folder = CommittedFolder(spark, root)
    if folder.commits().limit(1).count():
        df = folder.read(None if keys is None else [f"hour_key={k}" for k in keys], fmt, full, options)
        return df if df is not None else spark.createDataFrame([], full)
    df = spark.read.format(fmt).schema(full).options(**options).option("basePath", root).load(root)
    return df if keys is None else df.filter(F.col("hour_key").isin(keys))


def read_hourly_csv(spark: SparkSession, root: str, as_of: datetime, hours: int,
                    schema: T.StructType = SNAPSHOT_CSV) -> DataFrame:
    """The last ``hours`` hourly CSV snapshots under ``root``; missing hours are skipped.

    The hour comes from the folder name, as ``hour_key`` and as the timestamp ``hour``.
    """
    df = _hourly(spark, root, "csv", schema, {"header": "true"}, hour_keys(as_of, hours))
    return df.withColumn("hour", fx.parse_hour_key("hour_key"))


def read_hourly_json(spark: SparkSession, root: str, schema: T.StructType, as_of: datetime | None = None,
                     hours: int | None = None) -> DataFrame:
    """Hourly JSON records under ``root``; with ``as_of`` and ``hours`` only those hours.

    A missing object is simply no row.
    """
    keys = hour_keys(as_of, hours) if as_of is not None and hours is not None else None
    return _hourly(spark, root, "json", schema, {}, keys)


def list_published(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """A manifest of the files published under ``root``: path, hour key and size, from file metadata only."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root).select("path", "length", "modificationTime"))
    return files.select("path", F.regexp_extract("path", r"hour_key=([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})", 1)
                        .alias("hour_key"), "length", "modificationTime")
