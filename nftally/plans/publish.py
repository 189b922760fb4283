"""Sinks and the hourly publishing run.

Everything is written once into a new folder and made visible through a commit
table (:class:`nftally.sources.committed.CommittedFolder`): hourly products per
``hour_key=<YYYY-MM-DD-HH>``, charts under ``latest/`` and
``history/<unix hour>/``, stored summaries as numbered versions.  A rerun commits
a new version that readers take instead, so it replaces its hour or table
without deleting anything, and no plan overwrites a path it reads.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally.constants import RUN_HOUR
from nftally.functions import ledger as fx
from nftally.operators import leaderboard as lb
from nftally.operators import offers as off
from nftally.operators import pricing, sales
from nftally.operators import snapshots as snap
from nftally.operators.common import upsert
from nftally.plans import hourly_jobs
from nftally.session import output_root
from nftally.sources.committed import CommittedFolder
from nftally.sources.tables import Tables


#: What token figures need of a current offer.
FIGURE_COLUMNS = ["offer_index", *pricing.TOKEN_KEY, "is_sell_offer", "amount", "currency", "xrp_amount",
                  "accept_offer_hash", "cancel_offer_hash"]


def hour_key_of(as_of: datetime) -> str:
    return as_of.strftime("%Y-%m-%d-%H")


JSON_OPTIONS = {"ignoreNullFields": "false"}
# Header row, and text kept exactly: the CSV writer would otherwise trim surrounding spaces.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _options(fmt: str) -> dict:
    return CSV_OPTIONS if fmt == "csv" else JSON_OPTIONS if fmt == "json" else {}


def write_hour(df: DataFrame, folder: str, as_of: datetime, fmt: str = "json", partition_by=()) -> str:
    """Publish ``df`` as hour ``as_of`` of ``folder``; a rerun commits a new version that replaces it."""
    return CommittedFolder(df.sparkSession, folder).write(df, f"hour_key={hour_key_of(as_of)}", fmt,
                                                          _options(fmt), partition_by)


def read_hours(spark: SparkSession, folder: str, hour_keys: list[str], fmt: str = "json", schema=None
               ) -> DataFrame | None:
    """The published versions of the given hours, with column ``hour_key``."""
    return CommittedFolder(spark, folder).read([f"hour_key={k}" for k in hour_keys], fmt, schema, _options(fmt))


def write_hourly_partitions(df: DataFrame, folder: str, hour_col: str = "hour") -> str:
    """Publish a backfill as one version per hour; rerunning hours replaces just those hours."""
    return CommittedFolder(df.sparkSession, folder).write_partitioned(
        df.withColumn("hour_key", fx.hour_key(hour_col)), "hour_key")


def publish_latest_history(df: DataFrame, folder: str, name: str, as_of: datetime) -> tuple[str, str]:
    """Publish a chart product as the latest ``name`` and under ``history/<unix hour>/<name>``."""
    latest = CommittedFolder(df.sparkSession, f"{folder}/latest").write(df, name, "json", JSON_OPTIONS)
    history = CommittedFolder(df.sparkSession, f"{folder}/history").write(
        df, f"{int(as_of.timestamp())}/{name}", "json", JSON_OPTIONS)
    return latest, history


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header to a new folder (an existing one is an error)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def write_version(df: DataFrame, folder: str) -> str:
    """Commit a new version of a stored table; readers take it from now on."""
    return CommittedFolder(df.sparkSession, folder).write(df, "table")


def read_latest_version(spark: SparkSession, folder: str, schema) -> tuple[DataFrame | None, str | None]:
    """The latest committed version of a stored table and its path (``None, None`` if none)."""
    path = CommittedFolder(spark, folder).latest_paths(["table"]).get("table")
    return (None, None) if path is None else (spark.read.schema(schema).parquet(path), path)


def rebuild(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Commit ``df`` as the table's next version and read it back."""
    return spark.read.schema(df.schema).parquet(write_version(df, folder))


def upsert_stored(spark: SparkSession, folder: str, updates: DataFrame, key, set_cols) -> DataFrame:
    """Upsert into a stored table: the next version holds the merge of the latest one and ``updates``."""
    current, _ = read_latest_version(spark, folder, updates.schema)
    merged = updates if current is None else upsert(current, updates, key, set_cols)
    path = write_version(merged, folder)
    return spark.read.schema(updates.schema).parquet(path)


def publish_profiles(profiles: DataFrame, folder: str) -> str:
    """Publish the profile records, one JSON folder per issuer; a rerun commits a new version."""
    return CommittedFolder(profiles.sparkSession, folder).write(profiles, "profiles", "json", JSON_OPTIONS,
                                                                ("issuer",))


def publish_leaderboard(spark: SparkSession, root: str, folder: str, as_of: datetime = RUN_HOUR) -> tuple[str, str]:
    """The leaderboard as nested JSON records with explicit nulls, to ``latest`` and ``history``."""
    board = hourly_jobs.leaderboard(spark, root, as_of)
    return publish_latest_history(lb.nested_json(board).select(F.from_json("json", board.schema).alias("r"))
                                  .select("r.*"), folder, "leaderboard", as_of)


def hourly_state_publish(spark: SparkSession, root: str, out: str | None = None,
                         as_of: datetime = RUN_HOUR) -> DataFrame:
    """The hourly run: refresh the stored summaries, and publish every hourly product under one hour.

    The feed is resolved once; prices, volume and sales all come from these current offers
    and are written once.  Products come from this rebuild, so a token whose offers have closed has no price any more; the stored
    summaries, which keep such tokens, are updated from it too.  Without ``out`` each
    run publishes into a folder of its own.

    Returns a manifest of what was written: product, hour key and row count, read
    back from the written files.
    """
    out = (out or f"{output_root(spark)}/hourly-{uuid.uuid4().hex[:12]}").rstrip("/")
    t = Tables(spark, root)
    key = pricing.TOKEN_KEY
    current = rebuild(spark, f"{out}/rebuilt/offers", off.current_offers(t.offers).select(*FIGURE_COLUMNS))
    prices = rebuild(spark, f"{out}/rebuilt/token_prices", pricing.token_prices(current, t.denylist))
    volume = rebuild(spark, f"{out}/rebuilt/token_volume", pricing.token_volume(current))
    sold = rebuild(spark, f"{out}/rebuilt/token_sales", sales.token_sales(t.accepts, current))
    upsert_stored(spark, f"{out}/summaries/token_prices", prices, key, ["floor_price", "max_buy_offer"])
    upsert_stored(spark, f"{out}/summaries/token_volume", volume, key, ["volume"])
    upsert_stored(spark, f"{out}/summaries/token_sales", sold, key, ["sales"])
    hour = fx.lit_ts(as_of)
    kept_prices = pricing.live_tracked(prices, t.burns, t.registry)
    kept_volume = pricing.live_tracked(volume, t.burns, t.registry)
    products = {
        "issuer_prices": pricing.issuer_prices(kept_prices, hour),
        "project_prices": pricing.project_prices(kept_prices, hour),
        "project_volume": pricing.project_volume(kept_volume, hour),
        "supply": hourly_jobs.issuer_supply_snapshot(spark, root, as_of),
        "sales": sales.total_sales(sold, hour),
    }
    written = {}
    hk = hour_key_of(as_of)
    for name, df in products.items():
        write_hour(df, f"{out}/{name}", as_of)
        written[name] = read_hours(spark, f"{out}/{name}", [hk], "json", df.schema).drop("hour_key")
    # The snapshot is built from the products just published, not recomputed from the ledger.
    snapshot = snap.collection_snapshot(written["issuer_prices"], written["supply"], written["project_volume"],
                                        t.registry)
    write_hour(snapshot, f"{out}/snapshot", as_of, fmt="csv")
    write_hour(snap.price_sidecar(snapshot), f"{out}/snapshot_prices", as_of, fmt="csv")
    publish_profiles(hourly_jobs.project_profiles(spark, root), f"{out}/profiles")
    counts = [read_hours(spark, f"{out}/{name}", [hk], "json").select(F.lit(name).alias("product"))
              for name in products]
    counts += [read_hours(spark, f"{out}/{name}", [hk], "csv").select(F.lit(name).alias("product"))
               for name in ("snapshot", "snapshot_prices")]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest.groupBy("product").agg(F.count(F.lit(1)).alias("rows")).select(
        "product", F.lit(hk).alias("hour_key"), "rows")


def hourly_state_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly run at the default run hour, writing under the session's output folder."""
    return hourly_state_publish(spark, root)
