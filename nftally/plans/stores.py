"""Maintenance of stored tables: each job reads the latest committed version of its
table, applies one step and commits the next version.

Versions are written once into new folders and become visible through the
table's commit table, so a job never overwrites the data it reads and a failed
run leaves the previous version in place.  Rerunning a step on its own output changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally import schemas
from nftally.constants import RATE_REFRESH_AT
from nftally.operators import currency as cur
from nftally.operators import offers as off
from nftally.operators import ownership as own
from nftally.operators import payloads as pay
from nftally.plans.publish import read_latest_version, write_version
from nftally.sources.tables import Tables


def _commit(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    return spark.read.schema(df.schema).parquet(write_version(df, folder))


def _latest(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame | None:
    return read_latest_version(spark, folder, like.schema)[0]


def store_offer_state(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Replace the offer state table as a whole from the feed, and set invalid images aside
    in ``folder/quarantine`` (NULL offer_index or non-numeric amount)."""
    feed = Tables(spark, root).offers
    _commit(spark, f"{folder}/quarantine", off.quarantined_images(feed))
    return _commit(spark, f"{folder}/state", off.offer_state(feed))


def fill_native_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write native-offer drop values into the stored offer state (idempotent)."""
    state = read_latest_version(spark, f"{folder}/state", _state_schema(spark))[0]
    return _commit(spark, f"{folder}/state", off.fill_state_values(state))


def convert_stored_amounts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write drop values of issued-currency offers with a quote into the stored state;
    offers without a quote stay unpriced."""
    state = read_latest_version(spark, f"{folder}/state", _state_schema(spark))[0]
    as_offers = state.withColumn("amount", F.col("amount_value").cast("string"))
    converted = cur.convert_issued_amounts(as_offers, cur.good_quotes(Tables(spark, root).payloads)).select(
        "offer_index", F.col("xrp_amount").alias("_converted"))
    updated = (state.join(converted, "offer_index", "left")
               .withColumn("xrp_amount", F.coalesce("xrp_amount", "_converted")).drop("_converted"))
    return _commit(spark, f"{folder}/state", updated.select(*state.columns))


def _state_schema(spark: SparkSession):
    return off.offer_state(spark.createDataFrame([], schemas.OFFERS)).schema


def refresh_currency_table(spark: SparkSession, root: str, folder: str, as_of: datetime = RATE_REFRESH_AT
                           ) -> DataFrame:
    """Insert currencies not registered yet (first-seen gateway kept), then overwrite every
    currency's rate and ``last_updated`` from the latest good quotes."""
    t = Tables(spark, root)
    seen = cur.first_seen_currencies(t.offers)
    held = _latest(spark, folder, seen.withColumn("xrp_amount", F.lit(0).cast("decimal(12,4)"))
                   .withColumn("last_updated", F.current_timestamp()))
    registered = seen if held is None else held.select("currency", "issuer").unionByName(
        seen.join(held.select("currency"), "currency", "left_anti"))
    return _commit(spark, folder, cur.refresh_currency_rates(registered, cur.good_quotes(t.payloads), as_of))


def append_address_details(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Append addresses not loaded yet; rows already held stay untouched."""
    fetched = pay.address_details(Tables(spark, root).payloads)
    held = _latest(spark, folder, fetched)
    return _commit(spark, folder, fetched if held is None else pay.append_results(held, fetched, ["address"]))


def append_offer_index(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Append newly resolved transaction hashes; held results stay untouched."""
    fetched = pay.offer_index_results(Tables(spark, root).payloads)
    held = _latest(spark, folder, fetched)
    return _commit(spark, folder, fetched if held is None else pay.append_results(held, fetched, ["hash"]))


def store_ownership(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ownership backfill run: repair times of recorded activity, add activity for accepts
    not recorded yet, rewrite current owners, and list accepts still waiting for their offer.

    Returns the committed activity, owners and pending accepts.
    """
    t = Tables(spark, root)
    current = off.current_offers(t.offers)
    fresh = own.owner_activity(own.trades(t.accepts, current))
    held = _latest(spark, f"{folder}/activity", fresh)
    activity = fresh if held is None else own.backfill_ownership(t.accepts, current, held)
    activity = _commit(spark, f"{folder}/activity", activity)
    owners = _commit(spark, f"{folder}/owners", own.current_owner(activity))
    pending = _commit(spark, f"{folder}/pending_accepts", own.pending_accepts(t.accepts, current))
    return activity, owners, pending
