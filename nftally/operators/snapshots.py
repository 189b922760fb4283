"""The hourly collection snapshot and its price sidecar.

Issuer prices, supply, project volume and registry profiles are all one row per
issuer (or per project, summed to the issuer) before they meet, so the joins
here are between small per-issuer tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.functions import ledger as fx
from nftally.operators.inventory import ISSUER_SUPPLY_SNAPSHOT_SQL
from nftally.operators.pricing import ISSUER_PRICE_SNAPSHOT_SQL, PROJECT_VOLUME_SNAPSHOT_SQL
from nftally.operators.registry import first_registry_rows

SNAPSHOT_COLUMNS = ["ISSUER", "NAME", "WEBSITE", "TWITTER", "PRICEXRP", "FLOOR_PRICE_XRP", "MID_PRICE_XRP",
                    "MAX_BUY_OFFER_XRP", "VOLUME", "SUPPLY", "CIRCULATION", "HOLDER_COUNT", "TOKENS_HELD",
                    "MARKET_CAP", "HELD_0"]
SIDECAR_COLUMNS = ["ISSUER", "FLOOR_PRICE_XRP", "MAX_BUY_OFFER_XRP", "MID_PRICE_XRP", "PRICEXRP"]

COLLECTION_SNAPSHOT_SQL = f"""
WITH prices AS ({ISSUER_PRICE_SNAPSHOT_SQL}),
supply AS ({ISSUER_SUPPLY_SNAPSHOT_SQL}),
vol AS (SELECT issuer, sum(volume) AS volume FROM ({PROJECT_VOLUME_SNAPSHOT_SQL}) GROUP BY issuer),
reg AS (SELECT issuer_account AS issuer, arg_min_null(project_name, sheet_row) AS name,
               arg_min_null(website_url, sheet_row) AS website, arg_min_null(twitter_url, sheet_row) AS url
        FROM registry GROUP BY issuer_account)
SELECT p.issuer AS ISSUER, reg.name AS NAME, reg.website AS WEBSITE,
       CASE WHEN reg.url IS NULL THEN NULL ELSE regexp_extract(reg.url, '[^/]*$') END AS TWITTER,
       p.mid_price AS PRICEXRP, p.floor_price AS FLOOR_PRICE_XRP, p.mid_price AS MID_PRICE_XRP,
       p.max_buy_offer AS MAX_BUY_OFFER_XRP, CAST(coalesce(vol.volume, 0) AS BIGINT) AS VOLUME,
       s.supply AS SUPPLY, s.circulation AS CIRCULATION, s.holders AS HOLDER_COUNT, s.tokens_held AS TOKENS_HELD,
       s.supply * p.mid_price AS MARKET_CAP, s.supply - s.circulation AS HELD_0
FROM prices p JOIN supply s USING (issuer) JOIN reg USING (issuer) LEFT JOIN vol USING (issuer)
"""

COLLECTION_PRICE_SIDECAR_SQL = f"""
SELECT ISSUER, FLOOR_PRICE_XRP, MAX_BUY_OFFER_XRP, MID_PRICE_XRP, PRICEXRP FROM ({COLLECTION_SNAPSHOT_SQL})
"""


def collection_snapshot(issuer_prices: DataFrame, supply: DataFrame, project_volume: DataFrame,
                        registry: DataFrame, per_taxon: bool = False) -> DataFrame:
    """The 15-column snapshot: one row per issuer with both prices and supply.

    Volume is summed over the issuer's projects.  ``per_taxon=True`` keeps one row
    per project volume instead, as when volume is joined on the issuer alone.
    """
    profile = first_registry_rows(registry).select(
        F.col("issuer_account").alias("issuer"), F.col("project_name").alias("NAME"),
        F.col("website_url").alias("WEBSITE"), fx.handle_from_url("twitter_url").alias("TWITTER"))
    vol = project_volume.select("issuer", "volume") if per_taxon else \
        project_volume.groupBy("issuer").agg(F.sum("volume").alias("volume"))
    joined = (issuer_prices.join(supply.drop("hour"), "issuer").join(profile, "issuer")
              .join(vol, "issuer", "left"))
    return joined.select(
        F.col("issuer").alias("ISSUER"), "NAME", "WEBSITE", "TWITTER",
        F.col("mid_price").alias("PRICEXRP"), F.col("floor_price").alias("FLOOR_PRICE_XRP"),
        F.col("mid_price").alias("MID_PRICE_XRP"), F.col("max_buy_offer").alias("MAX_BUY_OFFER_XRP"),
        F.coalesce("volume", F.lit(0)).cast("long").alias("VOLUME"),
        F.col("supply").alias("SUPPLY"), F.col("circulation").alias("CIRCULATION"),
        F.col("holders").alias("HOLDER_COUNT"), F.col("tokens_held").alias("TOKENS_HELD"),
        (F.col("supply") * F.col("mid_price")).alias("MARKET_CAP"),
        (F.col("supply") - F.col("circulation")).alias("HELD_0"))


def price_sidecar(snapshot: DataFrame) -> DataFrame:
    """The five price columns published beside the snapshot."""
    return snapshot.select(*SIDECAR_COLUMNS)
