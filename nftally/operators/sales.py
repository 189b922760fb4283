"""Sales: accepts matched to the offer they took.

The match is an equi-join on one computed key (``buy_offer`` when set, else
``sell_offer``), never an OR condition, so it stays a hash-partitioned join on
``offer_index`` that reuses the partitioning of the current-offer shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.constants import HOUR
from nftally.functions import ledger as fx
from nftally.operators.pricing import CURRENT_OFFERS_SQL, TOKEN_KEY

TOKEN_SALES_SUMMARY_SQL = f"""
WITH {CURRENT_OFFERS_SQL},
acc AS (SELECT DISTINCT hash, CASE WHEN buy_offer IS NOT NULL AND buy_offer <> '' THEN buy_offer ELSE sell_offer END AS oid
        FROM accepts)
SELECT o.nft_token_id, o.issuer, o.taxon, count(DISTINCT a.hash) AS sales
FROM acc a JOIN current_offers o ON o.offer_index = a.oid
GROUP BY o.nft_token_id, o.issuer, o.taxon
"""

SALES_TOTAL_SNAPSHOT_SQL = f"""
WITH s AS ({TOKEN_SALES_SUMMARY_SQL})
SELECT TIMESTAMP '2024-01-30 23:00:00' AS hour, CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales FROM s
"""

# Brute force: recompute the count from scratch for each of the 720 hours.
SALES_HISTORY_SQL = """
WITH hours AS (
  SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' + INTERVAL (h) HOUR AS h FROM range(720) t(h)),
acc AS (SELECT DISTINCT hash, written_at,
               CASE WHEN buy_offer IS NOT NULL AND buy_offer <> '' THEN buy_offer ELSE sell_offer END AS oid
        FROM accepts)
SELECT timezone('UTC', hours.h) AS hour,
       (SELECT count(DISTINCT a.hash) FROM acc a
        WHERE a.written_at < hours.h + INTERVAL 1 HOUR
          AND EXISTS (SELECT 1 FROM offers o WHERE o.offer_index = a.oid
                      AND o.written_at < hours.h + INTERVAL 1 HOUR)) AS sales
FROM hours
"""


def distinct_accepts(accepts: DataFrame) -> DataFrame:
    """Accepts once per hash (replayed rows are exact copies)."""
    return accepts.dropDuplicates(["hash"])


def matched_accepts(accepts: DataFrame, current: DataFrame) -> DataFrame:
    """Accepts joined to the current offer whose id they name; unmatched ones drop out."""
    acc = distinct_accepts(accepts).withColumn("offer_index", fx.accepted_offer_id())
    return acc.join(current.select("offer_index", *TOKEN_KEY), "offer_index")


def token_sales(accepts: DataFrame, current: DataFrame) -> DataFrame:
    return matched_accepts(accepts, current).groupBy(*TOKEN_KEY).agg(F.count("hash").alias("sales"))


def total_sales(token_sales_summary: DataFrame, hour_col) -> DataFrame:
    """All-time sales as one ``{hour, sales}`` record."""
    return token_sales_summary.agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("sales")).select(
        hour_col.alias("hour"), "sales")


def hourly_sales_history(accepts: DataFrame, offers: DataFrame, first_hour: int, hours: int) -> DataFrame:
    """The all-time sales count at each hour as that hour's run would have seen it.

    A sale is visible at hour h once both its accept and some image of its offer have
    landed before h + 1 hour, so it first counts at the hour of the later of the two
    landing times.  The history is then a histogram of those hours and a running sum
    over the hour grid, whose size is fixed by ``hours``.
    """
    acc = (accepts.groupBy("hash").agg(F.min("written_at").alias("acc_at"),
                                       F.first(fx.accepted_offer_id(), ignorenulls=True).alias("offer_index")))
    seen = (offers.filter(F.col("offer_index").isNotNull())
            .groupBy("offer_index").agg(F.min("written_at").alias("offer_at")))
    last_hour = first_hour + (hours - 1) * HOUR
    counted = (acc.join(seen, "offer_index")
               .select(F.greatest(fx.unix_hour(F.greatest("acc_at", "offer_at")), F.lit(first_hour)).alias("x"))
               .filter(F.col("x") <= last_hour)
               .groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    grid = hour_grid(accepts.sparkSession, first_hour, hours)
    running = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(F.broadcast(counted), "x", "left")
            .select(F.timestamp_seconds("x").alias("hour"),
                    F.coalesce(F.sum("n").over(running), F.lit(0)).cast("long").alias("sales")))


def hour_grid(spark, first_hour: int, hours: int) -> DataFrame:
    """``hours`` whole hours from ``first_hour`` as Unix seconds in column ``x``."""
    return spark.range(hours).select((F.lit(first_hour) + F.col("id") * HOUR).alias("x"))
