"""Trades, owner activity, current owners and the paged account lookups.

Each accept resolves to one offer: a buy offer first, then the lowest offer id.
The choice is a group limit on the accept hash after the join on that hash, so it
needs no extra shuffle.  Current owners are a ``min_by`` aggregate per token,
which combines partially before the shuffle; a token that trades very often does
not pile up in one task.  Account pages number rows with a range-partitioned
scheme that splits a very active account over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftally.constants import PAGE_SIZE
from nftally.functions import ledger as fx
from nftally.operators.common import latest_per_key, ordered_positions, page_of
from nftally.operators.offers import with_value
from nftally.operators.pricing import CURRENT_OFFERS_SQL
from nftally.operators.sales import distinct_accepts

ACTIVITY_COLUMNS = ["accept_offer_tx_hash", "action", "nft_token_id", "owner_address", "timestamp",
                    "create_offer_tx_hash"]

TRADES_SQL_BODY = f"""
WITH {CURRENT_OFFERS_SQL},
acc AS (SELECT DISTINCT hash, account, date FROM accepts),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY accept_offer_hash ORDER BY is_sell_offer, offer_index) AS rn
    FROM valued WHERE accept_offer_hash IS NOT NULL) WHERE rn = 1),
trades AS (
  SELECT a.hash, o.offer_index, o.nft_token_id, o.issuer, o.taxon, o.is_sell_offer,
         CASE WHEN o.is_sell_offer THEN a.account ELSE o.account END AS buyer,
         CASE WHEN o.is_sell_offer THEN o.account ELSE a.account END AS seller,
         o.v AS price, o.currency, a.date + 946684800 AS time, o.tx_hash
  FROM acc a JOIN chosen o ON o.accept_offer_hash = a.hash)"""

TRADES_SQL = TRADES_SQL_BODY + """
SELECT hash, offer_index, nft_token_id, issuer, taxon, is_sell_offer, buyer, seller, price, currency, time
FROM trades
"""

ACTIVITY_SQL_BODY = TRADES_SQL_BODY + """,
activity AS (
  SELECT hash AS accept_offer_tx_hash, 'Acquired' AS action, nft_token_id, buyer AS owner_address,
         make_timestamp(time * 1000000) AS timestamp, tx_hash AS create_offer_tx_hash FROM trades
  UNION ALL
  SELECT hash, 'Sold', nft_token_id, seller, make_timestamp(time * 1000000), tx_hash FROM trades)"""

OWNERSHIP_BACKFILL_SQL = ACTIVITY_SQL_BODY + "\nSELECT * FROM activity\n"

CURRENT_OWNER_SQL = ACTIVITY_SQL_BODY + """
SELECT nft_token_id, owner_address, acquired_at, accept_offer_tx_hash FROM (
  SELECT nft_token_id, owner_address, timestamp AS acquired_at, accept_offer_tx_hash,
         row_number() OVER (PARTITION BY nft_token_id ORDER BY timestamp DESC, accept_offer_tx_hash) AS rn
  FROM activity WHERE action = 'Acquired') WHERE rn = 1
"""

OWNERSHIP_PERIODS_SQL = ACTIVITY_SQL_BODY + """,
burnt AS (SELECT nft_token_id, make_timestamp((max(date) + 946684800) * 1000000) AS at FROM burns GROUP BY 1),
p AS (SELECT accept_offer_tx_hash, nft_token_id, owner_address, timestamp AS held_from,
             lead(timestamp) OVER (PARTITION BY nft_token_id ORDER BY timestamp, accept_offer_tx_hash DESC) AS next
      FROM activity WHERE action = 'Acquired')
SELECT p.* EXCLUDE (next), coalesce(next, CASE WHEN b.at >= held_from THEN b.at END) AS held_until
FROM p LEFT JOIN burnt b USING (nft_token_id)
"""

PENDING_ACCEPTS_SQL = f"""
WITH {CURRENT_OFFERS_SQL}
SELECT DISTINCT hash, account, date, buy_offer, sell_offer FROM accepts
WHERE hash NOT IN (SELECT accept_offer_hash FROM current_offers WHERE accept_offer_hash IS NOT NULL)
"""

ACCOUNT_ACTIVITY_SQL = ACTIVITY_SQL_BODY + """,
d AS (SELECT DISTINCT owner_address AS account, nft_token_id AS token_id, action,
             CAST(epoch(timestamp) AS BIGINT) AS timestamp FROM activity),
n AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY timestamp DESC, token_id, action) AS position
      FROM d)
SELECT account, CAST((position - 1) // 10 + 1 AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
       token_id, action, timestamp FROM n
"""

ACCOUNT_HOLDINGS_SQL = ACTIVITY_SQL_BODY + """,
owners AS (
  SELECT nft_token_id, owner_address, acquired_at FROM (
    SELECT nft_token_id, owner_address, timestamp AS acquired_at,
           row_number() OVER (PARTITION BY nft_token_id ORDER BY timestamp DESC, accept_offer_tx_hash) AS rn
    FROM activity WHERE action = 'Acquired') WHERE rn = 1),
h AS (SELECT owner_address AS account, nft_token_id AS token_id, CAST(epoch(acquired_at) AS BIGINT) AS acquired_at,
             row_number() OVER (PARTITION BY owner_address ORDER BY acquired_at DESC, nft_token_id) AS position
      FROM owners)
SELECT account, CAST((position - 1) // 10 + 1 AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
       token_id, acquired_at FROM h
"""


def chosen_offers(current: DataFrame) -> DataFrame:
    """Per accept hash, the offer the trade is resolved from: a buy offer first, then the lowest id."""
    closed = current.filter(F.col("accept_offer_hash").isNotNull())
    return latest_per_key(closed, ["accept_offer_hash"], [F.col("is_sell_offer").asc(), F.col("offer_index").asc()])


def parties(is_sell: Column, acceptor: Column, maker: Column) -> tuple[Column, Column]:
    """Buyer and seller: the acceptor buys from a sell offer and sells to a buy offer."""
    return F.when(is_sell, acceptor).otherwise(maker), F.when(is_sell, maker).otherwise(acceptor)


def trades(accepts: DataFrame, current: DataFrame) -> DataFrame:
    """One row per accept hash that resolves to an offer, with buyer, seller, price and time."""
    acc = distinct_accepts(accepts).select("hash", F.col("account").alias("acceptor"), "date")
    offer = with_value(chosen_offers(current)).withColumnRenamed("accept_offer_hash", "hash")
    buyer, seller = parties(F.col("is_sell_offer"), F.col("acceptor"), F.col("maker"))
    return acc.join(offer.select("hash", "offer_index", "nft_token_id", "issuer", "taxon", "is_sell_offer",
                                 F.col("account").alias("maker"), "v", "currency", "tx_hash"), "hash").select(
        "hash", "offer_index", "nft_token_id", "issuer", "taxon", "is_sell_offer",
        buyer.alias("buyer"), seller.alias("seller"), F.col("v").alias("price"), "currency", fx.ledger_unix("date").alias("time"), "tx_hash",
    )


def owner_activity(trade_rows: DataFrame) -> DataFrame:
    """Two activity rows per trade in one pass: the buyer ``Acquired``, the seller ``Sold``."""
    events = F.array(
        F.struct(F.lit("Acquired").alias("action"), F.col("buyer").alias("owner_address")),
        F.struct(F.lit("Sold").alias("action"), F.col("seller").alias("owner_address")),
    )
    return trade_rows.select(
        F.col("hash").alias("accept_offer_tx_hash"), F.inline(events), "nft_token_id",
        F.timestamp_seconds("time").alias("timestamp"), F.col("tx_hash").alias("create_offer_tx_hash"),
    ).select(*ACTIVITY_COLUMNS)


def current_owner(activity: DataFrame) -> DataFrame:
    """Per token, the latest ``Acquired`` row; equal times go to the smallest accept hash."""
    acquired = activity.filter(F.col("action") == "Acquired")
    pick = F.min_by(F.struct("owner_address", "timestamp", "accept_offer_tx_hash"),
                    F.struct((-F.unix_micros("timestamp")).alias("t"), F.col("accept_offer_tx_hash").alias("h")))
    return acquired.groupBy("nft_token_id").agg(pick.alias("o")).select(
        "nft_token_id", F.col("o.owner_address").alias("owner_address"), F.col("o.timestamp").alias("acquired_at"),
        F.col("o.accept_offer_tx_hash").alias("accept_offer_tx_hash"))


def ownership_periods(activity: DataFrame, burns: DataFrame) -> DataFrame:
    """Who held each token from when until when; ``held_until`` is NULL while the owner still holds it.

    A period ends with the token's next acquisition, the last one with the token's burn.
    Acquisitions are numbered within their token and each is joined to the next number, so
    the history of a token that trades very often is not one task's work.
    """
    acquired = activity.filter(F.col("action") == "Acquired").select(
        "accept_offer_tx_hash", "nft_token_id", "owner_address", F.col("timestamp").alias("held_from"))
    numbered = ordered_positions(acquired, ["nft_token_id"], [F.asc("held_from"), F.desc("accept_offer_tx_hash")])
    following = numbered.select("nft_token_id", (F.col("position") - 1).alias("position"), F.col("held_from").alias("_next"))
    burnt = burns.groupBy("nft_token_id").agg(fx.ledger_timestamp(F.max("date")).alias("_burnt"))
    until = F.coalesce("_next", F.when(F.col("_burnt") >= F.col("held_from"), F.col("_burnt")))
    return (numbered.join(following, ["nft_token_id", "position"], "left").join(burnt, "nft_token_id", "left")
            .select("accept_offer_tx_hash", "nft_token_id", "owner_address", "held_from", until.alias("held_until")))


def pending_accepts(accepts: DataFrame, current: DataFrame) -> DataFrame:
    """Accepts no current offer carries yet; they wait for a later ownership run."""
    closed = current.filter(F.col("accept_offer_hash").isNotNull()).select(F.col("accept_offer_hash").alias("hash"))
    return (distinct_accepts(accepts).join(closed, "hash", "left_anti")
            .select("hash", "account", "date", "buy_offer", "sell_offer"))


def account_activity(activity: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every account's distinct activity, newest first, numbered and paged."""
    rows = activity.select(F.col("owner_address").alias("account"), F.col("nft_token_id").alias("token_id"),
                           "action", F.unix_seconds("timestamp").alias("timestamp")).distinct()
    numbered = ordered_positions(rows, ["account"], [F.desc("timestamp"), F.asc("token_id"), F.asc("action")])
    return numbered.select("account", page_of("position", page_size).alias("page"), "position", "token_id",
                           "action", "timestamp")


def account_holdings(owners: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Tokens each account owns now, most recently acquired first, numbered and paged."""
    rows = owners.select(F.col("owner_address").alias("account"), F.col("nft_token_id").alias("token_id"),
                         F.unix_seconds("acquired_at").alias("acquired_at"))
    numbered = ordered_positions(rows, ["account"], [F.desc("acquired_at"), F.asc("token_id")])
    return numbered.select("account", page_of("position", page_size).alias("page"), "position", "token_id",
                           "acquired_at")


def lookup_page(paged: DataFrame, account: str, page: int) -> DataFrame:
    """One account's page; pages start at 1."""
    if page < 1:
        raise ValueError("pages start at 1")
    return paged.filter((F.col("account") == F.lit(account)) & (F.col("page") == F.lit(page)))


def repair_activity_time(activity: DataFrame, accepts: DataFrame) -> DataFrame:
    """Reset activity times to their accept's ledger time; rows without an accept keep theirs."""
    times = distinct_accepts(accepts).select(F.col("hash").alias("accept_offer_tx_hash"),
                                            fx.ledger_timestamp("date").alias("_t"))
    return (activity.join(times, "accept_offer_tx_hash", "left")
            .withColumn("timestamp", F.coalesce("_t", "timestamp")).drop("_t").select(*ACTIVITY_COLUMNS))


def backfill_ownership(accepts: DataFrame, current: DataFrame, existing: DataFrame) -> DataFrame:
    """The activity table after a backfill run; a rerun on the same feed changes nothing.

    Every accept that resolves to an offer has the two rows of its present resolution:
    a buy offer that lands late corrects buyer and seller.  Recorded rows of other
    accepts stay, with their accept's time.
    """
    resolved = trades(accepts, current)
    others = existing.join(resolved.select(F.col("hash").alias("accept_offer_tx_hash")), "accept_offer_tx_hash", "left_anti")
    return repair_activity_time(others, accepts).unionByName(owner_activity(resolved))
