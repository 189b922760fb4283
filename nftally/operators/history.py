"""Offer lifecycle and token event history.

The lifecycle joins each current offer to its accept, cancel and its token's burns
(left joins on equality keys) and keeps distinct 12-column rows.  The burn join is
keyed on the token; a hot token is split by adaptive skew-join handling.  The
history turns each lifecycle row into up to four events with one generator over a
literal array, so it is a single pass over the lifecycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.functions import ledger as fx
from nftally.operators.pricing import CURRENT_OFFERS_SQL

LIFECYCLE_COLUMNS = [
    "nft_token_id", "account", "is_sell_offer", "accept_offer_hash", "cancel_offer_hash", "offer_date",
    "accept_offer_account", "accept_offer_date", "cancel_offer_account", "cancel_offer_date",
    "burn_offer_account", "burn_offer_date",
]

OFFER_LIFECYCLE_SQL = f"""
WITH {CURRENT_OFFERS_SQL}
SELECT DISTINCT o.nft_token_id, o.account, o.is_sell_offer, o.accept_offer_hash, o.cancel_offer_hash,
       o.date AS offer_date, a.account AS accept_offer_account, a.date AS accept_offer_date,
       c.account AS cancel_offer_account, c.date AS cancel_offer_date,
       b.account AS burn_offer_account, b.date AS burn_offer_date
FROM current_offers o
LEFT JOIN (SELECT DISTINCT hash, account, date FROM accepts) a ON a.hash = o.accept_offer_hash
LEFT JOIN (SELECT DISTINCT hash, account, date FROM cancels) c ON c.hash = o.cancel_offer_hash
LEFT JOIN (SELECT DISTINCT hash, nft_token_id, account, date FROM burns) b ON b.nft_token_id = o.nft_token_id
"""

TOKEN_HISTORY_SQL = f"""
WITH lc AS ({OFFER_LIFECYCLE_SQL}),
ev AS (
  SELECT nft_token_id, 'CREATE_OFFER' AS action, account, offer_date AS d, is_sell_offer FROM lc
  UNION ALL SELECT nft_token_id, 'ACCEPT_OFFER', accept_offer_account, accept_offer_date, NULL FROM lc
  UNION ALL SELECT nft_token_id, 'CANCEL_OFFER', cancel_offer_account, cancel_offer_date, NULL FROM lc
  UNION ALL SELECT nft_token_id, 'TOKEN_BURN', burn_offer_account, burn_offer_date, NULL FROM lc)
SELECT nft_token_id, action, account, d + 946684800 AS date, is_sell_offer FROM ev WHERE account IS NOT NULL
"""


def offer_lifecycle(current: DataFrame, accepts: DataFrame, cancels: DataFrame, burns: DataFrame) -> DataFrame:
    """Distinct rows of each current offer with its accept, cancel and token burns."""
    acc = accepts.select(F.col("hash").alias("accept_offer_hash"), F.col("account").alias("accept_offer_account"),
                         F.col("date").alias("accept_offer_date")).distinct()
    can = cancels.select(F.col("hash").alias("cancel_offer_hash"), F.col("account").alias("cancel_offer_account"),
                         F.col("date").alias("cancel_offer_date")).distinct()
    brn = burns.select("hash", "nft_token_id", F.col("account").alias("burn_offer_account"),
                       F.col("date").alias("burn_offer_date")).distinct().drop("hash")
    # Most offers are open. Their missing hashes get keys of their own, which match nothing and spread evenly.
    own_key = F.concat(F.lit("-"), F.coalesce("offer_index", F.lit("")))
    offers = current.select("nft_token_id", "account", "is_sell_offer", "accept_offer_hash", "cancel_offer_hash",
                            F.col("date").alias("offer_date"), F.coalesce("accept_offer_hash", own_key).alias("_accept"),
                            F.coalesce("cancel_offer_hash", own_key).alias("_cancel"))
    return (offers.join(acc.withColumnRenamed("accept_offer_hash", "_accept"), "_accept", "left")
            .join(can.withColumnRenamed("cancel_offer_hash", "_cancel"), "_cancel", "left")
            .join(brn, "nft_token_id", "left")
            .select(*LIFECYCLE_COLUMNS).distinct())


def token_history(lifecycle: DataFrame, newest_first: bool = True) -> DataFrame:
    """Up to four events per lifecycle row, those with an account, newest first within a token."""
    def event(action, account, date, is_sell_offer):
        return F.struct(F.lit(action).alias("action"), F.col(account).alias("account"), F.col(date).alias("d"),
                        is_sell_offer.alias("is_sell_offer"))

    no_side = F.lit(None).cast("boolean")
    events = F.array(
        event("CREATE_OFFER", "account", "offer_date", F.col("is_sell_offer")),
        event("ACCEPT_OFFER", "accept_offer_account", "accept_offer_date", no_side),
        event("CANCEL_OFFER", "cancel_offer_account", "cancel_offer_date", no_side),
        event("TOKEN_BURN", "burn_offer_account", "burn_offer_date", no_side),
    )
    out = (lifecycle.select("nft_token_id", F.inline(events))
           .filter(F.col("account").isNotNull())
           .select("nft_token_id", "action", "account", fx.ledger_unix("d").alias("date"), "is_sell_offer"))
    return out.orderBy("nft_token_id", F.desc("date")) if newest_first else out


def token_lookup(history: DataFrame, token_id: str) -> DataFrame:
    """One token's history: the shared plan with a filter that Spark pushes to the scan."""
    return history.filter(F.col("nft_token_id") == F.lit(token_id))
