"""Token marketplace analytics on Spark.

Batch and streaming jobs over a ledger's offer change feed, accepts, cancels and
burns, together with issuer inventories, fetched API payloads, social posts and
published hourly snapshots.  Every job is a DataFrame plan: it takes tables,
returns a DataFrame and leaves partitioning, join strategy and spill to Spark.
"""

from nftally.constants import LEDGER_EPOCH_OFFSET, DROPS_PER_XRP, RUN_HOUR

__all__ = ["LEDGER_EPOCH_OFFSET", "DROPS_PER_XRP", "RUN_HOUR"]
