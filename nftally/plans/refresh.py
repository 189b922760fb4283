"""Periodic refresh of the stored ledger tables, with a report of what each run changed.

A run computes every table from the ledger rows landed so far and merges it into the
stored version: new keys are inserted, held keys take the new values, and keys that
the new result lacks stay.  Each stored row says in ``change`` what the last run did
to it, so the report is a count over the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally.constants import RATE_REFRESH_AT
from nftally.functions import ledger as fx
from nftally.operators import currency as cur
from nftally.operators import offers as off
from nftally.operators import ownership as own
from nftally.operators import pricing, sales
from nftally.plans.publish import read_latest_version, rebuild
from nftally.session import run_folder
from nftally.sources.tables import Tables

TABLE_KEYS = {
    "offer_current_state": ["offer_index"],
    "token_price_summary": pricing.TOKEN_KEY,
    "token_volume_summary": pricing.TOKEN_KEY,
    "token_sales_summary": pricing.TOKEN_KEY,
    "ownership_backfill": ["accept_offer_tx_hash", "action"],
    "current_owner": ["nft_token_id"],
    "issued_amount_conversion": ["offer_index"],
    "currency_rate_refresh": ["currency"],
}


def merge_tracked(held: DataFrame, fresh: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``fresh`` into ``held`` by ``key``; ``change`` is inserted, changed, same or kept (``fresh`` lacks the key)."""
    rest = [c for c in fresh.columns if c not in key]
    both = held.select(*key, F.struct(*rest).alias("_held")).join(
        fresh.select(*key, F.struct(*rest).alias("_fresh")), list(key), "full_outer")
    change = (F.when(F.col("_held").isNull(), "inserted").when(F.col("_fresh").isNull(), "kept")
              .when(F.col("_held").eqNullSafe(F.col("_fresh")), "same").otherwise("changed"))
    merged = both.select(*key, F.coalesce("_fresh", "_held").alias("_row"), change.alias("change"))
    return merged.select(*[F.col(c) if c in key else F.col(f"_row.{c}") for c in fresh.columns], "change")


def refresh_tables(spark: SparkSession, root: str, folder: str, seen_before: datetime | None = None,
                   rates_at: datetime = RATE_REFRESH_AT) -> DataFrame:
    """Refresh all stored tables under ``folder`` from rows landed before ``seen_before`` (all when None).

    Accepts whose offer has not landed are stored as ``pending_accepts``; a later run
    resolves them.  Returns one row per table: ``table_name``, ``rows_before``,
    ``inserted``, ``changed``, ``rows_after``.  A rerun on the same rows inserts and
    changes nothing.
    """
    t = Tables(spark, root)

    def landed(rows: DataFrame, time: str) -> DataFrame:
        return rows if seen_before is None else rows.filter(F.col(time) < fx.lit_ts(seen_before))

    feed, accepts = landed(t.offers, "written_at"), landed(t.accepts, "written_at")
    quotes = cur.good_quotes(landed(t.payloads, "fetched_at"))
    # The feed and its trades are resolved once for all tables.
    current = rebuild(spark, f"{folder}/resolved_offers", off.current_offers(feed).drop("meta", "memos", "uri"))
    activity = rebuild(spark, f"{folder}/resolved_activity", own.owner_activity(own.trades(accepts, current)))
    results = {
        "offer_current_state": off.state_of(current),
        "token_price_summary": pricing.token_prices(current, t.denylist),
        "token_volume_summary": pricing.token_volume(current),
        "token_sales_summary": sales.token_sales(accepts, current),
        "ownership_backfill": activity,
        "current_owner": own.current_owner(activity),
        "issued_amount_conversion": cur.convert_issued_amounts(current, quotes),
        "currency_rate_refresh": cur.refresh_currency_rates(cur.first_seen_currencies(feed), quotes, rates_at),
    }
    rebuild(spark, f"{folder}/pending_accepts", own.pending_accepts(accepts, current))
    report = None
    for name, fresh in results.items():
        held, _ = read_latest_version(spark, f"{folder}/{name}", fresh.schema)
        if held is None:
            held = spark.createDataFrame([], fresh.schema)
        stored = rebuild(spark, f"{folder}/{name}", merge_tracked(held, fresh, TABLE_KEYS[name]))
        counts = stored.agg(
            F.count_if(F.col("change") != "inserted").alias("rows_before"), F.count_if(F.col("change") == "inserted").alias("inserted"),
            F.count_if(F.col("change") == "changed").alias("changed"), F.count("*").alias("rows_after"))
        row = counts.select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def stored_tables_refresh(spark: SparkSession, root: str,
                          first_until: datetime = datetime(2024, 1, 30, tzinfo=timezone.utc)) -> DataFrame:
    """Refresh new stored tables with the rows landed before ``first_until``, then with all, and report the second run."""
    folder = run_folder(spark, "stored-tables")
    refresh_tables(spark, root, folder, first_until)
    return refresh_tables(spark, root, folder)
