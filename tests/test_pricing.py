"""Price, volume and sales summaries against DuckDB, plus hand-made cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from nftally.constants import RUN_HOUR
from nftally.functions import ledger as fx
from nftally.operators import offers as off
from nftally.operators import pricing, sales
from nftally.plans import summaries
from tests.oracle import compare

CASES = [
    (summaries.token_price_summary, pricing.TOKEN_PRICE_SUMMARY_SQL),
    (summaries.token_volume_summary, pricing.TOKEN_VOLUME_SUMMARY_SQL),
    (summaries.burn_marking, pricing.BURN_MARKING_SQL),
    (summaries.burn_marked_volume, pricing.BURN_MARKED_VOLUME_SQL),
    (summaries.issuer_price_snapshot, pricing.ISSUER_PRICE_SNAPSHOT_SQL),
    (summaries.project_price_snapshot, pricing.PROJECT_PRICE_SNAPSHOT_SQL),
    (summaries.project_volume_snapshot, pricing.PROJECT_VOLUME_SNAPSHOT_SQL),
    (summaries.token_sales_summary, sales.TOKEN_SALES_SUMMARY_SQL),
    (summaries.sales_total_snapshot, sales.SALES_TOTAL_SNAPSHOT_SQL),
    (summaries.price_summary_merge, pricing.PRICE_SUMMARY_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_duckdb(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        compare(job(spark, root), root, sql)


def _offer(spark, rows):
    cols = ["offer_index", "seq", "nft_token_id", "issuer", "taxon", "is_sell_offer", "amount", "currency",
            "xrp_amount", "accept_offer_hash", "cancel_offer_hash"]
    return spark.createDataFrame(
        rows, "offer_index string, seq long, nft_token_id string, issuer string, taxon long, is_sell_offer boolean,"
              " amount string, currency string, xrp_amount decimal(38,6), accept_offer_hash string,"
              " cancel_offer_hash string").select(*cols)


def test_floor_and_bid_hand_case(spark):
    # Open asks 0, 30, 50; cancelled ask 10; open bids 5, 20 -> floor 30, max buy 20.
    rows = [("a0", 1, "t", "rI", 1, True, "0", "", None, None, None),
            ("a30", 2, "t", "rI", 1, True, "30", "", None, None, None),
            ("a50", 3, "t", "rI", 1, True, "50", "", None, None, None),
            ("a10", 4, "t", "rI", 1, True, "10", "", None, None, "C1"),
            ("b5", 5, "t", "rI", 1, False, "5", "", None, None, None),
            ("b20", 6, "t", "rI", 1, False, "20", "", None, None, None)]
    got = pricing.token_prices(off.current_offers(_offer(spark, rows))).collect()
    assert [(r.floor_price, r.max_buy_offer) for r in got] == [(30.0, 20.0)]
    # Accepting the ask of 30 raises the floor to 50 (a later image of the same offer).
    rows.append(("a30", 7, "t", "rI", 1, True, "30", "", None, "A1", None))
    got = pricing.token_prices(off.current_offers(_offer(spark, rows))).collect()
    assert [(r.floor_price, r.max_buy_offer) for r in got] == [(50.0, 20.0)]


def test_one_sided_mid(spark):
    # One ask of 30 and no bids: issuer mid is 0, project mid is 15.
    summary = spark.createDataFrame([("t", "rI", 1, 30.0, None)],
                                    "nft_token_id string, issuer string, taxon long, floor_price double,"
                                    " max_buy_offer double")
    hour = fx.lit_ts(RUN_HOUR)
    issuer = pricing.issuer_prices(summary, hour).first()
    project = pricing.project_prices(summary, hour).first()
    assert (issuer.floor_price, issuer.max_buy_offer, issuer.mid_price) == (30.0, 0.0, 0.0)
    assert (project.floor_price, project.mid_price) == (30.0, 15.0)


def test_replayed_images_count_once_and_late_image_loses(spark):
    rows = [("o1", 5, "t", "rI", 1, True, "100", "", None, None, None),
            ("o1", 5, "t", "rI", 1, True, "100", "", None, None, None),
            ("o1", 3, "t", "rI", 1, True, "999", "", None, None, None)]
    cur = off.current_offers(_offer(spark, rows)).collect()
    assert len(cur) == 1 and cur[0].amount == "100"


def test_volume_rounds_half_away_from_zero(spark):
    rows = [("o1", 1, "t", "rI", 1, True, "2.5", "", None, "A", None),
            ("o2", 2, "u", "rI", 1, True, "x", "USD", Decimal("3.5"), "B", None),
            ("o3", 3, "w", "rI", 1, True, "n/a", "", None, "C", None)]
    got = {r.nft_token_id: r.volume for r in pricing.token_volume(off.current_offers(_offer(spark, rows))).collect()}
    assert got == {"t": 3, "u": 4, "w": None}


def test_merge_keeps_stale_rows_and_takes_null_updates(spark):
    schema = "nft_token_id string, issuer string, taxon long, floor_price double, max_buy_offer double"
    previous = spark.createDataFrame([("a", "i", 1, 10.0, 5.0), ("b", "i", 1, 7.0, 1.0)], schema)
    update = spark.createDataFrame([("a", "i", 1, None, 6.0), ("c", "i", 2, 3.0, None)], schema)
    got = {r.nft_token_id: (r.floor_price, r.max_buy_offer, r.source)
           for r in pricing.merge_price_summary(previous, update).collect()}
    assert got == {"a": (None, 6.0, "update"), "b": (7.0, 1.0, "previous"), "c": (3.0, None, "update")}


def test_burn_marking_latest_burn_and_no_inserts(spark):
    summary = spark.createDataFrame([("t1", "i", 1, 1.0, 1.0), ("t2", "i", 1, 2.0, 2.0)],
                                    "nft_token_id string, issuer string, taxon long, floor_price double,"
                                    " max_buy_offer double")
    burns = spark.createDataFrame([("B1", "t1", 10), ("B3", "t1", 20), ("B2", "t1", 20), ("B9", "t9", 1)],
                                  "hash string, nft_token_id string, date long")
    got = {r.nft_token_id: r.burn_offer_hash for r in pricing.mark_burned(summary, burns).collect()}
    assert got == {"t1": "B3", "t2": None}


def test_price_plan_prunes_columns_and_has_no_python(spark, sf001):
    plan = summaries.issuer_price_snapshot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "memos" not in plan and "meta," not in plan


def test_sales_history_against_duckdb(spark, sf001):
    t_accepts = spark.read.parquet(f"{sf001}/accepts.parquet")
    t_offers = spark.read.parquet(f"{sf001}/offers.parquet")
    first = int(RUN_HOUR.timestamp()) - 719 * 3600
    got = sales.hourly_sales_history(t_accepts, t_offers, first, 720)
    compare(got, sf001, sales.SALES_HISTORY_SQL)
    values = [r.sales for r in got.orderBy("hour").collect()]
    assert values == sorted(values) and len(values) == 720


def test_issuer_price_history_against_brute_force(spark, sf001, odd):
    from nftally.operators import backfill
    for root in (sf001, odd):
        compare(summaries.issuer_price_history(spark, root), root, backfill.ISSUER_PRICE_HISTORY_SQL)
        compare(summaries.project_price_history(spark, root), root, backfill.PROJECT_PRICE_HISTORY_SQL)


def test_dyadic_cover_is_exact(spark):
    from pyspark.sql import functions as F
    from nftally.operators.backfill import dyadic_blocks
    pairs = [(a, b) for a in range(0, 40) for b in range(a + 1, 41)] + [(0, 720), (5, 719), (511, 513)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", F.inline(dyadic_blocks(F.col("a"), F.col("b"), 10))).collect()
    cover = {}
    for r in got:
        cover.setdefault((r.a, r.b), []).append(range(r.i * 2 ** r.l, (r.i + 1) * 2 ** r.l))
    for a, b in pairs:
        hours = sorted(h for blk in cover[(a, b)] for h in blk)
        assert hours == list(range(a, b)), (a, b)
        assert len(cover[(a, b)]) <= 2 * 10


def test_history_late_image_and_burn(spark):
    from datetime import datetime, timezone
    from nftally.operators import backfill
    h0 = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp())

    def at(hour, minute=0):
        return datetime.fromtimestamp(h0 + hour * 3600 + minute * 60, tz=timezone.utc)

    offers = spark.createDataFrame([
        ("o1", 2, at(0, 5), "t", "rI", 1, True, "50", "", None, None, None),
        ("o1", 1, at(2, 0), "t", "rI", 1, True, "10", "", None, None, None),   # late, older image: ignored
        ("o1", 3, at(3, 30), "t", "rI", 1, True, "40", "", None, None, None),  # price cut at hour 3
        ("o2", 4, at(1, 0), "t", "rI", 1, False, "20", "", None, None, None),
        ("o2", 5, at(4, 0), "t", "rI", 1, False, "20", "", None, "A", None),   # bid accepted at hour 4
    ], "offer_index string, seq long, written_at timestamp, nft_token_id string, issuer string, taxon long,"
       " is_sell_offer boolean, amount string, currency string, xrp_amount decimal(38,6),"
       " accept_offer_hash string, cancel_offer_hash string")
    burns = spark.createDataFrame([("t", at(6, 10))], "nft_token_id string, written_at timestamp")
    denylist = spark.createDataFrame([], "offer_index string")
    registry = spark.createDataFrame([("rI",)], "issuer_account string")
    got = {int(r.hour.replace(tzinfo=timezone.utc).timestamp() - h0) // 3600: (r.floor_price, r.max_buy_offer)
           for r in backfill.issuer_price_history(offers, burns, denylist, registry, h0, 8).collect()}
    assert got == {0: (50.0, 0.0), 1: (50.0, 20.0), 2: (50.0, 20.0), 3: (40.0, 20.0), 4: (40.0, 0.0),
                   5: (40.0, 0.0)}
