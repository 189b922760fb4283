"""Trades, ownership, lookups and history against DuckDB, plus hand-made cases."""

from __future__ import annotations

import pytest

from nftally.operators import history as hist
from nftally.operators import offers as off
from nftally.operators import ownership as own
from nftally.plans import ownership_jobs as jobs
from tests.oracle import compare

CASES = [
    (jobs.trades, own.TRADES_SQL),
    (jobs.ownership_backfill, own.OWNERSHIP_BACKFILL_SQL),
    (jobs.current_owner, own.CURRENT_OWNER_SQL),
    (jobs.pending_accepts, own.PENDING_ACCEPTS_SQL),
    (jobs.account_activity, own.ACCOUNT_ACTIVITY_SQL),
    (jobs.account_holdings, own.ACCOUNT_HOLDINGS_SQL),
    (jobs.offer_lifecycle, hist.OFFER_LIFECYCLE_SQL),
    (jobs.token_history, hist.TOKEN_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_duckdb(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        compare(job(spark, root), root, sql)


OFFER_SCHEMA = ("offer_index string, seq long, tx_hash string, account string, nft_token_id string, issuer string,"
                " taxon long, is_sell_offer boolean, amount string, currency string, xrp_amount decimal(38,6),"
                " date long, accept_offer_hash string, cancel_offer_hash string")
ACCEPT_SCHEMA = "hash string, account string, date long, buy_offer string, sell_offer string"


def test_two_accounts_swap_tokens(spark):
    # account1 sells token-x to account2; account2 sells token-y to account1.
    offers = spark.createDataFrame([
        ("o1", 1, "t1", "account1", "token-x", "rI", 1, True, "10", "", None, 100, "A1", None),
        ("o2", 2, "t2", "account2", "token-y", "rI", 1, True, "20", "", None, 110, "A2", None)], OFFER_SCHEMA)
    accepts = spark.createDataFrame([("A1", "account2", 200, "", "o1"), ("A2", "account1", 210, "", "o2")],
                                    ACCEPT_SCHEMA)
    activity = own.owner_activity(own.trades(accepts, off.current_offers(offers)))
    assert activity.count() == 4
    owners = {r.nft_token_id: r.owner_address for r in own.current_owner(activity).collect()}
    assert owners == {"token-x": "account2", "token-y": "account1"}


def test_late_older_accept_never_moves_ownership_back(spark):
    offers = spark.createDataFrame([
        ("o1", 1, "t1", "s1", "tok", "rI", 1, True, "10", "", None, 50, "A200", None),
        ("o2", 2, "t2", "s2", "tok", "rI", 1, True, "10", "", None, 60, "A100", None)], OFFER_SCHEMA)
    accepts = spark.createDataFrame([("A200", "late-buyer", 200, "", "o1"), ("A100", "early-buyer", 100, "", "o2")],
                                    ACCEPT_SCHEMA)
    activity = own.owner_activity(own.trades(accepts, off.current_offers(offers)))
    assert activity.count() == 4
    assert own.current_owner(activity).first().owner_address == "late-buyer"


def test_brokered_accept_prefers_buy_offer(spark):
    offers = spark.createDataFrame([
        ("s1", 1, "t1", "seller", "tok", "rI", 1, True, "10", "", None, 50, "A1", None),
        ("b1", 2, "t2", "buyer", "tok", "rI", 1, False, "12", "", None, 60, "A1", None)], OFFER_SCHEMA)
    accepts = spark.createDataFrame([("A1", "broker", 100, "b1", "s1"), ("A1", "broker", 100, "b1", "s1")],
                                    ACCEPT_SCHEMA)
    rows = own.trades(accepts, off.current_offers(offers)).collect()
    assert len(rows) == 1 and rows[0].offer_index == "b1"
    assert (rows[0].buyer, rows[0].seller) == ("buyer", "broker")


def test_backfill_rerun_adds_nothing_and_repairs_times(spark, sf001):
    t_offers = spark.read.parquet(f"{sf001}/offers.parquet")
    t_accepts = spark.read.parquet(f"{sf001}/accepts.parquet")
    current = off.current_offers(t_offers)
    first = own.backfill_ownership(t_accepts, current, own.owner_activity(own.trades(t_accepts, current)).limit(0))
    again = own.backfill_ownership(t_accepts, current, first)
    assert first.count() == again.count() == 2 * own.trades(t_accepts, current).count()


def test_paging_splits_a_hot_account(spark):
    # One account holds most rows; numbering must still be 1..n without gaps.
    rows = [("hot", f"t{i:04d}", "Acquired", 1000 - i) for i in range(950)] + \
           [("cold", f"u{i}", "Sold", i) for i in range(30)]
    df = spark.createDataFrame(rows, "account string, token_id string, action string, timestamp long")
    from pyspark.sql import functions as F
    from nftally.operators.common import ordered_positions
    got = ordered_positions(df.repartition(7), ["account"], [F.desc("timestamp"), F.asc("token_id")])
    hot = [r.position for r in got.filter("account = 'hot'").orderBy(F.desc("timestamp")).collect()]
    assert hot == list(range(1, 951))
    with pytest.raises(ValueError):
        own.lookup_page(got, "hot", 0)


def test_token_history_burn_repeats_per_offer(spark):
    offers = spark.createDataFrame([
        ("o1", 1, "t1", "a1", "tok", "rI", 1, True, "10", "", None, 50, None, None),
        ("o2", 2, "t2", "a2", "tok", "rI", 1, False, "12", "", None, 60, None, None)], OFFER_SCHEMA)
    burns = spark.createDataFrame([("B1", "tok", "rI", 70)], "hash string, nft_token_id string, account string, date long")
    accepts = spark.createDataFrame([], ACCEPT_SCHEMA)
    cancels = spark.createDataFrame([], "hash string, account string, date long")
    lc = hist.offer_lifecycle(off.current_offers(offers), accepts, cancels, burns)
    actions = sorted(r.action for r in hist.token_history(lc).collect())
    assert actions == ["CREATE_OFFER", "CREATE_OFFER", "TOKEN_BURN", "TOKEN_BURN"]
