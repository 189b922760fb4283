"""Hot keys: one token and one account hold a third of all rows.  Results must stay
exact while the plans split those groups (partial aggregates, sliced paging)."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from nftally.operators import backfill, ownership, pricing
from nftally.plans import ownership_jobs, summaries
from tests.oracle import compare


@pytest.fixture(scope="module")
def hot_root(sf001):
    root = tempfile.mkdtemp(prefix="nftally-hot-")
    for name in ["registry", "denylist", "burns", "cancels"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    offers = pq.read_table(os.path.join(sf001, "offers.parquet"))
    hot = pc.equal(pc.bit_wise_and(offers["seq"], pa.scalar(3, pa.int64())), pa.scalar(0, pa.int64()))
    offers = offers.set_column(offers.schema.get_field_index("nft_token_id"), "nft_token_id",
                               pc.if_else(hot, pa.scalar("HOT-TOKEN"), offers["nft_token_id"]))
    pq.write_table(offers, os.path.join(root, "offers.parquet"))
    accepts = pq.read_table(os.path.join(sf001, "accepts.parquet"))
    # Chosen by hash so that replayed copies of an accept stay identical.
    by_hash = pa.array([h[0] in "01234" for h in accepts["hash"].to_pylist()])
    accepts = accepts.set_column(accepts.schema.get_field_index("account"), "account",
                                 pc.if_else(by_hash, pa.scalar("rHOT"), accepts["account"]))
    pq.write_table(accepts, os.path.join(root, "accepts.parquet"))
    return root


@pytest.mark.parametrize("job,sql", [
    (summaries.token_price_summary, pricing.TOKEN_PRICE_SUMMARY_SQL),
    (summaries.token_volume_summary, pricing.TOKEN_VOLUME_SUMMARY_SQL),
    (summaries.issuer_price_history, backfill.ISSUER_PRICE_HISTORY_SQL),
    (ownership_jobs.current_owner, ownership.CURRENT_OWNER_SQL),
    (ownership_jobs.account_activity, ownership.ACCOUNT_ACTIVITY_SQL),
    (ownership_jobs.account_holdings, ownership.ACCOUNT_HOLDINGS_SQL),
], ids=["token_price_summary", "token_volume_summary", "issuer_price_history", "current_owner",
        "account_activity", "account_holdings"])
def test_hot_keys_stay_exact(spark, hot_root, job, sql):
    compare(job(spark, hot_root), hot_root, sql)


def test_hot_account_spans_several_slices(spark, hot_root):
    from pyspark.sql import functions as F
    rows = ownership_jobs.account_activity(spark, hot_root).filter(F.col("account") == "rHOT")
    positions = sorted(r.position for r in rows.collect())
    # More rows than one of the 8 range slices holds on average, numbered without gaps.
    assert len(positions) > 968 // 8 and positions == list(range(1, len(positions) + 1))
