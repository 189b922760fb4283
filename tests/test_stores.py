"""Stored-table maintenance: each step commits a new version, reruns change nothing,
and the stored result equals the batch job."""

from __future__ import annotations

from nftally.plans import ownership_jobs, stores
from tests.oracle import assert_same


def test_ownership_store_rerun(spark, sf001, scratch_dir):
    activity, owners, pending = stores.store_ownership(spark, sf001, scratch_dir)
    activity2, owners2, _ = stores.store_ownership(spark, sf001, scratch_dir)
    assert_same(activity2, ownership_jobs.ownership_backfill(spark, sf001).toPandas())
    assert_same(owners2, ownership_jobs.current_owner(spark, sf001).toPandas())
    assert_same(pending, ownership_jobs.pending_accepts(spark, sf001).toPandas())
    assert activity.count() == activity2.count()
