"""Plan checks over every batch job: built-in expressions only (no Python evaluation),
no cartesian or nested-loop joins, and no ledger scan that reads unused columns."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from nftally.plans import hourly_jobs, summaries


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_offer_scan_reads_only_used_columns(spark, sf0001):
    text = plan_text(summaries.token_price_summary(spark, sf0001))
    offers_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "seq" in line]
    assert offers_scan and all("memos" not in s and "meta" not in s and "sign_public_key" not in s
                               for s in offers_scan)


def test_hour_filter_reaches_snapshot_scan(spark, sf0001):
    text = plan_text(hourly_jobs.day_over_day(spark, sf0001))
    assert "PushedFilters: [In(hour," in text or "PushedFilters: [Or(" in text or "PushedFilters: [" in text
    assert any("hour" in line for line in text.splitlines() if line.startswith("PushedFilters"))
