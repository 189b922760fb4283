"""Offer state, currency and payload jobs against DuckDB, plus hand-made cases."""

from __future__ import annotations

import pytest

from nftally.functions import ledger as fx
from nftally.operators import offers as off


def test_decode_currency_cases(spark):
    df = spark.createDataFrame(
        [("534F4C4F" + "0" * 32,), ("USD",), ("5a455048" + "0" * 32,), ("FF" + "0" * 38,), ("0" * 40,)], "c string")
    got = [r.code for r in df.select(fx.decode_currency("c").alias("code")).collect()]
    assert got == ["SOLO", "USD", "ZEPH", "FF" + "0" * 38, ""]


def test_quarantine_lists_bad_images(spark, odd):
    bad = off.quarantined_images(spark.read.parquet(f"{odd}/offers.parquet"))
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons == {"missing_offer_index", "non_numeric_amount"}
