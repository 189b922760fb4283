"""Published hourly collection snapshots: day-over-day pairs, change figures,
ranking and marketplace totals.

Everything here first narrows the snapshot table to a few hours (a filter Spark
pushes into the Parquet scan) or aggregates it per hour, so windows without a
partition key only ever see one row per tracked issuer or one row per hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.constants import DAY, HOUR, WEEK
from nftally.functions import ledger as fx
from nftally.operators.common import ordered_positions

PRICE_COLUMNS = ["pricexrp", "floor_price_xrp", "mid_price_xrp", "max_buy_offer_xrp"]
PAIRED_COLUMNS = ["holder_count", "market_cap"] + PRICE_COLUMNS

T_SQL = "TIMESTAMPTZ '2024-01-30 23:00:00+00'"

DAY_OVER_DAY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM collection_hours),
c AS (SELECT * FROM r WHERE hour = {T_SQL} AND name IS NOT NULL),
p AS (SELECT * FROM r WHERE hour = {T_SQL} - INTERVAL 24 HOUR),
any_p AS (SELECT count(*) > 0 AS has FROM p)
SELECT c.issuer, regexp_replace(c.name, '^\\s+|\\s+$', '', 'g') AS name, c.twitter,
  {", ".join(f"c.{x}, CASE WHEN any_p.has THEN p.{x} ELSE c.{x} END AS {x}_previous" for x in PAIRED_COLUMNS)}
FROM c LEFT JOIN p USING (issuer) CROSS JOIN any_p
"""


def _dir_sql(c):
    return f"CAST(coalesce(sign({c} - {c}_previous), 0) AS INTEGER)"


def _pct_sql(c):
    return (f"CASE WHEN {c}_previous <> 0 THEN round_even(abs(({c} - {c}_previous) / {c}_previous * 100), 2) END")


CHANGE_METRICS_SQL = f"""
WITH d AS ({DAY_OVER_DAY_SQL})
SELECT issuer, holder_count AS holders, {_dir_sql('holder_count')} AS holders_direction,
       market_cap / 1000000 AS market_cap_xrp, {_dir_sql('market_cap')} AS market_cap_direction,
       {", ".join(f"{c} / 1000000 AS {n}_xrp, {_dir_sql(c)} AS {n}_direction, {_pct_sql(c)} AS {n}_pct"
                  for c, n in zip(PRICE_COLUMNS, ["price", "floor", "mid", "max_buy"]))}
FROM d
"""

RANK_BY_MARKET_CAP_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM collection_hours
           WHERE hour = {T_SQL} AND issuer IN (SELECT issuer_account FROM registry))
SELECT issuer, CAST(row_number() OVER (ORDER BY issuer) - 1 AS INTEGER) AS id,
       CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, issuer) AS INTEGER) AS rank
FROM r
"""

MARKET_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM collection_hours
           WHERE hour BETWEEN {T_SQL} - INTERVAL 719 HOUR AND {T_SQL}),
price AS (SELECT issuer, pricexrp AS cur FROM r WHERE hour = {T_SQL})
SELECT CAST(epoch(r.hour) AS BIGINT) AS x, CAST(sum(holder_count) AS BIGINT) AS holders,
       CAST(sum(supply) AS BIGINT) AS supply, coalesce(sum(circulation * price.cur / 1000000), 0) AS market_cap
FROM r LEFT JOIN price USING (issuer)
WHERE r.twitter IS NOT NULL AND r.twitter <> ''
GROUP BY r.hour
"""

MARKET_LAST_POINTS_SQL = f"""
WITH t AS ({MARKET_TOTALS_SQL}),
o AS (SELECT x, market_cap AS y, row_number() OVER (ORDER BY x DESC) AS rn FROM t)
SELECT CAST(n AS INTEGER) AS n, x, y FROM o, (VALUES (24), (168), (672)) v(n) WHERE rn <= n
"""

MARKET_LAST_HOURS_SQL = f"""
WITH t AS ({MARKET_TOTALS_SQL}),
l AS (SELECT max(x) AS l FROM t),
v AS (SELECT * FROM (VALUES ('holders', 24), ('holders', 168), ('supply', 168)) v(metric, n))
SELECT v.metric, CAST(v.n AS INTEGER) AS n, t.x,
       CAST(CASE WHEN v.metric = 'holders' THEN t.holders ELSE t.supply END AS DOUBLE) AS y
FROM t, l, v
WHERE (l.l - t.x) % 3600 = 0 AND (l.l - t.x) // 3600 < v.n AND t.x <= l.l
"""


def _change_sql(b):
    return (f"current_value - {b} AS {b[:-5]}_diff, "
            f"CASE WHEN {b} = 0 THEN 0.01 ELSE (current_value - {b}) / ({b} * 100) END AS {b[:-5]}_ratio, "
            f"CAST(sign(current_value - {b}) AS INTEGER) AS {b[:-5]}_direction")


PERIOD_CHANGE_SQL = f"""
WITH t AS ({MARKET_TOTALS_SQL}),
s AS (SELECT 'holders' AS metric, x, CAST(holders AS DOUBLE) AS y FROM t
      UNION ALL SELECT 'supply', x, CAST(supply AS DOUBLE) FROM t
      UNION ALL SELECT 'market_cap', x, market_cap FROM t),
l AS (SELECT max(x) AS l FROM t),
b AS (
  SELECT metric, arg_max_null(y, x) AS current_value,
         max(y) FILTER (WHERE x = l.l - 86400) AS day_base,
         coalesce(max(y) FILTER (WHERE x = l.l - 604800), 0) AS week_base,
         arg_min_null(y, x) AS all_base
  FROM s, l GROUP BY metric)
SELECT metric, current_value, {_change_sql('day_base')}, {_change_sql('week_base')}, {_change_sql('all_base')}
FROM b
"""


def distinct_snapshots(collection_hours: DataFrame) -> DataFrame:
    """Snapshot rows with exact repeats removed."""
    return collection_hours.distinct()


def day_over_day(collection_hours: DataFrame, as_of: datetime) -> DataFrame:
    """Each issuer's snapshot at ``as_of`` beside its snapshot 24 hours earlier.

    If the earlier hour is missing altogether, the previous values repeat the
    current ones; an issuer missing from an existing earlier hour gets NULLs.
    """
    prev_at = as_of - timedelta(hours=24)
    rows = distinct_snapshots(collection_hours.filter(
        F.col("hour").isin(fx.lit_ts(as_of), fx.lit_ts(prev_at))))
    cur = rows.filter((F.col("hour") == fx.lit_ts(as_of)) & F.col("name").isNotNull())
    prev_rows = rows.filter(F.col("hour") == fx.lit_ts(prev_at))
    prev = prev_rows.select("issuer", *[F.col(c).alias(f"{c}_previous") for c in PAIRED_COLUMNS])
    has_prev = prev_rows.agg(F.count(F.lit(1)) > 0).scalar()
    joined = cur.join(prev, "issuer", "left")
    out = ["issuer", fx.strip_white_space("name").alias("name"), "twitter"]
    for c in PAIRED_COLUMNS:
        out += [c, F.when(has_prev, F.col(f"{c}_previous")).otherwise(F.col(c)).alias(f"{c}_previous")]
    return joined.select(*out)


def change_metrics(pairs: DataFrame) -> DataFrame:
    """Values in XRP, directions and price percentage changes from day-over-day pairs."""
    out = ["issuer", F.col("holder_count").alias("holders"),
           fx.direction("holder_count", "holder_count_previous").alias("holders_direction"),
           fx.drops_to_xrp("market_cap").alias("market_cap_xrp"),
           fx.direction("market_cap", "market_cap_previous").alias("market_cap_direction")]
    for c, name in zip(PRICE_COLUMNS, ["price", "floor", "mid", "max_buy"]):
        out += [fx.drops_to_xrp(c).alias(f"{name}_xrp"),
                fx.direction(c, f"{c}_previous").alias(f"{name}_direction"),
                fx.percent_change(c, f"{c}_previous").alias(f"{name}_pct")]
    return pairs.select(*out)


def rank_by_market_cap(collection_hours: DataFrame, registry: DataFrame, as_of: datetime) -> DataFrame:
    """Tracked issuers at ``as_of`` ranked 1..N by market cap (NULL last, ties by issuer);
    ``id`` is the 0-based position in issuer order.

    Both numberings are global orders over all issuers; they are computed with
    range-partitioned slices, so the number of issuers is not limited by one task.
    """
    rows = (distinct_snapshots(collection_hours.filter(F.col("hour") == fx.lit_ts(as_of)))
            .join(registry.select(F.col("issuer_account").alias("issuer")).distinct(), "issuer", "left_semi")
            .select("issuer", "market_cap"))
    by_issuer = ordered_positions(rows.select("issuer"), [], [F.asc("issuer")], "id")
    by_cap = ordered_positions(rows, [], [F.desc_nulls_last("market_cap"), F.asc("issuer")], "rank")
    return by_issuer.join(by_cap.select("issuer", "rank"), "issuer").select(
        "issuer", (F.col("id") - 1).cast("int").alias("id"), F.col("rank").cast("int").alias("rank"))


def market_totals(collection_hours: DataFrame, as_of: datetime, hours: int = 720) -> DataFrame:
    """Hourly sums of holders, supply and circulation valued at each issuer's current price.

    Rows without a handle are left out; an issuer without a row at ``as_of`` adds
    nothing to market cap.  Hours with no rows are absent.
    """
    start = as_of - timedelta(hours=hours - 1)
    rows = distinct_snapshots(collection_hours.filter(F.col("hour").between(fx.lit_ts(start), fx.lit_ts(as_of))))
    price = rows.filter(F.col("hour") == fx.lit_ts(as_of)).select("issuer", F.col("pricexrp").alias("_price"))
    kept = rows.filter(F.col("twitter").isNotNull() & (F.col("twitter") != ""))
    return kept.join(price, "issuer", "left").groupBy("hour").agg(
        F.sum("holder_count").cast("long").alias("holders"),
        F.sum("supply").cast("long").alias("supply"),
        F.coalesce(F.sum(F.col("circulation") * F.col("_price") / 1_000_000.0), F.lit(0.0)).alias("market_cap"),
    ).select(F.unix_seconds("hour").alias("x"), "holders", "supply", "market_cap")


def long_series(totals: DataFrame) -> DataFrame:
    """Marketplace totals as ``(metric, x, y)`` points."""
    return totals.select("x", F.col("holders").cast("double").alias("holders"),
                         F.col("supply").cast("double").alias("supply"), "market_cap").unpivot(
        "x", ["holders", "supply", "market_cap"], "metric", "y").select("metric", "x", "y")


def last_points(series: DataFrame, sizes=(24, 168, 672)) -> DataFrame:
    """The last ``n`` rows of each series for every ``n``, whatever hours they span.

    The numbering window is per metric over hourly points, bounded by the horizon.
    """
    order = Window.partitionBy("metric").orderBy(F.desc("x"))
    ranked = series.withColumn("_rn", F.row_number().over(order))
    extra = [c for c in series.columns if c not in ("metric", "x", "y")]
    return (ranked.withColumn("n", F.explode(F.array(*[F.lit(n) for n in sizes])))
            .filter(F.col("_rn") <= F.col("n")).select("metric", "n", "x", "y", *extra))


def last_hours(series: DataFrame, views) -> DataFrame:
    """Points a whole number of hours, fewer than ``n``, before each series' last point; gaps skipped."""
    last = F.max("x").over(Window.partitionBy("metric"))
    wanted = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(n).alias("n")) for m, n in views])
    age = F.col("_last") - F.col("x")
    return (series.withColumn("_last", last).withColumn("_v", F.explode(wanted))
            .filter(F.col("_v.m") == F.col("metric")).withColumn("n", F.col("_v.n"))
            .filter((age >= 0) & (F.pmod(age, F.lit(HOUR)) == 0) & (F.floor(age / HOUR) < F.col("n")))
            .select("metric", "n", "x", "y", *[c for c in series.columns if c not in ("metric", "x", "y")]))


def period_change(series: DataFrame) -> DataFrame:
    """Per metric: last value against exactly a day ago, a week ago (0 if absent) and the first point.

    The chart ratio is ``diff / (base * 100)``, 0.01 for a zero base; day figures are
    NULL without a point exactly 24 hours back.
    """
    x, y = F.col("x"), F.col("y")
    # The last point per metric is a window over that metric's points (one per hour).
    bases = series.withColumn("_last", F.max("x").over(Window.partitionBy("metric"))).groupBy("metric").agg(
        F.max_by("y", "x").alias("current_value"),
        F.max(F.when(x == F.col("_last") - DAY, y)).alias("day_base"),
        F.coalesce(F.max(F.when(x == F.col("_last") - WEEK, y)), F.lit(0.0)).alias("week_base"),
        F.min_by("y", "x").alias("all_base"))
    out = ["metric", "current_value"]
    for name in ["day", "week", "all"]:
        base = F.col(f"{name}_base")
        diff = F.col("current_value") - base
        out += [diff.alias(f"{name}_diff"), fx.chart_ratio(diff, base, 0.01).alias(f"{name}_ratio"),
                fx.sign_int(diff).alias(f"{name}_direction")]
    return bases.select(*out)


def clean_snapshot(snapshot: DataFrame, style: str = "lower", keep_without_handle: bool = False) -> DataFrame:
    """Normalize a read snapshot: header case (``"lower"`` or ``"title"``), names without
    surrounding white space, and rows without a handle dropped unless asked to keep them."""
    def rename(c: str) -> str:
        return c.lower() if style == "lower" else "_".join(part.capitalize() for part in c.split("_"))

    out = snapshot.toDF(*[rename(c) for c in snapshot.columns])
    name_col, handle_col = rename("name"), rename("twitter")
    if name_col in out.columns:
        out = out.withColumn(name_col, fx.strip_white_space(name_col))
    if not keep_without_handle and handle_col in out.columns:
        out = out.filter(F.col(handle_col).isNotNull() & (F.col(handle_col) != ""))
    return out


CHANGE_COLUMNS = ["current_value"] + [f"{p}_{m}" for p in ("day", "week", "all")
                                      for m in ("diff", "ratio", "direction")]


def with_period_change(series: DataFrame) -> DataFrame:
    """Each point with its metric's change figures (as :func:`period_change`) as columns,
    computed with windows over the metric's points instead of a join."""
    w = Window.partitionBy("metric")
    x, y = F.col("x"), F.col("y")
    based = (series.withColumn("_last", F.max("x").over(w))
             .withColumn("current_value", F.max_by("y", "x").over(w))
             .withColumn("day_base", F.max(F.when(x == F.col("_last") - DAY, y)).over(w))
             .withColumn("week_base", F.coalesce(F.max(F.when(x == F.col("_last") - WEEK, y)).over(w), F.lit(0.0)))
             .withColumn("all_base", F.min_by("y", "x").over(w)))
    for name in ["day", "week", "all"]:
        base = F.col(f"{name}_base")
        diff = F.col("current_value") - base
        based = based.withColumns({f"{name}_diff": diff, f"{name}_ratio": fx.chart_ratio(diff, base, 0.01),
                                   f"{name}_direction": fx.sign_int(diff)})
    return based.select("metric", "x", "y", *CHANGE_COLUMNS)
