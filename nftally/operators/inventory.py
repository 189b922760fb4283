"""Issuer token inventories: flattening fetched pages and supply figures.

Pages are deduplicated by ``page_id`` and flattened with ``inline``.  Supply
figures are one grouped aggregate per issuer; the exact distinct holder count is
planned by Spark as an aggregate on (issuer, owner) followed by one on issuer, so
a popular issuer is combined map-side in both steps.  The sketch variant keeps one
HyperLogLog++ buffer per issuer instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.operators.registry import first_registry_rows

TOKEN_INVENTORY_FLATTEN_SQL = """
SELECT page_id, page_issuer, t.nftoken_id AS nft_token_id, t.issuer, t.owner, t.taxon, t.sequence,
       t.transfer_fee, t.flags, t.uri
FROM (SELECT page_id, issuer AS page_issuer, unnest(nfts) AS t
      FROM (SELECT DISTINCT ON (page_id) * FROM inventory))
"""

PROJECT_TOKENS_SQL = f"""
SELECT DISTINCT nft_token_id, issuer, uri, taxon FROM ({TOKEN_INVENTORY_FLATTEN_SQL}) WHERE taxon IS NOT NULL
"""

_SUPPLY_BASE_SQL = f"""
WITH tokens AS ({TOKEN_INVENTORY_FLATTEN_SQL}),
first_rows AS (SELECT issuer_account, arg_min_null(taxon, sheet_row) AS taxon FROM registry GROUP BY issuer_account),
kept AS (
  SELECT t.* FROM tokens t JOIN first_rows r ON r.issuer_account = t.page_issuer
  WHERE r.taxon IS NULL OR t.taxon = r.taxon)"""

ISSUER_SUPPLY_SNAPSHOT_SQL = _SUPPLY_BASE_SQL + """
SELECT TIMESTAMP '2024-01-30 23:00:00' AS hour, r.issuer_account AS issuer,
       count(k.page_issuer) AS supply,
       count(k.page_issuer) FILTER (WHERE lower(k.owner) <> lower(r.issuer_account)) AS circulation,
       count(DISTINCT k.owner) AS holders,
       count(k.page_issuer) - count(k.page_issuer) FILTER (WHERE lower(k.owner) <> lower(r.issuer_account))
         AS tokens_held
FROM first_rows r LEFT JOIN kept k ON k.page_issuer = r.issuer_account
GROUP BY r.issuer_account
"""


def distinct_pages(inventory: DataFrame) -> DataFrame:
    """Inventory pages once per ``page_id`` (pages landed twice are exact copies)."""
    return inventory.dropDuplicates(["page_id"])


def inventory_tokens(inventory: DataFrame) -> DataFrame:
    """One row per token of each distinct page, with the page's issuer beside the token's own."""
    pages = distinct_pages(inventory).select("page_id", F.col("issuer").alias("page_issuer"), F.inline("nfts"))
    return pages.select("page_id", "page_issuer", F.col("nftoken_id").alias("nft_token_id"), "issuer", "owner",
                        "taxon", "sequence", "transfer_fee", "flags", "uri")


def project_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct tokens that belong to a numbered project."""
    return tokens.filter(F.col("taxon").isNotNull()).select("nft_token_id", "issuer", "uri", "taxon").distinct()


def registry_filtered_tokens(tokens: DataFrame, registry: DataFrame) -> DataFrame:
    """Tokens of tracked issuers; the issuer's first registry row may restrict them to one taxon."""
    rules = first_registry_rows(registry).select(F.col("issuer_account").alias("page_issuer"),
                                                 F.col("taxon").alias("_only_taxon"))
    return (tokens.join(rules, "page_issuer")
            .filter(F.col("_only_taxon").isNull() | (F.col("taxon") == F.col("_only_taxon")))
            .drop("_only_taxon"))


def issuer_supply(tokens: DataFrame, registry: DataFrame, hour_col) -> DataFrame:
    """Supply, circulation (owner differs from the issuer, ignoring case), distinct holders
    (case-sensitive, issuer included) and issuer-held tokens, for every registry issuer."""
    kept = registry_filtered_tokens(tokens, registry)
    circulating = F.lower("owner") != F.lower("page_issuer")
    agg = kept.groupBy(F.col("page_issuer").alias("issuer")).agg(
        F.count(F.lit(1)).alias("supply"),
        F.count_if(circulating).alias("circulation"),
        F.count_distinct("owner").alias("holders"),
    )
    return _every_issuer(agg, registry, hour_col, ["supply", "circulation", "holders"]).withColumn(
        "tokens_held", F.col("supply") - F.col("circulation"))


def approx_issuer_holders(tokens: DataFrame, registry: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact supply and a HyperLogLog++ estimate of distinct holders per registry issuer."""
    kept = registry_filtered_tokens(tokens, registry)
    agg = kept.groupBy(F.col("page_issuer").alias("issuer")).agg(
        F.count(F.lit(1)).alias("supply"),
        F.approx_count_distinct("owner", relative_error).alias("holders_estimate"),
    )
    return _every_issuer(agg, registry, None, ["supply", "holders_estimate"])


def _every_issuer(agg: DataFrame, registry: DataFrame, hour_col, measures) -> DataFrame:
    issuers = registry.select(F.col("issuer_account").alias("issuer")).distinct()
    cols = [] if hour_col is None else [hour_col.alias("hour")]
    cols += ["issuer"] + [F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures]
    return issuers.join(agg, "issuer", "left").select(*cols)


def flatten_inventory_documents(documents: DataFrame) -> DataFrame:
    """Fetched inventory documents ``{issuer, nfts: [{NFTokenID, Issuer, Owner, ...}]}`` to token rows.

    The document fields ``issuer`` and ``Issuer`` differ only in case, so the token
    fields are renamed while reading.
    """
    return documents.select(F.col("issuer").alias("page_issuer"), F.inline_outer("nfts")).select(
        "page_issuer", F.col("NFTokenID").alias("nft_token_id"), F.col("Issuer").alias("issuer"),
        F.col("Owner").alias("owner"), F.col("Taxon").alias("taxon"), F.col("Sequence").alias("sequence"),
        F.col("TransferFee").alias("transfer_fee"), F.col("Flags").alias("flags"), F.col("URI").alias("uri"))

