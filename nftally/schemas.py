"""Explicit schemas of the ledger tables, landed files and payload bodies.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters without inference.
"""

from pyspark.sql import types as T

S, L, B, TS, I, D = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.IntegerType(), T.DoubleType()
DROPS = T.DecimalType(38, 6)
RATE = T.DecimalType(12, 4)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OFFERS = _struct(
    ("seq", L), ("written_at", TS), ("offer_index", S), ("tx_hash", S), ("account", S),
    ("nft_token_id", S), ("issuer", S), ("taxon", L), ("is_sell_offer", B), ("amount", S),
    ("currency", S), ("amount_issuer", S), ("date", L), ("destination", S), ("fee", S),
    ("sequence", L), ("ledger_index", L), ("flags", L), ("sign_public_key", S), ("uri", S),
    ("memos", S), ("meta", S), ("accept_offer_hash", S), ("cancel_offer_hash", S),
    ("xrp_amount", DROPS),
)

ACCEPTS = _struct(
    ("hash", S), ("account", S), ("date", L), ("buy_offer", S), ("sell_offer", S),
    ("ledger_index", L), ("written_at", TS),
)

CANCELS = _struct(("hash", S), ("account", S), ("date", L), ("offer_index", S), ("written_at", TS))

BURNS = _struct(("hash", S), ("nft_token_id", S), ("account", S), ("date", L), ("written_at", TS))

REGISTRY = _struct(
    ("sheet_row", L), ("issuer_account", S), ("project_name", S), ("website_url", S),
    ("twitter_url", S), ("taxon", L),
)

INVENTORY_TOKEN = _struct(
    ("nftoken_id", S), ("issuer", S), ("owner", S), ("taxon", L), ("sequence", L),
    ("transfer_fee", L), ("flags", L), ("uri", S),
)

INVENTORY = _struct(("page_id", L), ("issuer", S), ("fetched_at", TS), ("nfts", T.ArrayType(INVENTORY_TOKEN)))

PAYLOADS = _struct(
    ("payload_id", L), ("kind", S), ("request_key", S), ("fetched_at", TS), ("status", I), ("body", S),
)

TWEETS = _struct(
    ("tweet_id", L), ("user_id", L), ("username", S), ("created_at", S), ("retweet_count", L),
    ("like_count", L), ("profile_image_url", S),
)

DENYLIST = _struct(("offer_index", S))

COLLECTION_HOURS = _struct(
    ("hour", TS), ("issuer", S), ("name", S), ("twitter", S), ("pricexrp", D), ("floor_price_xrp", D),
    ("mid_price_xrp", D), ("max_buy_offer_xrp", D), ("volume", L), ("supply", L), ("circulation", L),
    ("holder_count", L), ("tokens_held", L), ("market_cap", D), ("held_0", L),
)

PROJECT_HOURS = _struct(("written_at", TS), ("issuer", S), ("taxon", L), ("floor_price", D), ("mid_price", D))

SALES_HOURS = _struct(("written_at", TS), ("sales", L))
LANDED_DOCUMENTS = _struct(
    ("document_id", L), ("kind", S), ("request_key", S), ("fetched_at", TS), ("status", I), ("body", S),
)
LOOKUP_REQUESTS = _struct(("request_id", L), ("requested_at", TS), ("kind", S), ("lookup_key", S), ("page", L))

TABLES = {
    "offers": OFFERS,
    "accepts": ACCEPTS,
    "cancels": CANCELS,
    "burns": BURNS,
    "registry": REGISTRY,
    "inventory": INVENTORY,
    "payloads": PAYLOADS,
    "tweets": TWEETS,
    "denylist": DENYLIST,
    "collection_hours": COLLECTION_HOURS,
    "project_hours": PROJECT_HOURS,
    "sales_hours": SALES_HOURS,
    "landed_documents": LANDED_DOCUMENTS,
    "lookup_requests": LOOKUP_REQUESTS,
}

# Registry sheet as landed CSV (header row, the same columns).
REGISTRY_CSV = REGISTRY

# Payload bodies.  A field declared as a string receives nested JSON as its text,
# which is how both shapes of an offer Amount (drops text or an object) are read.
TX_BODY = _struct(("result", _struct(("NFTokenID", S), ("meta", S))))
TX_META = _struct(("offer_id", S))

ADDRESS_BODY = _struct(
    ("address", S), ("xaddress", S), ("inception", L), ("initial_balance", L), ("genesis", B),
    ("service", S), ("username", S), ("verified_domain", S), ("ledger_info", S),
)

BOOK_OFFER = _struct(("OfferID", S), ("NFTokenID", S), ("Amount", S))
OFFER_BOOK_BODY = _struct(
    ("offers", T.ArrayType(_struct(("buy", T.ArrayType(BOOK_OFFER)), ("sell", T.ArrayType(BOOK_OFFER))))),
)
ISSUED_AMOUNT = _struct(("value", S), ("issuer", S), ("currency", S))

TICKER_BODY = _struct(("pairs", T.ArrayType(_struct(("price_mid", D)))))

TAXONS_BODY = _struct(("issuer", S), ("taxons", T.ArrayType(L)))

# Token inventory documents as fetched: {issuer, nfts: [{NFTokenID, Issuer, Owner, ...}]}.
INVENTORY_DOC_TOKEN = _struct(
    ("NFTokenID", S), ("Issuer", S), ("Owner", S), ("Taxon", L), ("Sequence", L),
    ("TransferFee", L), ("Flags", L), ("URI", S),
)
INVENTORY_DOC = _struct(("issuer", S), ("nfts", T.ArrayType(INVENTORY_DOC_TOKEN)))

# Social feed documents as fetched: users and their timelines.
SOCIAL_USER = _struct(("id", S), ("username", S), ("profile_image_url", S))
SOCIAL_TWEET = _struct(
    ("id", S), ("author_id", S), ("created_at", S),
    ("public_metrics", _struct(("retweet_count", L), ("like_count", L))),
)
