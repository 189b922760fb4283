"""Tables that live in the state of a stream.

Spark keeps the state of a stateful query in its checkpoint, writes only what a
micro-batch changed and restores it after a stop.  The streams here need no output
besides: their tables are read back from that state.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal, localcontext

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def keep_in_state(stream: DataFrame, checkpoint: str, name: str, mode: str = "update") -> None:
    """Process everything landed so far into the state under ``checkpoint`` and stop.

    Streams whose state feeds another state need ``mode`` append.
    """
    conf = stream.sparkSession.conf
    before = conf.get(PROVIDER)
    # Keyed state in several variables needs this provider; a query keeps the one it began with.
    conf.set(PROVIDER, ROCKSDB)
    try:
        query = (stream.writeStream.queryName(name).format("noop").outputMode(mode)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(PROVIDER, before)


def read_state(spark: SparkSession, checkpoint: str, variable: str | None = None) -> DataFrame:
    """Keys and values in the state of a stopped or running query, as of its last complete batch."""
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    return reader.load(checkpoint).select("key.*", "value.*")


class OfferBook(StatefulProcessor):
    """The latest image of every offer of a key, and a summary that follows its changes.

    Rows have ``offer_index``, ``seq`` and the columns of ``fields``.  An image with a smaller
    ``seq`` than the one held changes nothing, so replays and late images do no harm.  Short
    books lie in one value beside the summary; the offers of longer ones have entries of their
    own, of which a micro-batch reads only those it brings images for.  Nothing is put out:
    readers take the summaries from the state.
    """

    fields: str
    summary_fields: str

    def __init__(self, short: int):
        self.short = short

    def init(self, handle: StatefulProcessorHandle) -> None:
        image = f"seq long, {self.fields}"
        packed = f"offer_index string, {image}".replace(" ", ":").replace(",:", ",")
        self.summary = handle.getValueState("summary", f"{self.summary_fields}, offers array<struct<{packed}>>")
        self.entries = handle.getMapState("offers", "offer_index string", image)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        newest: dict[str, tuple] = {}
        for row in rows:
            offer, *image = row[len(key):]
            if offer not in newest or newest[offer][0] < image[0]:
                newest[offer] = tuple(image)
        *summary, packed = self.summary.get() or [[]]
        book = None if packed is None else {offer: tuple(image) for offer, *image in packed}
        changed, changes = {}, []
        for offer, image in newest.items():
            held = self.entries.getValue((offer,)) if book is None else book.get(offer)
            if held is None or held[0] < image[0]:
                changed[offer] = image
                changes.append((tuple(held[1:]) if held else None, image[1:]))
        if not changed:
            return iter(())
        if book is not None:
            book |= changed
        if book is None or len(book) > self.short:
            for offer, image in (book or changed).items():
                self.entries.updateValue((offer,), image)
            book = None
        summary = self.follow(tuple(summary) or None, changes, book)
        self.summary.update((*summary, None if book is None else [(offer, *image) for offer, image in book.items()]))
        return iter(())

    def images(self, book: dict[str, tuple] | None) -> Iterator[tuple]:
        """The latest images of all offers, without ``seq``."""
        return (image[1:] for image in (book.values() if book is not None else (tuple(x) for _, x in self.entries.iterator())))

    def follow(self, summary: tuple | None, changes: list[tuple[tuple | None, tuple]], book: dict[str, tuple] | None) -> tuple:
        """The summary after offers changed from one image (None if new) to another; ``summary`` is None for a new key."""
        raise NotImplementedError


class BestPrices(OfferBook):
    """Lowest ask and highest bid of the open offers.

    Offers are looked through again only when the best one closed or got worse.
    """

    fields = "ask double, bid double"
    summary_fields = "floor_price double, max_buy_offer double"

    def follow(self, summary: tuple | None, changes: list[tuple[tuple | None, tuple]], book: dict[str, tuple] | None) -> tuple:
        best = []
        for side, choose in enumerate((min, max)):
            held = summary[side] if summary else None
            new = [image[side] for _, image in changes if image[side] is not None]
            gone = held is not None and any(old and old[side] == held for old, _ in changes)
            if gone and (not new or choose(*new, held) == held):
                new = [image[side] for image in self.images(book) if image[side] is not None]
            elif held is not None and not gone:
                new.append(held)
            best.append(choose(new, default=None))
        return tuple(best)


class TradedVolume(OfferBook):
    """Value of the accepted offers, kept up to date by differences: what an offer counts now less what it counted before."""

    fields = "accepted int, value decimal(38,6)"
    summary_fields = "accepted long, valued long, value decimal(38,6)"

    def follow(self, summary: tuple | None, changes: list[tuple[tuple | None, tuple]], book: dict[str, tuple] | None) -> tuple:
        accepted, valued, value = summary or (0, 0, Decimal(0))
        with localcontext(Context(prec=38)):
            for old, new in changes:
                for sign, image in ((-1, old), (1, new)):
                    if image and image[0]:
                        accepted += sign
                        valued += sign * (image[1] is not None)
                        value += sign * (image[1] or 0)
            return accepted, valued, value


class ClosedOffers(StatefulProcessor):
    """The latest image of every offer; puts out which accept took it, and which one no longer does.

    Rows have ``offer_index``, ``seq``, ``hash`` (of the accept, or NULL) and what else is to be
    passed on.  An accept that an offer no longer names gets the offer's row with ``taken`` false.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.image = handle.getValueState("image", "seq long, hash string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        newest = max(rows, key=lambda row: row.seq)
        seq, hash_before = self.image.get() or (None, None)
        if seq is not None and seq >= newest.seq:
            return
        self.image.update((newest.seq, newest.hash))
        offer = newest.asDict()
        if hash_before is not None and hash_before != newest.hash:
            yield Row(**offer | {"hash": hash_before}, taken=False)
        if newest.hash is not None:
            yield Row(**offer, taken=True)


class Resolutions(StatefulProcessor):
    """Every accept with the offers that name it: a broker's accept has two, others one.

    Whichever lands first waits here for the other.  Rows are those of :class:`ClosedOffers` as
    ``offer``, or accepts as ``accept``.
    """

    def __init__(self, accept: str, offer: str):
        self.fields = f"accept struct<{accept}>, offers array<struct<{offer}>>"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.resolution = handle.getValueState("resolution", self.fields)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        accept, offers = self.resolution.get() or (None, [])
        held = {offer[0]: tuple(offer) for offer in offers}
        changes = []
        for row in rows:
            if row.accept is not None:
                accept = row.accept.values()
            else:
                changes.append(row)
        for row in sorted(changes, key=lambda row: row.seq):
            held.pop(row.offer["offer_index"], None)
            if row.taken:
                held[row.offer["offer_index"]] = tuple(row.offer.values())
        self.resolution.update((None if accept is None else tuple(accept), list(held.values())))
        return iter(())
