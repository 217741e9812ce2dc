"""Write pages as WARC archives, read them back, and merge their indexes into capture histories.

Archives are stored plain, so that large ones are read in splits and a single
record can be fetched by its place.  As in a MIME message, a boundary tells
where records start: every record opens with the id of its collection, a new
random one that no page can contain.

Odd input: a null html is an empty payload, and a null url is left out.  Rows
without a page_id are archived too, and repeated rows give a record each.  No
pages give no captures.  Of texts of any length, one record at a time is held;
a single record can have up to 2 GB.  Columns besides page_id, url and html
don't matter.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mention_analytics.llm.shipping import ship_package
from mention_analytics.settings import broadcast_if_bounded, materialize

RECORD_END = "\r\n\r\n"
CAPTURE = "url_key string, captured string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string, record_bytes long"
ORDER = ["url_key", "captured", "page_id"]
# Captures in a merged range, captures read of each range to find its borders, captures in a block, and captures merged at once.
RANGE, SAMPLED, BLOCK, MERGED = 250_000, 20, 500, 20_000


def record_start(collection: str) -> str:
    """What every record of a collection opens with."""
    return f"WARC/1.0\r\nWARC-Warcinfo-ID: <urn:uuid:{collection}>\r\n"


def choose_responses(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add payload, payload_bytes, payload_digest and refers_to.

    Among pages with equal payloads of at least ``least_bytes`` bytes, all
    but the one with the largest page_id refer to that one.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    repeated = sized.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n"))
    repeated = materialize(repeated.where("_n > 1").drop("_n"), "repeated-payloads")
    joined = sized.join(broadcast_if_bounded(repeated), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("_kept") != F.col("page_id"), F.col("_kept"))).drop("_kept")


def write_archives(pages: DataFrame, path: str, collection: str, captured: str, least_bytes: int = 1000) -> None:
    """Write ``pages`` (page_id, url, html), captured at one time, as WARC files in the new folder ``path``.

    ``collection`` is a random UUID made after the pages were captured.  Several
    folders can belong to one collection.  A repeated payload (see
    ``choose_responses``) becomes a revisit record with the HTTP header alone,
    whose Content-Length keeps the payload's size.
    """
    rows = choose_responses(pages, least_bytes)
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n", "payload_bytes")
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "payload")).otherwise(http)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(record_start(collection)),
        line("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        line("WARC-Date", F.lit(captured)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        F.when(F.col("refers_to").isNotNull(), line("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that the pages of a domain sort together: ``org,example)/path?query``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def read_headers(lines: bytes) -> dict[str, str]:
    out = {}
    for line in lines.split(b"\r\n"):
        name, _, value = line.partition(b":")
        out[name.decode().lower()] = value.strip().decode()
    return out


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of a record; a response whose payload differs from its digest is an error."""
    end = RECORD_END.encode()
    head, _, rest = record.partition(end)
    head = read_headers(head)
    http, _, payload = rest[: int(head["content-length"])].partition(end)
    if head["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != head["warc-payload-digest"].removeprefix("sha1:"):
        raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
    return head, read_headers(http), payload


def fetch_record(spark: SparkSession, archive: str, offset: int, record_bytes: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """One record by its place in a capture history; nothing else of the archive is read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(archive))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        return read_record(bytes(stream.readNBytes(record_bytes)))
    finally:
        stream.close()


def read_captures(spark: SparkSession, paths: str | list[str], collection: str) -> DataFrame:
    """Every capture in the archives in ``paths``, with its archive, the offset of its record there and the record's size."""
    ship_package(spark)
    start = record_start(collection)
    number = lambda value: int(n) if (n := (value or "").strip("<>").rpartition(":")[2]) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, split = 0, None
        for batch in batches:
            rows = []
            for record, archive, at in zip(*batch.columns, strict=True):
                record, here = record.as_py(), (archive.as_py(), at.as_py())
                if here != split:
                    place, split = 0, here
                if not record:  # what stands before the first record
                    continue
                head, http, _ = read_record(record)
                url, size = head.get("warc-target-uri"), len(start) + len(record)
                rows.append((
                    url_key(url), head["warc-date"], number(head["warc-record-id"]), url, head["warc-type"], int(http["content-length"]),
                    head["warc-payload-digest"].removeprefix("sha1:"), number(head.get("warc-refers-to")), here[0], size, here[1], place,
                ))
                place += size
            yield from arrow_rows(rows, schema)

    # The reader cuts archives into splits and hands over each split's records in their order.
    text = spark.read.option("lineSep", start).text(paths)
    pieces = text.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    names = f"{CAPTURE}, _split long, _place long"
    schema = arrow_schema(spark, names)
    captures = materialize(pieces.mapInArrow(read, names), "captures")
    before = Window.partitionBy("archive").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = captures.groupBy("archive", "_split").agg(F.sum("record_bytes").alias("_bytes"))
    splits = materialize(splits.select("archive", "_split", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_before")), "archive-splits")
    placed = captures.join(broadcast_if_bounded(splits), ["archive", "_split"])
    return placed.select(*[n.split()[0] for n in CAPTURE.split(", ")], (F.col("_before") + F.col("_place")).alias("offset"))


def arrow_schema(spark: SparkSession, names: str) -> pa.Schema:
    return spark.createDataFrame([], names).toArrow().schema


def arrow_rows(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


class LoserTree:
    """Merges runs of (key, row), each sorted by key.  Each inner node keeps the loser of its match, so the next winner takes one match per level."""

    def __init__(self, runs: Iterable[Iterable[tuple]]) -> None:
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.size = len(self.runs)
        self.losers = [-1] * max(1, self.size)
        for i in range(self.size):
            self._play(i)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or x[0] <= y[0])

    def _play(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            rival = self.losers[node]
            if rival < 0:
                self.losers[node] = winner
                return
            if self._beats(rival, winner):
                self.losers[node], winner = winner, rival
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.size and (head := self.heads[self.losers[0]]) is not None:
            yield head
            winner = self.losers[0]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def order(row: tuple | list) -> tuple:
    """Sorts like Spark: captures without a page_id come first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_blocks(blocks: Iterable[list[tuple]], merged: int = MERGED) -> Iterator[list[tuple]]:
    """Merge sorted blocks of rows, which come in the order of their first rows, into lists of rows in order.

    All rows before the first one of the newest block can go out, as no later
    block has any of them.  So of every run, only the block that reaches beyond
    that row is kept, besides about ``merged`` new rows.
    """
    held, new = [], 0
    for block in blocks:
        if new >= merged:
            limit = order(block[0])
            cuts = [bisect_left(b, limit, key=order) for b in held]
            yield [row for _, row in LoserTree([((order(r), r) for r in b[:cut]) for b, cut in zip(held, cuts, strict=True) if cut])]
            held, new = [b[cut:] for b, cut in zip(held, cuts, strict=True) if cut < len(b)], 0
        held.append(block)
        new += len(block)
    yield [row for _, row in LoserTree([((order(r), r) for r in b) for b in held])]


def capture_histories(spark: SparkSession, paths: str | list[str], collection: str) -> DataFrame:
    """The captures in the archives in ``paths``, in the order of url_key, time and page_id, with the place of each record.

    An external merge: each part of the captures is sorted to a run, which is
    cut into blocks, also at the borders of ranges that all runs share.  Each
    range gets its blocks in the order of their first captures and merges them
    with a loser tree while they come in, so that no task holds a range.  A URL
    with many captures is cut by time and page_id too.
    """
    captures = read_captures(spark, paths, collection)
    ranges = max(2 * spark.sparkContext.defaultParallelism, captures.count() // RANGE)
    # The captures with the least hashes are a fair sample, and the same one in every run.
    sample = captures.select(*ORDER).orderBy(F.xxhash64(*ORDER, "archive", "offset")).limit(SAMPLED * ranges).collect()
    borders = sorted({order(r) for r in sorted(sample, key=order)[SAMPLED::SAMPLED]})
    schema = arrow_schema(spark, captures.schema)
    block = f"range int, {', '.join(CAPTURE.split(', ')[:3])}, captures array<{captures.schema.simpleString()}>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = [order(k) for k in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)]
            inside = borders[bisect_right(borders, keys[0]) : bisect_right(borders, keys[-1])]
            starts = sorted({*range(0, len(keys), BLOCK), *(bisect_left(keys, b) for b in inside)})
            rows = pa.ListArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), batch.to_struct_array())
            firsts = batch.select(ORDER).take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([pa.array([bisect_right(borders, keys[i]) for i in starts], pa.int32()), *firsts.columns, rows], names=["range", *ORDER, "captures"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ([tuple(row.values()) for row in rows.as_py()] for batch in batches for rows in batch.column(0))
        for rows in merge_blocks(blocks):
            yield from arrow_rows(rows, schema)

    runs = captures.sortWithinPartitions(*ORDER).mapInArrow(cut, block)
    return runs.repartitionByRange(ranges, "range").sortWithinPartitions("range", *ORDER).select("captures").mapInArrow(merge, captures.schema)
