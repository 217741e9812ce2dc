"""Find and remove text that documents share with benchmark items.

Benchmark items are cut into windows of consecutive words.  Their hashes form a
set that every task holds; the documents' words are scanned once, each
window of theirs is looked up, and a hit counts only if the 64-bit hashes of its
words agree with the item's one by one.  A benchmark too large for a task is
taken in parts, and the hits of all parts are put together.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.llm.words import ALPHANUMERIC, Words, find_words, map_columns, shingle_hashes
from mention_analytics.settings import materialize

FILTER_BITS = 20
RUNS = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))


class Windows(NamedTuple):
    """Windows of one length: sorted distinct hashes, each with the items that hold it.

    ``items[first[i]:first[i + 1]]`` hold window i; ``words[at[i]:at[i] + length]`` are its words.
    """

    length: int
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray
    words: np.ndarray
    at: np.ndarray
    filter: np.ndarray


def benchmark_windows(texts: list[str | None], window: int) -> list[Windows]:
    """The items' windows by length: ``window`` words, or a whole shorter item."""
    found = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    counts = np.diff(found.bounds)
    out = []
    for length in sorted({min(int(n), window) for n in counts if n}):
        rolled = shingle_hashes(found.hashes, length)
        items = np.flatnonzero(counts >= window if length == window else counts == length)
        at = np.concatenate([np.arange(found.bounds[i], found.bounds[i + 1] - length + 1) for i in items])
        item = np.repeat(items, counts[items] - length + 1)
        hashes, one, which = np.unique(rolled[at], return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([which, item], 1), axis=0)
        known = np.zeros(1 << FILTER_BITS, bool)
        known[hashes >> np.uint64(64 - FILTER_BITS)] = True
        out.append(Windows(length, hashes, np.searchsorted(pairs[:, 0], np.arange(len(hashes) + 1)), pairs[:, 1], found.hashes, at[one], known))
    return out


def find_hits(words: Words, windows: list[Windows]) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence of a window, and the distinct (text, item) pairs."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for w in windows:
        rolled = shingle_hashes(words.hashes, w.length)
        place = np.flatnonzero(w.filter[rolled >> np.uint64(64 - FILTER_BITS)])
        entry = np.minimum(np.searchsorted(w.hashes, rolled[place]), len(w.hashes) - 1)
        text = np.searchsorted(words.bounds, place, "right") - 1
        good = (w.hashes[entry] == rolled[place]) & (place + w.length <= words.bounds[text + 1])
        place, entry, text = place[good], entry[good], text[good]
        steps = np.arange(w.length)
        same = (words.hashes[place[:, None] + steps] == w.words[w.at[entry][:, None] + steps]).all(1)
        place, entry, text = place[same], entry[same], text[same]
        np.add.at(change, place, 1)
        np.add.at(change, place + w.length, -1)
        seen = np.unique(np.stack([text, entry], 1), axis=0)
        sizes = w.first[seen[:, 1] + 1] - w.first[seen[:, 1]]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs.append(np.stack([np.repeat(seen[:, 0], sizes), w.items[np.repeat(w.first[seen[:, 1]], sizes) + inner]], 1))
    return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def share_windows(benchmark: DataFrame, window: int) -> tuple[Broadcast, list[str | None]]:
    """The windows of a benchmark, or of a part of it, for all tasks, and the item_id of each of its rows."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").collect()
    return benchmark.sparkSession.sparkContext.broadcast(benchmark_windows([r[1] for r in rows], window)), [r[0] for r in rows]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 1 << 25) -> DataFrame:
    """``docs`` with n_words, n_hit, n_items, items_sha256 and contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case.  ``n_hit`` counts the document's words inside occurrences of benchmark
    windows, ``n_items`` the items with such windows, and ``items_sha256``
    digests their item_ids, sorted as strings and joined by commas.  A null text
    has no words; an item without words matches nothing; an item without an id
    counts but is not part of the digest.  Repeated items count by row.

    Every task holds the windows of about ``part_bytes`` of benchmark text, which
    take six times as much memory.  A larger benchmark is taken in parts, each
    of which scans the documents once.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > part_bytes:
        return mark_in_parts(docs, benchmark, window, -(-size // part_bytes))
    shared, ids = share_windows(benchmark, window)

    def scan(column: pa.Array) -> dict:
        words = find_words(column, ALPHANUMERIC)
        hit, pairs = find_hits(words, shared.value)
        n_hit = np.diff(np.append(0, np.cumsum(hit))[words.bounds])
        split = np.searchsorted(pairs[:, 0], np.arange(len(column) + 1))
        out = [hashlib.sha256().hexdigest()] * len(column)
        for d in np.flatnonzero(np.diff(split)):
            named = sorted(ids[i] for i in pairs[split[d] : split[d + 1], 1] if ids[i] is not None)
            out[d] = hashlib.sha256(",".join(named).encode()).hexdigest()
        return {"n_words": np.diff(words.bounds), "n_hit": n_hit, "n_items": np.diff(split), "items_sha256": out, "contaminated": n_hit > 0}

    return map_columns(docs, "text", "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean", scan, keep_text=True)


def mark_in_parts(docs: DataFrame, benchmark: DataFrame, window: int, parts: int) -> DataFrame:
    """As :func:`mark_contamination`, with one scan for each of ``parts`` parts of the benchmark.

    A scan keeps only hits: runs of the document's words, and items.  Runs of
    several parts may overlap, so they are joined before their words are counted.
    """
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    kept = [c for c in docs.columns if c.lower() not in added]
    base = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("document"), docs["text"].alias("text"))
    count = lambda column: {"n_words": np.diff(find_words(column, ALPHANUMERIC).bounds)}
    base = materialize(map_columns(base, "text", "n_words long", count, keep_text=True).withColumn("row", F.monotonically_increasing_id()), "documents")
    found = []
    for part in range(parts):
        shared, ids = share_windows(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), window)

        def scan(column: pa.Array, shared: Broadcast = shared, ids: list[str | None] = ids) -> dict:
            words = find_words(column, ALPHANUMERIC)
            hit, pairs = find_hits(words, shared.value)
            # A run ends with its text, so that each belongs to one document.
            edge = np.zeros(len(hit) + 1, bool)
            edge[words.bounds] = True
            before, after = np.append(False, hit), np.append(hit, False)
            starts = np.flatnonzero(after & (edge | ~before))
            ends = np.flatnonzero(before & (edge | ~after))
            out = {"runs": [], "items": []}
            for d, low in enumerate(words.bounds[:-1]):
                mine = slice(*np.searchsorted(starts, [low, words.bounds[d + 1]]))
                out["runs"].append([{"first": int(a - low), "stop": int(b - low)} for a, b in zip(starts[mine], ends[mine], strict=True)])
                out["items"].append([ids[i] for i in pairs[slice(*np.searchsorted(pairs[:, 0], [d, d + 1])), 1]])
            return out | {"items": pa.array(out["items"], pa.list_(pa.string())), "runs": pa.array(out["runs"], RUNS)}

        hits = map_columns(base.select("row", "text"), "text", "runs array<struct<first:long,stop:long>>, items array<string>", scan, keep_text=False)
        found.append(materialize(hits.where("size(runs) > 0"), "benchmark-hits"))
        shared.unpersist()
    hits = reduce(DataFrame.unionByName, found)
    earlier = Window.partitionBy("row").orderBy("first", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("stop") - F.greatest("first", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
    n_hit = hits.select("row", F.inline("runs")).withColumn("n", covered).groupBy("row").agg(F.sum("n").alias("n_hit"))
    items = hits.groupBy("row").agg(F.flatten(F.collect_list("items")).alias("items"))
    named = F.array_join(F.array_sort(F.array_compact(F.coalesce("items", F.array().cast("array<string>")))), ",")
    return base.join(n_hit, "row", "left").join(items, "row", "left").select(
        "document.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark window, with the columns of ``docs``."""
    # The other columns go as one, so that none clashes with a new one.
    others = [docs[f"`{c}`"] for c in docs.columns if c != "text"] or [F.lit(0).alias("none")]
    marked = mark_contamination(docs.select("text", F.struct(*others).alias("_document")), benchmark, **options)
    return marked.where("NOT contaminated").select(*[F.col("text") if c == "text" else F.col(f"_document.`{c}`") for c in docs.columns])
