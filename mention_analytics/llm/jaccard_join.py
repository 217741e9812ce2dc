"""Join documents whose sets of word 5-grams are alike, and group them.

All sets are ordered alike, frequent shingles last, and only a prefix of each
is indexed: two sets with a Jaccard similarity of 0.8 share at least one
shingle of their prefixes.  With every shingle that a prefix is longer they share
one more, so a document whose prefix meets many others takes a longer
one and asks for more shared shingles before a pair is verified.

Copies never become pairs of each other.  Equal sets are one node; first, each
indexed shingle links its nodes to the likeliest original, and after that only nodes that
are still in different groups meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.components import connected_components
from mention_analytics.llm.lookup import Lookup
from mention_analytics.llm.shipping import ship_package
from mention_analytics.llm.words import U64, find_words, map_columns, mix64, shingle_hashes, small_batches
from mention_analytics.settings import broadcast_if_bounded, materialize

WORDS = 5
# Similarity of at least 80 in 100.
PERCENT = 80
# The most shared shingles a pair is asked for.
LEVELS = 4
# Cost of verifying a pair, in shingles met.
VERIFY_COST = 20.0
# A shingle in this many prefixes is frequent.
FREQUENT = 10
# The entries of a shingle in this many prefixes are dealt over several tasks.
CROWD = 1000
CROWD_PARTS = 64
LAST = U64(1 << 63)
PARITY_WORDS = 8


def shingle_sets(column: pa.Array, frequent: Lookup | None = None) -> Iterator[np.ndarray]:
    """Every text's distinct shingles as sorted 64-bit values; ``frequent`` ones come last."""
    words = find_words(column)
    rolled = shingle_hashes(words.hashes, WORDS)
    values = rolled >> U64(1)
    if frequent is not None and len(rolled):
        values = np.where(frequent.find(rolled >> U64(24)) >= 0, values | LAST, values)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= WORDS:
            yield np.unique(values[low : high - WORDS + 1])
        else:
            yield shingle_hashes(words.hashes[low:high], high - low) >> U64(1) if high > low else values[:0]


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of 64 * ``PARITY_WORDS`` cells, as bits.

    A shingle that only one of two sets has flips one bit, so the sets differ in
    at least as many shingles as their bits.
    """
    cells = np.bincount(mix64(shingles) % U64(64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares at least with any similar one."""
    return -(-PERCENT * n // 100)


def frequent_shingles(docs: DataFrame, most: int, bucket_bytes: int = 1 << 28) -> np.ndarray:
    """The ``most`` most frequent 40-bit shingle values among all prefixes in plain hash order.

    Values are counted in buckets, one for about ``bucket_bytes`` of text.
    Batches send their values as packed arrays, one value eight times at most,
    so that copies do not pile up.  The counts only decide the order.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    low_bits = 40 - min(24, max(8, (size // bucket_bytes).bit_length()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            parts = [s[: len(s) - least_overlap(len(s)) + 1] for s in shingle_sets(batch.column(0))]
            values, counts = np.unique(np.concatenate(parts) >> U64(23), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 8))
            buckets, starts = np.unique(values >> U64(low_bits), return_index=True)
            low = (values & U64((1 << low_bits) - 1)).astype(np.uint32)
            packed = [part.tobytes() for part in np.split(low, starts[1:])] if len(low) else []
            yield pa.record_batch({"bucket": buckets.astype(np.int32), "packed": pa.array(packed, pa.binary())})

    def often(bucket: int, counted: Counted) -> pa.RecordBatch:
        values, n = counted.total()
        kept = n >= FREQUENT
        return pa.record_batch({"value": values[kept].astype(np.int64) | (bucket << low_bits), "n": n[kept]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counted = None, Counted()
        for batch in batches:
            for bucket, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if bucket != held and held is not None:
                    yield often(held, counted)
                    counted = Counted()
                held = bucket
                counted.add(np.frombuffer(packed.as_py(), np.uint32))
        if held is not None:
            yield often(held, counted)

    packed = docs.select("text").mapInArrow(pack, "bucket int, packed binary").repartition("bucket").sortWithinPartitions("bucket")
    found = packed.mapInArrow(count, "value long, n long").orderBy(F.desc("n"), "value").limit(most).toArrow()
    return found["value"].to_numpy().view(U64)


class Counted:
    """How often each value was added; repeats are summed whenever ``WAITING`` more values have come."""

    WAITING = 1 << 21

    def __init__(self) -> None:
        self.values, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, values: np.ndarray) -> None:
        self.waiting.append(values)
        self.n_waiting += len(values)
        if self.n_waiting >= self.WAITING:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        more, n = np.unique(np.concatenate([self.values[:0], *self.waiting]), return_counts=True)
        self.waiting, self.n_waiting = [], 0
        if not len(self.values):
            self.values, self.counts = more, n
        elif len(more):
            self.values, place = np.unique(np.concatenate([self.values, more]), return_inverse=True)
            self.counts = np.bincount(place, np.concatenate([self.counts, n])).astype(np.int64)
        return self.values, self.counts


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b), doc_ids, whose documents' sets are similar; each set is computed once."""
    pairs = materialize(pairs.select("a", "b").distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(broadcast_if_bounded(wanted), F.col("doc_id") == F.col("_id"), "left_semi")
    sets = lambda column: {"shingles": [s.view(np.int64) for s in shingle_sets(column)]}
    sets = materialize(map_columns(texts, "text", "shingles array<long>", sets, keep_text=False).dropDuplicates(["doc_id"]), "sets")
    both = pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
    both = both.withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
    return both.where(F.col("_shared") * 100 >= (F.size("_a") + F.size("_b") - F.col("_shared")) * PERCENT).select("a", "b")


def group_similar(docs: DataFrame, max_frequent: int = 1_000_000) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Words lie between white space, A-Z in lower case.  A text of fewer than five
    words is one shingle, and one without words has none and no links.
    ``component_id`` is the smallest doc_id that the document reaches by links.
    Rows that repeat a doc_id each keep their row.  Tasks hold at
    most ``max_frequent`` frequent shingles; which ones changes the work, not
    the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    order = spark.sparkContext.broadcast(Lookup(frequent_shingles(docs, max_frequent)))

    def profile(column: pa.Array) -> dict:
        sizes, digests, prefixes, parity = [], [], [], []
        for s in shingle_sets(column, order.value):
            sizes.append(len(s))
            digests.append(mix64(s).sum(dtype=U64))
            prefixes.append(s[: len(s) - least_overlap(len(s)) + LEVELS].view(np.int64))
            parity.append(parities(s))
        return {"n_shingles": np.array(sizes, np.int64), "digest": np.array(digests, U64).view(np.int64), "prefix": prefixes, "parity": parity}

    profiles = materialize(map_columns(docs, "text", "n_shingles long, digest long, prefix array<long>, parity array<long>", profile, keep_text=False), "shingles")
    filled = profiles.where("n_shingles > 0")
    same = filled.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    same = materialize(same.where("copies > 1"), "equal-sets")
    copies = filled.select("doc_id", "n_shingles", "digest").join(same, ["n_shingles", "digest"]).select("doc_id", "first")
    copies = materialize(copies.where("doc_id <> first").distinct(), "copies")
    nodes = filled.join(broadcast_if_bounded(copies.select("doc_id")), "doc_id", "left_anti")

    met = materialize(index_prefixes(nodes), "postings")
    centers = met.groupBy("shingle", "meets").agg(F.max(F.struct("hub", "node", "n_shingles")).alias("_c"))
    stars = join_by_shingle(met, centers).select("_c", "node", "n_shingles").where("_c.node <> node")
    stars = stars.where(F.least("_c.n_shingles", "n_shingles") * 100 >= F.greatest("_c.n_shingles", "n_shingles") * PERCENT)
    stars = stars.select(F.col("_c.node").alias("a"), F.col("node").alias("b"))
    links = materialize(similar_pairs(stars, docs), "links")
    groups = connected_components(links)
    more = similar_pairs(pairs_between_groups(met, groups, nodes), docs)
    edges = links.union(more).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(edges)
    return profiles.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def join_by_shingle(entries: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``facts``, one row for each shingle, to ``entries``; both have ``meets``, or null for few.

    The entries of a shingle with ``CROWD`` or more are dealt over several tasks.
    """
    crowded = F.coalesce(F.col("meets") >= CROWD, F.lit(False))
    dealt = entries.withColumn("_part", F.when(crowded, F.pmod(F.xxhash64("node"), F.lit(CROWD_PARTS))).otherwise(0).cast("int"))
    parts = F.when(crowded, F.sequence(F.lit(0), F.lit(CROWD_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.drop("meets").join(facts.withColumn("_part", F.explode(parts)), ["shingle", "_part"]).drop("_part")


def index_prefixes(nodes: DataFrame) -> DataFrame:
    """Shingles that several nodes' prefixes share: shingle, node, n_shingles, level, meets, need and hub.

    ``level`` is the number of shared shingles from which on this one is part of
    the prefix, and ``need`` the number that the node asks for: the one with the
    least estimated cost of meetings and verifications.  ``hub`` is high for a
    text that others were copied from: few of its shingles are its own.
    """
    entries = nodes.select(F.col("doc_id").alias("node"), "n_shingles", F.posexplode("prefix").alias("_at", "shingle"))
    overlap = F.ceil(F.col("n_shingles") * PERCENT / 100)
    level = F.greatest(F.lit(1), F.col("_at") - (F.col("n_shingles") - overlap) + 1).cast("int")
    entries = entries.select("shingle", "node", "n_shingles", level.alias("level"))
    shared = materialize(entries.groupBy("shingle").agg((F.count("*") - 1).alias("meets")).where("meets > 0"), "shared-shingles")
    crowded = shared.where(F.col("meets") >= CROWD)
    met = materialize(join_by_shingle(entries.join(broadcast_if_bounded(crowded), "shingle", "left"), shared), "met")
    costs = [F.sum(F.when(F.col("level") <= k, F.col("meets")).otherwise(0)) * (1 + VERIFY_COST / k) for k in range(1, LEVELS + 1)]
    options = F.array(*[F.struct(F.when(F.first(overlap) >= k, c).otherwise(float("inf")).alias("cost"), F.lit(k).alias("need")) for k, c in enumerate(costs, 1)])
    hub = F.sum("meets") / F.first("n_shingles")
    needs = met.groupBy("node").agg(F.array_min(options)["need"].alias("need"), hub.alias("hub"))
    return met.join(needs, "node").where("level <= need")


def pairs_between_groups(met: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Candidate pairs of nodes in different groups.

    In each shingle's list one side leaves out the largest group, so a list
    that is almost one group gives few pairs.  Pairs whose parities alone show
    too many differences are left out as they meet.
    """
    placed = met.join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").drop("_node")
    placed = placed.withColumn("group", F.coalesce("component", "node")).drop("component")
    sizes = placed.groupBy("shingle", "group").agg(F.count("*").alias("_n"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("_n", "group"))["group"].alias("largest"), F.count("*").alias("_groups"))
    bits = [F.get("parity", F.lit(i)).alias(f"p{i}") for i in range(PARITY_WORDS)]
    open_ = placed.join(largest.where("_groups > 1"), "shingle").join(nodes.select(F.col("doc_id").alias("node"), *bits), "node")
    open_ = materialize(open_, "open-lists")
    left = open_.where("group <> largest").alias("l")
    right = open_.alias("r")
    fits = F.expr("l.group <> r.group AND (r.group = r.largest OR l.node < r.node) AND greatest(l.level, r.level) <= least(l.need, r.need)")
    near = F.expr(f"least(l.n_shingles, r.n_shingles) * 100 >= greatest(l.n_shingles, r.n_shingles) * {PERCENT}")
    apart = " + ".join(f"bit_count(l.p{i} ^ r.p{i})" for i in range(PARITY_WORDS))
    # Sets of a and b shingles with similarity s differ in (a + b) * (1 - s) / (1 + s) at most.
    alike = F.expr(f"({apart}) * {100 + PERCENT} <= (l.n_shingles + r.n_shingles) * {100 - PERCENT}")
    pairs = left.join(right, F.expr("l.shingle = r.shingle") & fits & near & alike)
    pairs = pairs.groupBy(F.expr("least(l.node, r.node)").alias("a"), F.expr("greatest(l.node, r.node)").alias("b"))
    return pairs.agg(F.count("*").alias("_shared"), F.first(F.expr("least(l.need, r.need)")).alias("_need")).where("_shared >= _need").select("a", "b")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The document with the smallest doc_id of each group, with the columns of ``docs``.

    Rows that share a doc_id stay or go together.
    """
    groups = group_similar(docs, **options)
    others = materialize(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct(), "duplicates")
    return docs.join(broadcast_if_bounded(others), F.col("doc_id") == F.col("_id"), "left_anti")
