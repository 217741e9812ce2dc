"""Score documents by prediction by partial matching (PPM) over bytes.

The training texts give a trie of byte contexts: how often each byte follows
each run of up to ``ORDER`` bytes.  A byte is predicted from the longest known
context; if it never followed there, the model escapes to the next shorter one,
where the bytes already ruled out no longer take part (symbol exclusion).  A
byte's first occurrence in a context counts half for the byte and half for the
escape.

The trie is fixed once trained, so what an escape excludes depends on the
context alone, and whole batches are scored with array operations.

All contexts of a byte end in the same two bytes.  A trie too large for a task
is therefore cut by these two bytes, and each part scores the bytes that follow
its own contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.lookup import Lookup
from mention_analytics.llm.shipping import ship_package
from mention_analytics.llm.words import U64, Words, find_words, map_columns, small_batches
from mention_analytics.settings import materialize

ORDER = 5
# Ends a text, and fills the context before its first byte.
END = 0x0A
END_WORD = 1
PIECE = 1 << 21
# Symbols scored at a time; the work takes about 100 bytes for each.
SCORED = 1 << 18
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] = LOWER[0x61:0x7B]


def symbol_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols and the n + 1 places where they start.

    Each word in lower case is followed by a space, each text by ``ORDER`` end
    marks, of which the first belongs to it.  The stream starts with ``ORDER`` more.
    """
    sizes, texts = words.ends - words.starts, len(words.bounds) - 1
    text_of = np.repeat(np.arange(texts), np.diff(words.bounds))
    place = np.arange(len(sizes)) + ORDER * (text_of + 1)
    total = np.append(0, np.cumsum(sizes))
    out = np.full(int(total[-1]) + len(sizes) + ORDER * (texts + 1), 0x20, np.uint8)
    inside = np.repeat(words.starts - total[:-1], sizes) + np.arange(total[-1])
    out[np.repeat(place, sizes) + np.arange(total[-1])] = LOWER[words.data[inside]]
    starts = total[words.bounds] + words.bounds + ORDER * np.arange(1, texts + 2)
    for k in range(1, ORDER + 1):
        out[starts - k] = END
    return out, starts


def grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """For every symbol from place ``ORDER`` on: its ``order`` predecessors and itself, tagged with the order."""
    out = np.full(len(symbols) - ORDER, order + 1, U64)
    for k in range(order, -1, -1):
        out = (out << U64(8)) | symbols[ORDER - k : len(symbols) - k]
    return out


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word hashes (kind 0) and of the longest grams (kind 1), summed over a partition as far as memory allows."""
    held: list[list] = [[], []]

    def rows(kind: int) -> Iterator[pa.RecordBatch]:
        if held[kind]:
            keys, counts = sum_by_key(*map(np.concatenate, zip(*held[kind], strict=True)))
            held[kind].clear()
            for i in range(0, len(keys), PIECE):
                part = keys[i : i + PIECE].view(np.int64)
                yield pa.record_batch({"kind": np.full(len(part), kind, np.int32), "key": part, "n": counts[i : i + PIECE]})

    for batch in small_batches(batches, 0):
        words = find_words(batch.column(0))
        symbols, starts = symbol_stream(words)
        ends = np.array([len(batch)], np.int64)
        held[0] += [np.unique(words.hashes, return_counts=True), (np.array([END_WORD], U64), ends)]
        real = np.ones(len(symbols), bool)
        for k in range(1, ORDER):
            real[starts - k] = False
        for i in range(0, len(symbols) - ORDER, PIECE):
            part = grams(symbols[i : i + PIECE + ORDER], ORDER)
            held[1].append(np.unique(part[real[i + ORDER : i + ORDER + len(part)]], return_counts=True))
        for kind in (0, 1):
            if sum(len(x[0]) for x in held[kind]) > 2 * PIECE:
                keys, counts = sum_by_key(*map(np.concatenate, zip(*held[kind], strict=True)))
                held[kind][:] = [(keys, counts)]
                if len(keys) > PIECE:
                    yield from rows(kind)
    yield from rows(0)
    yield from rows(1)


class Trie:
    """Context counts ready for scoring.

    ``gain[g]`` is the log10 chance of gram g when its context is the first one
    tried, ``count[g]`` the log10 of its count less a half.  For context c, ``leave[c]`` is
    the log10 chance to escape from it when tried first; once left, ``rest[c]``
    is the log10 of the counts that remain in the next shorter context and
    ``pass_[c]`` the log10 chance to escape from that as well.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.grams, self.count = Lookup(keys), np.log10(counts - 0.5).astype(np.float32)
        contexts, which = np.unique(keys >> U64(8), return_inverse=True)
        self.contexts = Lookup(contexts)
        total, kinds = np.bincount(which, counts), np.bincount(which)
        self.gain = (np.log10(counts - 0.5) - np.log10(total)[which]).astype(np.float32)
        self.leave = np.log10(kinds / 2 / total).astype(np.float32)
        shorter_gram, shorter_context = self.grams.find(drop_first(keys, 1)), self.contexts.find(drop_first(contexts, 0))
        excluded = np.bincount(which, np.where(shorter_gram >= 0, counts[shorter_gram], 0))
        left, new = total[shorter_context] - excluded, kinds[shorter_context] - kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            self.rest = np.log10(left).astype(np.float32)
            self.pass_ = np.where(new > 0, np.log10(new / 2 / left), 0).astype(np.float32)
        self.unseen = float(-np.log10(max(1, 256 - int(kinds[contexts == 1].sum()))))

    def score(self, symbols: np.ndarray, mine: np.ndarray | None = None) -> np.ndarray:
        """log10 chances of all symbols from place ``ORDER`` on; 0 for those after two bytes that ``mine`` doesn't mark."""
        out = np.zeros(len(symbols) - ORDER, np.float32)
        before = symbols[ORDER - 2 : -2].astype(np.int32) << 8 | symbols[ORDER - 1 : -1]
        open_ = np.arange(len(out)) if mine is None else np.flatnonzero(mine[before])
        left = np.full(len(open_), -1, np.int32)
        key = grams(symbols, ORDER)[open_]
        for order in range(ORDER, -1, -1):
            gram = self.grams.find(key)
            hit = gram >= 0
            g, c = gram[hit], left[hit]
            out[open_[hit]] += np.where(c < 0, self.gain[g], self.count[g] - self.rest[c])
            open_, left, key = open_[~hit], left[~hit], key[~hit]
            context = self.contexts.find(key >> U64(8))
            out[open_] += np.where(context < 0, 0, np.where(left < 0, self.leave[context], self.pass_[left]))
            left = context
            if order:
                key = drop_first(key, 1, order)
        out[open_] += self.unseen
        return out


def drop_first(keys: np.ndarray, own: int, order: int | None = None) -> np.ndarray:
    """Grams (``own`` 1) or contexts (0) without their first byte; those without context stay."""
    if order is None:
        out = keys.copy()
        for k in range(1, ORDER + 1):
            now = (keys >> U64(8 * (k + own))) == U64(k + 1)
            out[now] = drop_first(keys[now], own, k)
        return out
    low = U64(8 * (order - 1 + own))
    return (keys & ((U64(1) << low) - U64(1))) | (U64(order) << low)


def keep_most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the rows of ``counts`` (key, n) with the highest n: all of some least n on, at most ``most`` rows."""
    steps = sorted(((r["n"], r["rows"]) for r in counts.groupBy("n").agg(F.count("*").alias("rows")).collect()), reverse=True)
    least, rows = None, 0
    for n, more in steps:
        rows += more
        if rows > most:
            break
        least = n
    if least is None:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    table = counts.where(F.col("n") >= least).select("key", "n").toArrow()
    return table["key"].to_numpy().view(U64), table["n"].to_numpy()


def all_orders(longest: DataFrame) -> DataFrame:
    """Counts of the grams of every order, from those of the longest."""
    out = longest.select("key", "n")
    for order in range(ORDER):
        low = 8 * (order + 1)
        key = F.col("key").bitwiseAND(F.lit((1 << low) - 1).cast("long")).bitwiseOR(F.lit((order + 1) << low).cast("long"))
        out = out.unionByName(longest.groupBy(key.alias("key")).agg(F.sum("n").alias("n")))
    return out


def last_bytes() -> Column:
    """The two bytes before the last one of a gram of order 2 or more; null for shorter grams."""
    return F.when(F.shiftright("key", 24) != 0, F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF).cast("long")))


def cut_trie(gram_counts: DataFrame, most: int) -> list[np.ndarray]:
    """Which of the 65,536 pairs of bytes each part of the trie takes, with about ``most`` grams or one pair in a part."""
    rows = gram_counts.groupBy(last_bytes().alias("pair")).count().where("pair IS NOT NULL").orderBy(F.desc("count"), "pair").collect()
    parts = [0] * max(1, -(-sum(n for _, n in rows) // most))
    marks = np.zeros((len(parts), 1 << 16), bool)
    for pair, n in rows:
        smallest = parts.index(min(parts))
        parts[smallest] += n
        marks[smallest, pair] = True
    # Pairs that training never met have no long contexts: any part can score what follows them.
    marks[0] |= ~marks.any(0)
    return list(marks)


def part_of_trie(gram_counts: DataFrame, mine: np.ndarray) -> Trie:
    """The trie of the contexts that end in the pairs of ``mine``, with all contexts of one byte or none."""
    if mine.all():
        table = gram_counts.toArrow()
    else:
        pairs = gram_counts.sparkSession.createDataFrame(pa.table({"pair": np.flatnonzero(mine)}))
        long_ = gram_counts.withColumn("pair", last_bytes()).join(F.broadcast(pairs), "pair").select("key", "n")
        table = gram_counts.where(last_bytes().isNull()).select("key", "n").unionByName(long_).toArrow()
    return Trie(table["key"].to_numpy().view(U64), table["n"].to_numpy())


def score_documents(docs: DataFrame, held_out: Column, max_grams: int = 1_500_000, max_words: int = 1_000_000) -> DataFrame:
    """Score every document's text with a model trained on the documents that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Tokens are the words between white space, A-Z in lower case, and an
    end; a null text has the end only.  ``score`` is the log10 probability of
    those words, one space apart, under PPM.  ``base_score`` is that of the
    tokens under their smoothed training frequencies, and ``n_known`` counts
    the tokens that training has seen.  A null ``held_out`` counts as false.

    All training text is counted, and scores rest on all counts.  Tasks hold
    about ``max_grams`` grams at a time: a larger trie is cut into parts, and the
    documents are read once for each.  They also hold the ``max_words`` most
    frequent words; the counts of the others are joined.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    partial = docs.where("NOT held_out").select("text").mapInArrow(count_batches, "kind int, key long, n long")
    counts = materialize(partial.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("kind = 0").select("key", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    gram_counts = materialize(all_orders(counts.where("kind = 1")), "gram-counts")
    parts = cut_trie(gram_counts, max_grams)
    frequent, frequency = keep_most_frequent(words, max_words)
    shared = spark.sparkContext.broadcast((part_of_trie(gram_counts, parts[0]), parts[0], Lookup(frequent), frequency))
    scale = float(np.log10(total + 0.5 * (kinds + 1)))

    def chances(trie: Trie, mine: np.ndarray, found: Words) -> np.ndarray:
        symbols, starts = symbol_stream(found)
        out = [np.zeros(1)]
        for i in range(0, len(symbols) - ORDER, SCORED):
            out.append(trie.score(symbols[i : i + SCORED + ORDER], mine).astype(np.float64))
        upto = np.cumsum(np.concatenate(out))
        # Between two texts' starts lie the first end mark and ORDER - 1 idle ones.
        return upto[starts[1:] - 2 * ORDER + 1] - upto[starts[:-1] - ORDER]

    def score(column: pa.Array) -> dict:
        trie, mine, lookup, frequency = shared.value
        found = find_words(column)
        hashes = np.insert(found.hashes, found.bounds[1:], U64(END_WORD))
        bounds = found.bounds + np.arange(len(found.bounds))
        row = lookup.find(hashes)
        base = np.where(row >= 0, np.log10(np.append(frequency, 1)[row] + 0.5), 0)
        rare = np.flatnonzero(row < 0)
        add = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
        return {
            "n_tokens": np.diff(bounds), "n_known": add(row >= 0), "base_score": add(base), "score": chances(trie, mine, found),
            "rare": pa.LargeListArray.from_arrays(np.searchsorted(rare, bounds), hashes[rare].view(np.int64)).cast(pa.list_(pa.int64())),
        }

    docs = docs.withColumn("row", F.monotonically_increasing_id())
    if len(parts) > 1:
        docs = materialize(docs, "documents")
    scored = materialize(map_columns(docs, "text", "n_tokens long, n_known long, base_score double, score double, rare array<long>", score, keep_text=False), "scored")
    shared.unpersist()
    scores = [scored.select("row", "score")]
    for mine in parts[1:]:
        part = spark.sparkContext.broadcast((part_of_trie(gram_counts, mine), mine))
        more = lambda column, part=part: {"score": chances(*part.value, find_words(column))}
        scores.append(materialize(map_columns(docs.select("row", "text"), "text", "score double", more, keep_text=False), "scored"))
        part.unpersist()
    if len(parts) > 1:
        scored = scored.drop("score").join(reduce(DataFrame.unionByName, scores).groupBy("row").agg(F.sum("score").alias("score")), "row")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_base"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        "score",
    )
