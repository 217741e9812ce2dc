"""Score documents for toxicity, also where toxic words are disguised.

A disguised word is taken as sent through a noisy channel that swaps letters
for look-alikes, spells them apart or repeats them.  A Viterbi search over what
each character may stand for, under a character language model of the corpus,
restores it.  A lexicon of words and word beginnings that mark toxic documents,
learned from labels, then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.lookup import Lookup
from mention_analytics.llm.shipping import ship_package
from mention_analytics.llm.words import ALPHANUMERIC, U64, Words, find_words, hash_ranges, map_columns, mix64, small_batches

# Characters that stand in for letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
# Characters that spell letters apart.
SPACERS = ".-_*"
# Look-alikes that may also be mere marks before or between words.
BRACKETS = "(|+"
# Costs in the channel, as natural log probabilities.
SWAPPED, KEPT, REPEATED, DOUBLED = -1.0, -12.0, -0.5, -2.5
PREFIXES = (4, 5, 6)
LETTERS = 28
# 0 for white space and marks, 1-26 for letters, 27 for other characters of words.
LETTER = np.zeros(256, np.int64)
LETTER[0x80:] = 27
LETTER[0x61:0x7B] = LETTER[0x41:0x5B] = np.arange(1, 27)
SWAPS = np.zeros(256, bool)
SWAPS[[ord(c) for c in LOOKALIKES]] = True
SPACED = np.zeros(256, bool)
SPACED[[ord(c) for c in SPACERS]] = True
# Longer words are rarely met twice, so their restored forms are not kept.
REMEMBERED = 64


def trigrams(data: np.ndarray) -> np.ndarray:
    """Numbers of the letter trigrams in ``data``, with the borders before and after it."""
    codes = np.concatenate([[0, 0], LETTER[data], [0]])
    return (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]


class Speller:
    """Restores disguised words under a character trigram model."""

    def __init__(self, counts: np.ndarray) -> None:
        counts = counts.reshape(-1, LETTERS) + 0.01
        self.chance = np.log(counts / counts.sum(1, keepdims=True)).reshape(LETTERS, LETTERS, LETTERS).tolist()
        self.remembered = lru_cache(1 << 16)(self._restore)

    def restore(self, seen: str, apart: bool) -> str:
        """The likeliest letters behind ``seen``, in lower case; letters spelled ``apart`` may be several words."""
        return (self.remembered if len(seen) <= REMEMBERED else self._restore)(seen, apart)

    def _restore(self, seen: str, apart: bool) -> str:
        # Each path is its chance and its letters, linked from the last to the first.
        paths: dict = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", seen, re.DOTALL):
            char, times = run[1], len(run[0])
            options = [(c, SWAPPED) for c in LOOKALIKES.get(char, "")]
            options += [(char, 0.0 if char not in LOOKALIKES and not (apart and char in SPACERS) else KEPT)]
            if times > 1:
                options = [(c * n, cost + (REPEATED if n == 1 else DOUBLED if times > 2 else 0.0)) for c, cost in options for n in (1, 2)]
                options += [(f"{c[0]} {c[0]}", cost) for c, cost in options if apart and len(c) == 2]
            if apart and run.start():
                options += [(" " + c, cost) for c, cost in options]
            if run.end() == len(seen) and not char.isalnum():
                options += [("", 0.0)]
            elif char in SPACERS or char in BRACKETS and (apart or not run.start()):
                options += [("", SWAPPED)]
            best: dict = {}
            for (a, b), (chance, text) in paths.items():
                for letters, cost in options:
                    x, y, total = a, b, chance + cost
                    for c in letters:
                        z = ord(c) - 96 if "a" <= c <= "z" else 27 if ord(c) > 127 else 0
                        total += self.chance[x][y][z]
                        x, y = y, z
                    if (x, y) not in best or best[x, y][0] < total:
                        best[x, y] = (total, (text, letters) if letters else text)
            paths = best
        text = max(((chance + self.chance[a][b][0], text) for (a, b), (chance, text) in paths.items()), key=lambda path: path[0])[1]
        letters = []
        while text:
            text, last = text
            letters.append(last)
        return "".join(reversed(letters))

    def restored_words(self, words: Words) -> tuple[list[str], np.ndarray]:
        """The restored forms of all disguised words, and the place of the first word behind each."""
        data, starts, ends = words.data, words.starts, words.ends
        if not len(starts):
            return [], np.zeros(0, np.int64)
        letter = LETTER[data] > 0
        size = ends - starts
        within = lambda marks: (total := np.append(0, np.cumsum(marks)))[ends] - total[starts]
        same = np.zeros(len(data), bool)
        same[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] < 128)
        spaced = np.zeros(len(data), bool)
        spaced[1:-1] = SPACED[data[1:-1]] & letter[:-2] & letter[2:]
        count, between = within(letter), within(spaced)
        dotted = (between >= 2) & (count <= between + 2)
        places = np.flatnonzero((within(SWAPS[data]) > 0) & (count > 0) | (within(same) > 0) | dotted)
        _, first, which = np.unique(words.hashes[places], return_index=True, return_inverse=True)
        raw = data.tobytes()
        clean = lambda word: re.sub(r"^[^\w@$!|+(]+|[^\w@$!|+(]+$", "", word.decode("utf-8", "ignore").lower())
        distinct = [self.restore(clean(raw[starts[i] : ends[i]]), bool(dotted[i])) for i in places[first]]
        # Letters spelled apart: three or more words of one character in a row, of which the last may have a mark after it.
        text_of = np.searchsorted(words.bounds, np.arange(len(starts)), "right") - 1
        marked = (size == 2) & letter[starts] & ~ALPHANUMERIC[data[ends - 1]]
        single = (size == 1) & (letter | SWAPS[data])[starts] | marked
        joined = np.append(False, single[1:] & single[:-1] & (text_of[1:] == text_of[:-1]))
        firsts = np.flatnonzero(single & ~joined)
        lasts = np.flatnonzero(single & ~np.append(joined[1:], False)) + 1
        long = lasts - firsts >= 3
        spelled, behind = [], []
        for i, j in zip(firsts[long].tolist(), lasts[long].tolist(), strict=True):
            seen = data[starts[i:j]].tobytes().decode().lower()
            # As any number of words, and as one, with or without a word of one letter on either side.
            for a, b, apart in [(0, len(seen), True), *((a, len(seen) - b, False) for a in (0, 1) for b in (0, 1) if len(seen) - a - b >= 3)]:
                spelled.append(self.restore(seen[a:b], apart))
                behind.append(i + a)
        return [distinct[k] for k in which] + spelled, np.concatenate([places, behind]).astype(np.int64)


@lru_cache(1)
def speller(counts: bytes) -> Speller:
    return Speller(np.frombuffer(counts))


def features(words: Words) -> list[np.ndarray]:
    """Per kind, a hash for every word: the word itself, less marks after it, and its beginnings; 0 where too short."""
    ends = words.ends.copy()
    for _ in range(3):
        ends -= (LETTER[words.data[ends - 1]] == 0) & (ends - 1 > words.starts) if len(ends) else 0
    out = [hash_ranges(words.data, words.starts, ends)]
    for size in PREFIXES:
        longer = ends - words.starts > size
        hashes = np.zeros(len(ends), U64)
        hashes[longer] = mix64(hash_ranges(words.data, words.starts[longer], words.starts[longer] + size) + U64(size))
        out.append(hashes)
    return out


def label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each feature."""
    for batch in small_batches(batches, 0):
        words = find_words(batch.column(0))
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        for hashes in features(words):
            order = np.lexsort((text, hashes))
            h, t = hashes[order], text[order]
            new = np.append(True, (h[1:] != h[:-1]) | (t[1:] != t[:-1]))[: len(h)] & (h > 0)
            h, t = h[new], toxic[t[new]]
            keys, which = np.unique(h, return_inverse=True)
            yield pa.record_batch({"key": keys.view(np.int64), "toxic": np.bincount(which, t, len(keys)).astype(np.int64), "n": np.bincount(which, minlength=len(keys))})


class Lexicon:
    def __init__(self, keys: np.ndarray, weights: np.ndarray) -> None:
        self.lookup, self.weights = Lookup(keys), np.append(weights, 0.0)

    def word_weights(self, words: Words) -> np.ndarray:
        """For every word, the highest weight of its features; 0 for unknown ones."""
        return np.max([self.weights[self.lookup.find(h)] for h in features(words)], axis=0)


def evidence(column: pa.Array, lexicon: Lexicon, speller: Speller | None) -> np.ndarray:
    """Per text: its highest word weight, the log of its weights' sum, and of the share of marked words."""
    words = find_words(column)
    weight, owner = lexicon.word_weights(words), np.repeat(np.arange(len(column)), np.diff(words.bounds))
    if speller:
        restored, places = speller.restored_words(words)
        again = find_words(pa.array([re.sub(r"[^\S ]", "", w) for w in restored], pa.string()))
        # A restored word counts in place of the one seen.
        behind = np.repeat(places - again.bounds[:-1], np.diff(again.bounds)) + np.arange(len(again.starts))
        np.maximum.at(weight, behind, lexicon.word_weights(again))
    highest = np.zeros(len(column))
    marked = weight > 0
    np.maximum.at(highest, owner[marked], weight[marked])
    total = np.bincount(owner, weight, len(column))
    share = np.bincount(owner, marked, len(column)) / np.maximum(1, np.diff(words.bounds))
    return np.stack([np.ones(len(column)), highest, np.log1p(total), np.sqrt(share)], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, trusted: Column, max_labelled: int = 20_000, max_lexicon: int = 200_000, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0).

    Labels (doc_id, toxic) count only where ``trusted`` holds and toxic is not
    null.  At most ``max_labelled`` labelled documents, chosen by a hash of
    doc_id, teach the lexicon and, on a quarter of their own, the weight of its
    evidence; the language model counts all documents.  A null or empty text
    has no evidence and gets the lowest score.  Without labels all scores are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    mark = F.xxhash64("doc_id", F.lit("labelled"))
    sample = labels.where(trusted & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic", mark.alias("_mark"))
    ids = sample.orderBy("_mark", "doc_id").limit(max_labelled).toArrow()
    chosen = spark.createDataFrame(ids).dropDuplicates(["doc_id"])
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") > 0).alias("toxic"), (F.col("_mark") % 4 == 0).alias("apart"))
    teach = known.where("NOT apart").select("text", "toxic")
    texts = {bool(r["toxic"]): r["n"] for r in teach.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = texts.get(True, 0), texts.get(False, 0)
    weight = F.log((F.col("toxic") + 1) / (bad + 2)) - F.log((F.col("n") - F.col("toxic") + 1) / (good + 2))
    found = (
        teach.mapInArrow(label_counts, "key long, toxic long, n long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where("toxic >= 3").select("key", weight.alias("weight")).where("weight > 2").orderBy(F.desc("weight"), "key").limit(max_lexicon).toArrow()
    )
    lexicon = Lexicon(found["key"].to_numpy().view(U64), found["weight"].to_numpy())
    shared = spark.sparkContext.broadcast(lexicon)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS**3, np.int64)
        for batch in small_batches(batches, 0):
            words = find_words(batch.column(0))
            counts += np.bincount(trigrams(words.data), minlength=LETTERS**3)
            # The words to look for weigh more than their share of the corpus.
            for i in np.flatnonzero(shared.value.word_weights(words) > 0):
                counts[trigrams(words.data[words.starts[i] : words.ends[i]])] += 100
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    rows = docs.select("text").mapInArrow(spell, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(LETTERS**3)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()

    proof = map_columns(known.where("apart"), "text", "evidence array<double>", lambda c: {"evidence": list(evidence(c, shared.value, None))}, keep_text=False).toArrow()
    toxic = proof["toxic"].to_numpy().astype(float)
    fitted = fit_logistic(np.array(proof["evidence"].to_pylist()), toxic) if 0 < toxic.sum() < len(toxic) else None
    model = spark.sparkContext.broadcast((counts.tobytes(), fitted))

    def score(column: pa.Array) -> dict:
        if model.value[1] is None:
            chance = np.zeros(len(column))
        else:
            chance = 1 / (1 + np.exp(-evidence(column, shared.value, speller(model.value[0])) @ model.value[1]))
        return {"score": chance, "predicted": (chance >= threshold).astype(np.int32)}

    return map_columns(docs, "text", "score double, predicted int", score, keep_text=True)


def remove_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that are not predicted to be toxic, with the columns of ``docs``; all labels are trusted."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))
    return score_toxicity(whole, labels, F.lit(True), **options).where("predicted = 0").select("_document.*")
