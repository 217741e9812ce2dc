"""Mine hard negatives: rows of another label that an anchor finds almost as similar as its positives.

Similarities are exact inner products of whole numbers.  Several candidates
share one multiplication: a bias makes their components 0 or more, and each
takes its own field of bits in one wide integer.  Multiplied by an anchor's
component and summed over all of them, the integer holds every candidate's
inner product in its field.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.llm.shipping import ship_package
from mention_analytics.llm.vectors import whole_vectors
from mention_analytics.settings import materialize, spread

# A double holds whole numbers of this many bits exactly, and multiplies them fastest.
WIDE_BITS = 53
# Anchors that meet all rows at a time, and scores held at a time.
ANCHORS = 1 << 16
SCORES = 1 << 20
FOUND = pa.schema([("place", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``rows``; the longer vectors' last components count as 0."""
    size = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :size], rows[:, :size]
    bias_a, bias_r = -min(0, int(anchors.min(initial=0))), -min(0, int(rows.min(initial=0)))
    a, r = anchors + bias_a, rows + bias_r
    bits = max(1, (size * int(a.max(initial=0)) * int(r.max(initial=0))).bit_length())
    fields = WIDE_BITS // bits
    if not fields:
        return (anchors.astype(object) @ rows.astype(object).T).astype(np.int64)
    wide = np.zeros((-(-len(r) // fields), size), np.int64)
    for k in range(fields):
        part = r[k::fields]
        wide[: len(part)] += part << (k * bits)
    products = (a.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    out = np.empty((len(a), len(r)), np.int64)
    for k in range(fields):
        part = out[:, k::fields]
        part[:] = (products[:, : part.shape[1]] >> (k * bits)) & ((1 << bits) - 1)
    out -= bias_a * rows.sum(1) + (bias_r * anchors.sum(1) + size * bias_a * bias_r)[:, None]
    return out


class Best:
    """The ``most`` best (place, vec_id, score) for every place: highest scores first, then smallest vec_id."""

    def __init__(self, most: int) -> None:
        self.most, self.parts, self.size, self.kept = most, [], 0, 0

    def add(self, place: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        self.parts.append((place, vec_id, score))
        self.size += len(place)
        if self.size > 2 * self.kept + SCORES:
            self.kept = self.size = len(self.take()[0])

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place, vec_id, score = map(np.concatenate, zip(*self.parts, strict=True)) if self.parts else [np.zeros(0, np.int64)] * 3
        order = np.lexsort((vec_id, -score, place))
        place, vec_id, score = place[order], vec_id[order], score[order]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (vec_id[1:] != vec_id[:-1]) | (score[1:] != score[:-1])
        place, vec_id, score = place[new], vec_id[new], score[new]
        good = np.arange(len(place)) - np.searchsorted(place, place) < self.most
        self.parts = [(place[good], vec_id[good], score[good])]
        return self.parts[0]


class Anchors:
    """A group of anchors in the order of their labels, with their positives' scores once these are known."""

    def __init__(self, table: pa.Table) -> None:
        column = table["embedding"].combine_chunks()
        good, vectors = whole_vectors(column if isinstance(column, pa.Array) else column.chunk(0))
        ids, labels = (table[name].to_numpy()[good] for name in ("vec_id", "label"))
        order = np.lexsort((ids, labels))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        # scores[a, k] is that of anchor a's positive k; -1, which no negative can follow, where there is none.
        self.scores = np.zeros((len(ids), 0), np.int64)

    def slices(self, start: int, stop: int, rows: int) -> Iterator[slice]:
        step = max(1, SCORES // max(1, rows))
        return (slice(i, min(stop, i + step)) for i in range(start, stop, step))

    def find_positives(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: Best) -> None:
        """Offer ``best`` the rows most similar to each anchor of the same label; its place is the anchor's."""
        for label in np.intersect1d(labels, self.labels):
            mine = labels == label
            row_ids, rows = ids[mine], vectors[mine]
            for part in self.slices(*np.searchsorted(self.labels, [label, label + 1]), len(rows)):
                scores = inner_products(self.vectors[part], rows)
                other = row_ids != self.ids[part, None]
                if len(rows) > best.most + 1:
                    # The anchor itself may be among the rows, so one more is let through.
                    other &= scores >= np.partition(scores, -best.most - 1)[:, -best.most - 1, None]
                anchor, row = np.nonzero(other)
                best.add(anchor + part.start, row_ids[row], scores[anchor, row])

    def find_negatives(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: Best, least_percent: int) -> None:
        """Offer ``best`` the rows of other labels within reach of each positive; places number anchors times positives."""
        each = self.scores.shape[1]
        lowest = np.where(self.scores < 0, np.iinfo(np.int64).max // 100, self.scores).min(1, initial=np.iinfo(np.int64).max // 100)
        highest = self.scores.max(1, initial=-1)
        for part in self.slices(0, len(self.ids), len(ids)):
            scores = inner_products(self.vectors[part], vectors)
            near = (scores <= highest[part, None]) & (scores >= lowest[part, None] * least_percent // 100) & (labels != self.labels[part, None])
            anchor, row = np.nonzero(near)
            score = scores[anchor, row]
            for k in range(each):
                limit = self.scores[part, k][anchor]
                good = (limit >= 0) & (least_percent * limit <= 100 * score) & (score <= limit)
                best.add((anchor[good] + part.start) * each + k, ids[row[good]], score[good])


def search(rows: DataFrame, anchors: Anchors, most: int, least_percent: int | None) -> DataFrame:
    """(place, vec_id, score, rank) of the ``most`` best positives, or of the negatives from ``least_percent`` on."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, best = shared.value, Best(most)
        for batch in batches:
            good, vectors = whole_vectors(batch.column("embedding"))
            ids, first = np.unique(batch.column("vec_id").to_numpy()[good], return_index=True)
            labels, vectors = batch.column("label").to_numpy()[good][first], vectors[first]
            if least_percent is None:
                anchors.find_positives(ids, labels, vectors, best)
            else:
                anchors.find_negatives(ids, labels, vectors, best, least_percent)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.take()], schema=FOUND)

    found = rows.mapInArrow(work, "place long, vec_id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows``.

    ``rows`` has vec_id, embedding and a whole-number label.  Components are
    taken as floor(256 x), and scores are their inner products with the anchor.
    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  Each gets up to ``negatives`` rows of other labels, the
    most similar first, that score at most as much as the positive and at least
    ``least_percent`` percent of it.  Equal scores go by the smaller vec_id.

    Every anchor meets every row.  Anchors are broadcast in groups of about
    65,536, however many there are, and a task keeps only the best rows per anchor.

    Rows without a label or vector, or with a component that is null or not
    finite, take no part.  Shorter vectors count as filled up with 0.  Repeated
    rows count once; different rows should not share a vec_id.  Anchors without positives or negatives have no rows, and
    so has an empty table.  Other columns are ignored.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor")).where("label IS NOT NULL AND embedding IS NOT NULL")
    anchors = materialize(rows.where("anchor").drop("anchor").distinct(), "anchors")
    rows = spread(rows.drop("anchor"))
    groups = max(1, -(-anchors.count() // ANCHORS))
    found = []
    for group in range(groups):
        mine = Anchors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow())
        # At most ``positives`` rows for each anchor of the group.
        best = search(rows, mine, positives, None).toArrow()
        place, rank, ids, score = (best[name].to_numpy() for name in ("place", "rank", "vec_id", "score"))
        mine.scores = np.full((len(mine.ids), positives), -1, np.int64)
        mine.scores[place, rank - 1] = score
        pairs = pa.table({"place": place * positives + rank - 1, "anchor_id": mine.ids[place], "positive_id": ids, "positive_score": score})
        near = search(rows, mine, negatives, least_percent).join(rows.sparkSession.createDataFrame(pairs), "place")
        out = near.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.append(materialize(out, "hard-negatives"))
    return reduce(DataFrame.unionByName, found)
