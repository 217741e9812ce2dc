"""Word hashes of whole Arrow text columns, computed with numpy over the raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mention_analytics.llm.shipping import ship_package

U64 = np.uint64
# An odd multiplier has an inverse modulo 2**64, so the hash of a word is the
# difference of two running sums, whatever its place in the text.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
CHUNK = 1 << 19
BATCH_BYTES = 1 << 21

# Bytes of words that white space ends, and of words of letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(1)
def byte_codes() -> np.ndarray:
    """A 64-bit code per byte; A-Z share the codes of a-z."""
    codes = mix64(np.arange(1, 257, dtype=U64) * U64(BASE))
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@lru_cache(2)
def powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """The words of a text column: word i of all texts has hash ``hashes[i]`` and lies at
    ``data[starts[i]:ends[i]]``; text d has the words ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the n + 1 offsets of its texts; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, letters: np.ndarray = NOT_SPACE) -> Words:
    """Split every text into runs of ``letters`` and hash each, with A-Z taken as a-z."""
    data, offsets = text_bytes(column)
    inside = letters[data]
    edges = inside.copy()
    edges[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    edges[firsts] = inside[firsts]
    starts = np.flatnonzero(edges)
    edges = inside.copy()
    edges[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    edges[lasts] = inside[lasts]
    ends = np.flatnonzero(edges) + 1
    return Words(data, starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges of bytes, which must be in order and apart, in chunks of bounded size."""
    out, codes, i = np.empty(len(starts), U64), byte_codes(), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + CHUNK, "right")))
        part = data[low : ends[j - 1]]
        size = max(CHUNK, 1 << int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(codes[part] * powers(size, BASE)[: len(part)], out=sums[1:])
        first, last = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[last] - sums[first]) * powers(size, BASE_INVERSE)[first]
        i = j
    return mix64(out)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, across all texts: the caller skips those that cross a border."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, U64)
    for k in range(size):
        out = out * U64(BASE) + hashes[k : k + count]
    return mix64(out)


def small_batches(batches: Iterator[pa.RecordBatch], text: str | int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, as the work on a batch takes many times its size."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1][1:]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BATCH_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_columns(df: DataFrame, text: str, added: str, work: Callable[[pa.Array], dict], keep_text: bool) -> DataFrame:
    """Add the columns ``added`` (DDL) that ``work`` makes from each batch of column ``text``.

    Other columns stay, except those that ``added`` names too.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names and (keep_text or f.name != text)]
    # The text is sent once: as one of the columns that stay, or as the last one.
    place = next((i for i, f in enumerate(kept) if f.name == text), len(kept))
    source = df.select(*[df[f"`{f.name}`"] for f in kept], *([df[f"`{text}`"]] if place == len(kept) else []))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            made = work(batch.column(place))
            columns = [batch.column(i) for i in range(len(kept))] + [pa.array(made[f.name]) if not isinstance(made[f.name], pa.Array) else made[f.name] for f in new]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + [f.name for f in new])

    return source.mapInArrow(rows, StructType([*kept, *new]))
