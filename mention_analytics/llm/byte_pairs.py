"""Encode texts by a byte-level BPE vocabulary of ranks, and decode the ids.

A sequence of tokens is what the merges give exactly when every two neighbours
are: then no merge would have crossed their border.  So a piece of text is
covered from left to right by the longest tokens that an automaton finds, each
checked only against the one before it, and a step back takes the next shorter
token.  A place from which no token leads on is never tried twice, which keeps
the time linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from mention_analytics.llm.words import map_columns

# The usual split of byte-level vocabularies: English endings, then words, numbers and marks with the space before them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Different pieces a task remembers, and the longest it does, in characters.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
ID_BYTES = 4


class BytePairs(dict):
    """Maps a piece of text to its ids, each as 4 bytes in little-endian order."""

    def __init__(self, path: str, split: str = SPLIT) -> None:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.fitting: dict[tuple[bytes, bytes], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int, float]]] = {}
        self.shorter: dict[bytes, bytes] = {}
        # The automaton reads text, so every byte stands for the Latin-1 character of its value.
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, token))
        self.automaton.make_automaton()

    def merge(self, piece: bytes, least: int = 1) -> list[bytes]:
        """The tokens of a short piece by the merges themselves, lowest rank first, until ``least`` are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > least:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
            i = ranks.index(min(ranks))
            if ranks[i] == math.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int, float]]:
        """The parts of ``token`` that lie at its start (side 0) or end (1) while it is merged.

        Each comes with the ranks of the merges that make it and that use it up.
        """
        key = (token, side)
        if key not in self.edges:
            part, used, out = token, math.inf, []
            while len(part) > 1:
                out.append((part, self.ranks[part], used))
                part, used = self.merge(part, 2)[side], self.ranks[part]
            self.edges[key] = [*out, (part, -1, used)]
        return self.edges[key]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are when they meet.

        They don't if a part at the end of one and a part at the start of the
        other are both there when it is the turn of the merge that joins them.
        Of two merges with the same rank, the left one comes first.
        """
        find = self.ranks.get
        for a, made_a, used_a in self.edge(left, 1):
            for b, made_b, used_b in self.edge(right, 0):
                if made_a <= used_b and made_b < used_a:
                    rank = find(a + b)
                    if rank is not None and rank < used_a and rank <= used_b:
                        return False
        return True

    def next_shorter(self, token: bytes) -> bytes:
        """The longest token that ``token`` starts with, itself aside; empty if there is none."""
        if token not in self.shorter:
            starts = (token[:size] for size in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((x for x in starts if self.automaton.exists(x.decode("latin-1"))), b"")
        return self.shorter[token]

    def cover(self, piece: bytes) -> list[bytes]:
        """The tokens of a piece of any length."""
        longest = [b""] * (len(piece) + 1)
        for last, (before, token) in self.automaton.iter(piece.decode("latin-1")):
            # Matches come by their ends, so the last one to start at a place is its longest.
            longest[last - before] = token
        out, before, fitting = [], b"", self.fitting
        dead = bytearray(len(piece) + 1)
        place, token = 0, longest[0]
        while place < len(piece):
            while token:
                end = place + len(token)
                if not dead[end]:
                    fits = fitting.get((before, token))
                    if fits is None:
                        if len(fitting) > REMEMBERED:
                            fitting.clear()
                        fits = fitting[before, token] = not before or self.fits(before, token)
                    if fits:
                        break
                token = self.next_shorter(token)
            if token:
                out.append(token)
                before, place, token = token, end, longest[end]
            elif out:
                dead[place] = 1
                token = out.pop()
                before = out[-1] if out else b""
                place -= len(token)
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return out

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = [data] if data in self.ranks else self.cover(data)
        ids = b"".join(self.ranks[token].to_bytes(ID_BYTES, "little") for token in tokens)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, 4 bytes each."""
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, ranks: str, keep_ids: bool = True) -> DataFrame:
    """``docs`` without its text, with n_tokens, ids, ids_sha256 and decoded_sha256.

    ``ranks`` is the path of a .tiktoken file that every executor can open.  The
    ids are those of the ``tiktoken`` library without special tokens; letters
    that a newer Unicode version added may be split differently.  ids_sha256 is
    the digest of the ids as little-endian 32-bit integers, decoded_sha256 that
    of the bytes they stand for.  ``keep_ids=False`` leaves the ids out.

    A null or empty text has no tokens.  Texts of any length are encoded whole,
    in time proportional to it.  Repeated rows stay; a column of ``docs`` named
    like a new one is replaced.
    """

    def work(column: pa.Array) -> dict:
        vocabulary = byte_pairs(ranks)
        out = {"n_tokens": [], "ids": [], "ids_sha256": [], "decoded_sha256": []}
        for value in column:
            ids = vocabulary.encode(value.as_py() or "")
            out["n_tokens"].append(len(ids) // ID_BYTES)
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(vocabulary.decode(ids)).hexdigest())
            if keep_ids:
                out["ids"].append(np.frombuffer(ids, np.int32))
        return out | {"ids": pa.array(out["ids"], pa.list_(pa.int32()))}

    ids = "ids array<int>, " if keep_ids else ""
    return map_columns(docs, "text", f"n_tokens long, {ids}ids_sha256 string, decoded_sha256 string", work, keep_text=False)
