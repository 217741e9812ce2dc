"""Count tokens with a given tokenizer, without keeping the tokens."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from mention_analytics.llm.words import map_columns

# A byte-level vocabulary starts a new token at a single space between other
# characters, whatever stands around it.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r"\s\s")
# Pieces whose counts a worker remembers before it starts afresh.
REMEMBERED = 1 << 21
# Pieces that are encoded in one call.
BATCH_PIECES = 4096
MARKS = ".,;:!?"
# Byte-level vocabularies write the printable bytes of Latin-1 as themselves and
# the others, in order, as the characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}


class Counter:
    """Token counts of texts by the library that a tokenizer file is for."""

    def __init__(self, path: str) -> None:
        self.known: dict[str, int] = {}
        self.cuts = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        model = tokenizers.Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: model.encode_batch_fast(texts, add_special_tokens=False)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        split, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
        bytewise = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        whole = all(" " not in t["content"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in added)
        self.cuts = bytewise and whole and not parts.get("normalizer") and parts["model"]["type"] == "BPE"
        self.word = model.model.tokenize

    def pieces(self, text: str) -> list[str]:
        """``text`` cut at the safe places, less the space there; the first piece gets one to tell it apart."""
        parts = SAFE_CUT.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def learn(self, pieces: list[str]) -> None:
        """Remember the counts of ``pieces``.

        A byte-level vocabulary takes a space and letters as one unit and marks
        after them as another, so the model gets those without the steps before it.
        """
        known, rest = self.known, []
        for piece in pieces:
            word = piece.rstrip(MARKS)
            if not word.isalpha():
                rest.append(piece)
                continue
            if word not in known:
                known[word] = len(self.word((" " + word).encode().decode("latin-1").translate(BYTE_NAMES)))
            if word != piece:
                known[piece] = known[word] + len(self.word(piece[len(word) :]))
        for start in range(0, len(rest), BATCH_PIECES):
            part = rest[start : start + BATCH_PIECES]
            texts = [p[1:] if p.startswith(" ") else " " + p for p in part]
            known.update(zip(part, map(len, self.encode(texts)), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        if not self.cuts:
            return [len(x) for x in self.encode(texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [self.pieces(t) for t in texts]
        self.learn(list(set().union(*cut).difference(self.known)))
        return [sum(map(self.known.__getitem__, x)) for x in cut]


@lru_cache(4)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, batch_chars: int = 1 << 20) -> DataFrame:
    """``docs`` without its text, with n_bytes, n_tokens and over_limit (n_tokens > ``limit``).

    ``tokenizer`` is the path of a ``tokenizers`` .json or ``sentencepiece``
    .model file that every executor can open.  Counts are the library's own,
    without added special tokens; a null text is empty.

    Texts are taken in batches of about ``batch_chars`` characters.  They are
    cut where that cannot change their tokens, if the tokenizer has such
    places; each different piece is encoded once, and only its length is kept.
    """

    def count(column: pa.Array) -> dict:
        encoder = counter(tokenizer)
        n_bytes, n_tokens, batch, size = [], [], [], 0
        for value in column:
            text = value.as_py() or ""
            n_bytes.append(len(text.encode()))
            batch.append(text)
            size += len(text)
            if size >= batch_chars:
                n_tokens += encoder.count(batch)
                batch, size = [], 0
        n_tokens += encoder.count(batch)
        return {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": [n > limit for n in n_tokens]}

    return map_columns(docs, "text", "n_bytes long, n_tokens long, over_limit boolean", count, keep_text=False)
