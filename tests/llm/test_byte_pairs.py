"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from mention_analytics.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.byte_pairs(RANKS)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def made_up_texts() -> list[str]:
    rng = random.Random(2)
    parts = ["ab", "ing", "é", "日本", "th", " ", "  ", "\n", "e", "A", "́", "xxxxxxx", "123", "'ll", "<|endoftext|>", "🙂", "\0", "ß"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(3000)] + ["", " ", "ab" * 3000 + "ing" * 500, "e" * 5000]


def test_ids_are_those_of_the_library(vocabulary, library):
    for text in made_up_texts():
        ids = vocabulary.encode(text)
        assert list(memoryview(ids).cast("I")) == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_neighbours_fit_when_the_merges_keep_them(vocabulary):
    rng = random.Random(4)
    tokens = list(vocabulary.ranks)
    for _ in range(20_000):
        both = rng.choice(tokens) + rng.choice(tokens)
        cut = rng.randint(1, len(both) - 1)
        left, right = both[:cut], both[cut:]
        if left in vocabulary.ranks and right in vocabulary.ranks:
            assert vocabulary.fits(left, right) == (vocabulary.merge(both) == [left, right])


def test_encode_texts(spark, library):
    texts = [*made_up_texts()[:50], None, "", "a long text " * 20_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, _text string")
    rows = {r["doc_id"]: r for r in byte_pairs.encode_texts(docs.union(docs.limit(3)), RANKS).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert rows[i]["ids"] == ids and rows[i]["n_tokens"] == len(ids) and rows[i]["_text"] == "y"
        assert rows[i]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pairs.encode_texts(docs.where("false"), RANKS).count() == 0
