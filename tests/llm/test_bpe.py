"""Byte-pair encoding against a replay of the merges and against the tokenizers package."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gradwell.llm.bpe import END, BpeCodec, MergeTable, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with the cases that split, fold or join in unusual ways.
ODD = ["", " ", None, "It's 1234 o'clock", "ΟΔΟΣ İx ß", "é e ́", "a\xa0b\x1cc d", "<|endoftext|>x<|startoftext|>",
       "<|endoftext", "日本語 한국어", "!?" * 40, "a" * 20_000, "a1b2" * 9_000, "7" * 9_000 + "é", "\x00 \x7f", "👩‍👧"]


def replayed(word, merges):
    """The merges applied one by one, the earliest first and from the left."""
    parts = list(word)
    while True:
        found = [(merges.index((a, b)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (a, b) in merges]
        if not found:
            return parts
        at = min(found)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_tokens_are_those_of_the_merges():
    rng = random.Random(4)
    for _ in range(150):
        names, merges = list("abc"), []
        while len(merges) < 14:
            pair = (rng.choice(names), rng.choice(names))
            if "".join(pair) not in names:
                merges.append(pair)
                names.append("".join(pair))
        table = MergeTable({t: i for i, t in enumerate(names)}, merges, "")
        for _ in range(40):
            word = "".join(rng.choice("aaabc") for _ in range(rng.randrange(1, 16)))
            assert [names[i] for i in table.encode(word)] == replayed(word, merges)


def test_a_vocabulary_without_a_symbol_is_refused():
    with pytest.raises(ValueError, match="lacks a symbol"):
        MergeTable({"a": 0}, [], "").encode("ab")
    with pytest.raises(ValueError, match="merge 1"):
        MergeTable({"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, [("ab", "c"), ("a", "b")], "")
    assert MergeTable({"a</w>": 0}, [], "</w>").encode("a" + END) == [0]


def test_documents_equal_the_package(spark):
    theirs = Tokenizer.from_file(PATH)
    rng = random.Random(5)
    names = [n.replace("</w>", "") for n in theirs.get_vocab()]
    texts = ODD + ["".join(rng.choice([" ", rng.choice(names)]) for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, texts[3], 0)]
    # A column named like one of the results must not disturb them.
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    found = encode_documents(docs, PATH).collect()
    assert len(found) == len(rows)
    texts_of = {i: t or "" for i, t, _ in rows}
    for row in found:
        ids = theirs.encode(texts_of[row.doc_id], add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == theirs.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), PATH).count() == 0


def test_forgetting_texts_changes_nothing():
    small, large = BpeCodec(PATH, remembered=10), BpeCodec(PATH)
    for text in ["one two", "two three", "one two three"]:
        assert small.encode(text) == large.encode(text)
        assert np.frombuffer(small.encode(text), np.int32).size == len(text.split())
