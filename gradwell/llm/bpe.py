"""Exact byte-pair encoding and decoding without replaying the merges.

A sequence of tokens is what the merges give exactly when every two neighbours
are compatible, that is, when no merge across their border comes before the merges
that made them.  The encoder therefore takes the longest token at each position,
checks it against the token before, and steps back where no token fits.  A position
is given up at most once, so the time is linear in the text.  Decoding looks tokens
up in a table of offsets into one buffer.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwell.llm.rows import text_or_empty

#: No token crosses a blank or a line break, so what lies between them is encoded by itself.
CHUNK = re.compile(r"[^ \t\r\n]+")
#: Long chunks are also cut behind a digit, which is a word of its own.
LONG_CHUNK = 8192
LONG_CUT = re.compile(rf".{{{LONG_CHUNK},}}?[0-9](?=[!-~])|.+", re.S)
#: Stands for the end of a word, which the last symbol of a word includes.
END = "\n"
NEVER = 1 << 60


class MergeTable:
    """The tokens of a vocabulary, the merges that make them, and which tokens can be neighbours."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        used: set[int] = set()
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            used.update(pair)
            if token in used or token in self.made:
                raise ValueError(f"merge {rank} makes {left + right!r}, which an earlier merge makes or uses")
            self.rank[pair], self.parts[token], self.made[token] = rank, pair, rank
        self.known: dict[tuple[int, int], bool] = {}
        text = {i: t[: -len(suffix)] + END if suffix and t.endswith(suffix) else t for t, i in vocab.items()}
        # A token that the merges never leave whole cannot be a neighbour.
        lost: set[int] = set()
        for i, pair in self.parts.items():
            if not lost.isdisjoint(pair) or not self._fit(*pair, self.made[i]):
                lost.add(i)
        usable = {i: t for i, t in text.items() if i not in lost}
        self.size = {i: len(t) for i, t in usable.items()}
        by_text = {t: i for i, t in usable.items()}
        # The next shorter token with which a token starts, or -1.
        self.shorter = {
            i: next((by_text[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_text), -1) for i, t in usable.items()
        }
        # Read backwards, the matches that end at a place are the tokens that start there.
        self.matches = ahocorasick.Automaton()
        for i, t in usable.items():
            self.matches.add_word(t[::-1], i)
        self.matches.make_automaton()

    def _fit(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge across the border of two tokens comes first.

        The symbols that ever touch the border are the last parts of the left token
        and the first parts of the right one, each until a merge uses it up.  Of
        equal merges the leftmost comes first.
        """
        until = before
        while True:
            other, other_until = right, before
            while True:
                rank = self.rank.get((left, other))
                if rank is not None and rank < until and rank <= other_until:
                    return False
                if other not in self.parts:
                    break
                other, other_until = self.parts[other][0], self.made[other]
            if left not in self.parts:
                return True
            left, until = self.parts[left][1], self.made[left]

    def compatible(self, left: int, right: int) -> bool:
        """``_fit`` of two whole tokens, remembered for the pairs seen."""
        pair = (left, right)
        fits = self.known.get(pair)
        if fits is None:
            if len(self.known) > 1_000_000:
                self.known.clear()
            fits = self.known[pair] = self._fit(left, right)
        return fits

    def encode(self, word: str) -> list[int]:
        """The tokens of one word, which ends with ``END`` where the vocabulary marks word ends."""
        n = len(word)
        longest = [-1] * n
        for end, token in self.matches.iter(word[::-1]):
            start = n - 1 - end
            if longest[start] < 0 or self.size[token] > self.size[longest[start]]:
                longest[start] = token
        tokens: list[int] = []
        open_at = bytearray(b"\1") * (n + 1)
        place, token = 0, longest[0]
        while place < n:
            while token >= 0:
                end = place + self.size[token]
                if open_at[end] and (not tokens or self.compatible(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                tokens.append(token)
                place = end
                token = longest[place] if place < n else -1
            elif tokens:
                open_at[place] = 0
                token = tokens.pop()
                place -= self.size[token]
                token = self.shorter[token]
            else:
                raise ValueError(f"the vocabulary lacks a symbol of {word[:40]!r}")
        return tokens


class BpeCodec:
    """Encodes and decodes as the ``tokenizers`` file at ``path`` says.

    The file names the text normalisation and the split into words, which the
    ``tokenizers`` package applies; the merges are worked out here.  Up to
    ``remembered`` characters of text and their tokens are kept for later texts.
    """

    def __init__(self, path: str, remembered: int = 16_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["decoder"] is not None or spec["model"]["type"] != "BPE":
            raise ValueError(f"{path} is not a BPE file without a decoder")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.end = END if suffix else ""
        self.table = MergeTable(spec["model"]["vocab"], spec["model"]["merges"], suffix)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(sorted(map(re.escape, self.added), key=len, reverse=True)) + ")")
        names = spec["model"]["vocab"] | self.added
        self.names = pa.array(sorted(names, key=names.get), pa.large_string())
        self.remembered, self.held = remembered, 0
        self.tokens: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self.words[word] = array("i", self.table.encode(word + self.end)).tobytes()
            self.held += len(word) + len(found)
        return found

    def _encode_chunk(self, chunk: str) -> bytes:
        found = []
        for part in self.added_pattern.split(chunk) if self.added else [chunk]:
            if part in self.added:
                found.append(array("i", [self.added[part]]).tobytes())
                continue
            for piece in LONG_CUT.findall(part) if len(part) > LONG_CHUNK else [part]:
                words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))
                found += [self._encode_word(word) for word, _ in words]
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The token ids of a text as 32-bit integers."""
        chunks = CHUNK.findall(text)
        if self.held > self.remembered:
            self.tokens.clear()
            self.words.clear()
            self.held = 0
        for chunk in set(chunks).difference(self.tokens):
            self.tokens[chunk] = self._encode_chunk(chunk)
            self.held += len(chunk) + len(self.tokens[chunk])
        return b"".join(map(self.tokens.__getitem__, chunks))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: the names of the tokens, joined by spaces."""
        names = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        return pc.binary_join(names, pa.scalar(" ", pa.large_string())).cast(pa.string())


@lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """The codec of a file, built once in each Python worker."""
    return BpeCodec(path)


def encode_text(text: Column, tokenizer_path: str) -> Column:
    """The token ids of each text; executors read the tokenizer file at ``tokenizer_path``."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(tokenizer_path)
        for batch in texts:
            ids = [bpe.encode(t.as_py()) for t in batch]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    return encode(text)


def decode_tokens(ids: Column, tokenizer_path: str) -> Column:
    """The text of each array of token ids, special tokens included."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(tokenizer_path)
        for batch in batches:
            yield bpe.decode(batch)

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``tokens`` (the ids of the whole text) and ``decoded``.

    No begin or end tokens are added and nothing is truncated; special tokens
    written out in a text become their ids.  Null and empty texts have no tokens and
    decode to an empty text.  Rows without an id and repeated rows are encoded like
    any other, an empty table gives an empty result, and other columns are ignored.
    """
    encoded = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), encode_text(text_or_empty(text_col), tokenizer_path).alias("tokens")
    )
    return encoded.withColumn("decoded", decode_tokens(F.col("tokens"), tokenizer_path))
