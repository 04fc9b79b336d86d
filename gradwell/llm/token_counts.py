"""Token counts of whole texts, without keeping the tokens.

Texts are cut at boundaries that no token crosses, distinct pieces are encoded in
batches of about equal bytes, and only lengths leave the tokenizer.  A word that
occurs a thousand times in a batch is encoded once.  The cuts are found in the UTF-8
bytes of many texts at a time, and pieces become Python strings only once each.

Text without white space can be one piece of any length.  It is encoded a stretch at a
time: each stretch begins between two tokens of the one before, where a byte-pair
tokenizer would not merge the neighbours.  Such encodings put together are the encoding
of the whole, as every pair of neighbours in them is one that the tokenizer leaves apart.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwell.llm.rows import text_or_empty

#: A cut falls between a character that is no white space and one of these.
#: Byte-level tokenizers split there before they merge, so counts add up.
_BLANKS = np.isin(np.arange(256), list(b" \t\r\n"))
#: White space of one byte, and the bytes of longer white space read as one number.
_SPACES = [int.from_bytes(chr(i).encode(), "big") for i in range(0x3001) if chr(i).isspace()]
_SHORT_SPACES = np.isin(np.arange(256), [s for s in _SPACES if s < 0x80])
#: Byte-level tokenizers make one word of a blank and letters, and another of the marks behind them.
_PLAIN = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+)([!-&(-/:-@\[-`{-~]*)")
#: They write each byte as a letter: visible ones as themselves, the others as those from U+0100 on.
_HIDDEN = [b for b in range(256) if b < 33 or 127 <= b < 161 or b == 173]
_BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
#: What a remembered piece takes beside its text: its place in the dictionary and its length.
_ENTRY_BYTES = 100
#: Tokens at the end of a stretch that are tried as the beginning of the next one.
_TRIES = 50


def _piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin whose UTF-8 bytes follow each other in ``data``."""
    at = np.flatnonzero(_BLANKS[data[1:]]) + 1
    after_space = _SHORT_SPACES[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    before = [data[at[wide] - k].astype(np.int32) for k in (1, 2, 3)]
    two = before[0] | before[1] << 8
    after_space[wide] = np.isin(two, _SPACES) | np.isin(two | before[2] << 16, _SPACES)
    begins = np.zeros(len(data) + 1, bool)
    begins[at[~after_space]] = True
    begins[text_starts] = True
    return np.flatnonzero(begins[:-1])


def _within_word(text: str, at: int) -> bool:
    """Whether the characters around ``at`` are of one kind, so that no tokenizer's word rule divides them there."""
    near = text[max(0, at - 3) : at + 1]
    kinds = {"L" if c.isalpha() else "N" if c.isnumeric() else "S" if c.isspace() or c < " " else "P" for c in near}
    return len(kinds) == 1 and "S" not in kinds


class TokenCounter:
    """Counts tokens with a ``tokenizers`` file that splits words before white space.

    ``batch_bytes`` bounds what is encoded in one call, ``stretch`` the characters of
    one piece encoded in one call, and ``remembered`` the memory, in bytes, of the pieces
    whose length is kept for later texts.
    """

    def __init__(self, path: str, batch_bytes: int = 1 << 20, remembered: int = 96 << 20, stretch: int = 1 << 16):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.batch_bytes = batch_bytes
        self.remembered = remembered
        self.stretch = stretch
        self.lengths: dict[str, int] = {}
        self.held = 0
        spec = json.loads(self.tokenizer.to_str())
        rule = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        self.plain_rule = (
            spec["normalizer"] is None
            and rule.items() <= (spec["pre_tokenizer"] or {}).items()
            and not any(_PLAIN.fullmatch(" a" + t["content"].lstrip()) for t in spec["added_tokens"])
        )

    def _count_word(self, word: str) -> int:
        """The tokens of one word of a byte-level tokenizer, given to its merges directly."""
        n = self.lengths.get(word)
        if n is None:
            letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            n = self.lengths[word] = len(self.tokenizer.model.tokenize(letters))
            self.held += getsizeof(word) + _ENTRY_BYTES
        return n

    def _learn(self, found: list[str]) -> None:
        """Know the length of every piece in ``found``; the known ones are forgotten when they fill the memory."""
        if self.held > self.remembered:
            self.lengths.clear()
            self.held = 0
        batch, size = [], 0
        for piece in found:
            if piece in self.lengths:
                continue
            if self.plain_rule and len(piece) < 100 and (plain := _PLAIN.fullmatch(piece)):
                word, marks = plain.groups()
                n = self._count_word(word)
                if not marks:
                    continue
                self.lengths[piece] = n + self._count_word(marks)
                self.held += getsizeof(piece) + _ENTRY_BYTES
                continue
            self.held += getsizeof(piece) + _ENTRY_BYTES
            if len(piece) > self.stretch:
                self.lengths[piece] = self._count_long(piece)
                continue
            batch.append(piece)
            size += len(piece)
            if size >= self.batch_bytes:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.lengths.update(zip(batch, map(len, encoded)))

    def _encoded(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return encoded.ids, encoded.offsets

    def _count_long(self, text: str) -> int:
        """The tokens of a text, encoded a stretch at a time."""
        start, size, total = 0, self.stretch, 0
        ids, spans = self._encoded(text[:size])
        # Tokens can hold parts of a character, which stay together: a cut lies where one ends and the next begins.
        whole = lambda spans, k: spans[k - 1][1] <= spans[k][0]
        while start + size < len(text):
            for k in range(len(ids) - 1, max(0, len(ids) - _TRIES), -1):
                cut = start + spans[k][0]
                if not whole(spans, k) or not _within_word(text, cut):
                    continue
                next_ids, next_spans = self._encoded(text[cut : cut + self.stretch])
                first = next(j for j in range(k - 1, -1, -1) if j == 0 or whole(spans, j))
                end = next(j for j in range(1, len(next_ids) + 1) if j == len(next_ids) or whole(next_spans, j))
                both = text[start + spans[first][0] : cut + next_spans[end - 1][1]]
                if self._encoded(both)[0] == ids[first:k] + next_ids[:end]:
                    start, size, total, ids, spans = cut, self.stretch, total + k, next_ids, next_spans
                    break
            else:  # no place to cut: look further on
                size *= 2
                ids, spans = self._encoded(text[start : start + size])
        return total + len(ids)

    def _pieces(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes at which texts begin and end, those at which their pieces do, and the tokens of each piece."""
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2] or pa.py_buffer(b"")
        held = held.slice(bounds[0], bounds[-1] - bounds[0])
        bounds = bounds - bounds[0]
        starts = _piece_starts(np.frombuffer(held, np.uint8), bounds[:-1])
        cuts = np.append(starts, bounds[-1]).astype(np.int32)
        found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), held).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        lengths = np.fromiter(map(self.lengths.__getitem__, distinct), np.int64, len(distinct))
        return bounds, cuts, lengths[found.indices.to_numpy()]

    def count(self, text: str) -> int:
        return self.count_all(pa.array([text], pa.string()))[0]

    def count_all(self, texts: pa.StringArray) -> list[int]:
        """Token counts of several texts, encoding what they share once."""
        out, first = [], 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + 8 * self.batch_bytes)))
            bounds, cuts, lengths = self._pieces(texts[first:last])
            total = np.append(0, np.cumsum(lengths))
            out += np.diff(total[np.searchsorted(cuts, bounds)]).tolist()
            first = last
        return out

    def split(self, text: str, limit: int) -> Iterator[tuple[str, int]]:
        """The text in parts of at most ``limit`` tokens, each with its number of tokens.

        Parts end before white space.  A single word of more tokens is halved until its
        parts fit; a character is never cut, so ``limit`` must hold the tokens of any one.
        """
        data = text.encode()
        _, cuts, lengths = self._pieces(pa.array([text], pa.string()))
        total = np.append(0, np.cumsum(lengths))
        first = 0
        while first < len(lengths):
            last = int(np.searchsorted(total, total[first] + limit, "right")) - 1
            part = data[cuts[first] : cuts[max(last, first + 1)]].decode()
            if last > first:
                yield part, int(total[last] - total[first])
            else:
                last, middle = first + 1, len(part) // 2
                yield from self.split(part[:middle], limit)
                yield from self.split(part[middle:], limit)
            first = last


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text; executors read the tokenizer file at ``tokenizer_path``."""

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_path)
        for batch in texts:
            yield pa.array(counter.count_all(batch), pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    No begin or end tokens are added and nothing is truncated; special tokens
    written out in a text count as the tokenizer reads them by default.  Null and
    empty texts have 0 tokens.  Rows without an id and repeated rows are counted
    like any other; other columns are ignored.
    """
    text = text_or_empty(text_col)
    counted = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
