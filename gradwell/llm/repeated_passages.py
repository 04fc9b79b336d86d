"""Removal of passages that an earlier document already holds.

A byte is removed when it lies in a string of ``min_bytes`` bytes that also occurs
in a document with a smaller id.  The search follows prefix-free parsing: a
rolling hash sets triggers, and the text between them forms phrases, so repeated
text is cut into the same phrases wherever it stands.  A trigger is the lowest
hash among those inside a window of ``min_bytes`` bytes; every window therefore
has one, and equal windows have the same.

1. Phrases whose trigger occurs in one document only are dropped.  This needs the
   trigger hashes alone and leaves little but repeated text.
2. The remaining phrases form a dictionary of distinct phrases, each with the
   smallest document that holds it.
3. Distinct phrases that share a trigger can overlap in part, as they do where a
   repeated passage begins or ends.  Their suffixes are brought together by Spark's
   shuffle, cut at ``min_bytes`` bytes, because what follows cannot change the
   answer; equal suffixes take the smallest document of any.
4. Every document gathers the windows found in smaller documents.

Texts are shuffled once, into a table bucketed by block, and the later steps
bring their findings to the blocks.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradwell.llm.rows import shuffles_removed, text_or_empty, written
from gradwell.session import fresh_path

#: Bytes that the rolling hash covers.
GRAM = 20
#: Windows handled at a time, so that the arrays of a very long text stay small.
STRETCH = 1 << 20
#: Windows in a phrase at most; only runs of one repeated pattern reach it.
LONGEST = 64
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


def _joined(width: int, wanted: int, first: np.ndarray, join) -> np.ndarray:
    """Combine values over ``wanted`` neighbours by joining ranges of doubled width."""
    parts, at, done = first, 0, None
    while True:
        if wanted & width:
            done = parts if done is None else join(done[: len(parts) - at], parts[at:], width)
            at += width
        if width * 2 > wanted:
            return done
        parts = join(parts[:-width], parts[width:], width)
        width *= 2


def triggers(raw: np.ndarray, min_bytes: int) -> np.ndarray:
    """For every window of ``min_bytes`` bytes the lowest rolling hash inside it."""

    def follow(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        n = min(len(a), len(b))
        return a[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + b[:n]

    def lower(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        n = min(len(a), len(b))
        return np.minimum(a[:n], b[:n])

    h = _joined(1, GRAM, _CODES[raw], follow)[: len(raw) - GRAM + 1]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return _joined(1, min_bytes - GRAM + 1, h, lower)[: len(raw) - min_bytes + 1]


def phrases(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of a text: trigger, first window and number of windows of each."""
    raw, found = np.frombuffer(text, np.uint8), []
    for start in range(0, len(raw) - min_bytes + 1, STRETCH):
        lowest = triggers(raw[start : start + STRETCH + min_bytes - 1], min_bytes)
        cuts = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
        begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(lowest)]])
        if (ends - begins).max() > LONGEST:
            pieces = [np.arange(b, e, LONGEST) for b, e in zip(begins, ends)]
            ends = np.minimum(np.concatenate([p + LONGEST for p in pieces]), np.repeat(ends, [len(p) for p in pieces]))
            begins = np.concatenate(pieces)
        found.append((lowest[begins], begins + start, ends - begins))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _short(trigger: np.ndarray, parts: int) -> np.ndarray:
    """The part that a trigger is counted in, in the low half, and what tells it apart there."""
    return (trigger & ~_LOW) | ((trigger & _LOW) % np.uint64(parts))


def _shared_triggers(texts: DataFrame, parts: int, min_bytes: int) -> DataFrame:
    """(block, triggers): the triggers of each block that more than one document has."""

    def gather(batches):
        for batch in batches:
            blocks = batch["block"].to_numpy(zero_copy_only=False)
            out = []
            for block in np.unique(blocks):
                texts = batch["text"].take(pa.array(np.flatnonzero(blocks == block)))
                keys = [np.unique(_short(phrases(t.as_py(), min_bytes)[0], parts)) for t in texts]
                # once for a trigger of one document, twice for a trigger of several
                every, counts = np.unique(np.concatenate(keys), return_counts=True)
                every = np.sort(np.concatenate([every, every[counts > 1]]) if len(every) else every)
                part = every & _LOW
                order = np.argsort(part, kind="stable")
                every, part = every[order], part[order]
                for chunk in np.split(every, np.flatnonzero(part[1:] != part[:-1]) + 1) if len(every) else []:
                    rest = (chunk >> np.uint64(32)).astype(np.uint32)
                    out.append({"part": int(chunk[0] & _LOW), "block": int(block), "rest": rest.tobytes()})
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("part", pa.int64()), ("block", pa.int64()), ("rest", pa.binary())])
            )

    def compare(table: pa.Table) -> pa.Table:
        part, blocks = table["part"][0].as_py(), table["block"].to_numpy()
        rest = [np.frombuffer(x.as_py(), np.uint32) for x in table["rest"]]
        every = np.concatenate(rest)
        every.sort()
        several = np.unique(every[1:][every[1:] == every[:-1]])
        out = []
        for block, own in zip(blocks, rest):
            own = np.unique(own)
            own = own[np.isin(own, several, assume_unique=True)]
            if len(own):
                keys = (own.astype(np.uint64) << np.uint64(32)) | np.uint64(part)
                out.append({"block": int(block), "triggers": keys.tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("triggers", pa.binary())]))

    entries = texts.select("block", "text").mapInArrow(gather, "part long, block long, rest binary")
    return entries.groupBy("part").applyInArrow(compare, "block long, triggers binary")


def _shared_phrases(texts: DataFrame, shared: DataFrame, parts: int, min_bytes: int) -> DataFrame:
    """The phrases of every document whose trigger occurs in another one too."""
    schema = pa.schema(
        [("block", pa.int64()), ("doc_id", pa.int64()), ("mark", pa.int64()), ("start", pa.int64()), ("windows", pa.int32())]
        + [("trigger", pa.int64()), ("phrase", pa.int64()), ("content", pa.binary())]
    )

    def find(texts: pa.Table, shared: pa.Table) -> pa.Table:
        live = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(x.as_py(), np.uint64) for x in shared["triggers"]]))
        out = []
        for i in range(len(texts) if len(live) else 0):
            text = texts["text"][i].as_py()
            trigger, start, windows = phrases(text, min_bytes)
            keys = _short(trigger, parts)
            at = np.minimum(np.searchsorted(live, keys), len(live) - 1)
            kept = live[at] == keys
            if not kept.any():
                continue
            trigger, start, windows = trigger[kept].view(np.int64), start[kept], windows[kept]
            content = [text[a:b] for a, b in zip(start.tolist(), (start + windows + min_bytes - 1).tolist())]
            n = len(content)
            columns = [np.full(n, texts[c][i].as_py()) for c in ("block", "doc_id", "mark")] + [start, windows.astype(np.int32), trigger]
            columns = [pa.array(c) for c in columns]
            phrase = np.frombuffer(b"".join(map(xxhash.xxh64_digest, content)), np.int64)
            columns += [pa.array(phrase), pa.array(content, pa.binary())]
            out.append(pa.RecordBatch.from_arrays(columns, schema=schema))
        return pa.Table.from_batches(out, schema)

    return texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        find, "block long, doc_id long, mark long, start long, windows int, trigger long, phrase long, content binary"
    )


def _suffixes(phrases: DataFrame, min_bytes: int) -> DataFrame:
    """One row for every window of the phrases; equal windows have the same trigger and the same ``suffix``."""
    return phrases.withColumn("i", F.explode(F.sequence(F.lit(1), F.length("content") - min_bytes + 1))).select(
        "trigger", "phrase", "i", "first", F.xxhash64(F.substring("content", F.col("i"), F.lit(min_bytes))).alias("suffix")
    )


def _first_documents(found: DataFrame, min_bytes: int, at_once: int = 10_000) -> DataFrame:
    """(trigger, phrase, first, firsts): the smallest document with each phrase and, where they can differ, with each window.

    The phrases of one trigger are compared inside one task.  A trigger with more
    than ``at_once`` distinct phrases is too much for that: its windows are
    shuffled one by one.
    """
    dictionary = written(found.groupBy("trigger", "phrase").agg(F.min("doc_id").alias("first")), "phrases")
    several = dictionary.groupBy("trigger").agg(F.count("*").alias("n")).filter("n > 1")
    partial = written(
        found.join(several, "trigger").groupBy("trigger", "n", "phrase", "content").agg(F.min("doc_id").alias("first")),
        "partial-phrases",
    )
    few = partial.filter(F.col("n") <= at_once).repartition("trigger")
    near = _suffixes(few, min_bytes).withColumn("smallest", F.min("first").over(Window.partitionBy("trigger", "suffix")))
    many = _suffixes(partial.filter(F.col("n") > at_once), min_bytes)
    far = many.join(many.groupBy("trigger", "suffix").agg(F.min("first").alias("smallest")), ["trigger", "suffix"])

    def gathered(windows: DataFrame) -> DataFrame:
        each = F.array_sort(F.collect_list(F.struct("i", "smallest"))).getField("smallest")
        return windows.groupBy("trigger", "phrase").agg(each.alias("firsts"))

    return dictionary.join(gathered(near).unionByName(gathered(far)), ["trigger", "phrase"], "left")


OUTPUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(texts: DataFrame, repeats: DataFrame, min_bytes: int) -> DataFrame:
    """Remove from each document the windows that smaller documents hold."""
    schema = pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())]
    )

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        repeats = repeats.sort_by("doc_id")
        owner, mark, start = (repeats[c].to_numpy() for c in ("doc_id", "mark", "start"))
        length, firsts = repeats["windows"].to_numpy(), repeats["firsts"].combine_chunks()
        partly = firsts.is_valid().to_numpy(zero_copy_only=False)
        out = []
        for doc_id, own, text in zip(texts["doc_id"].to_pylist(), texts["mark"].to_pylist(), texts["text"]):
            text = text.as_py()
            low, high = np.searchsorted(owner, [doc_id, doc_id + 1])
            found = low + np.flatnonzero(mark[low:high] == own)
            kept, removed, spans = text, 0, 0
            if len(found):
                change = np.zeros(len(text) + 1, np.int32)
                fully = found[~partly[found]]
                begins, ends = [start[fully]], [start[fully] + length[fully] + min_bytes - 1]
                for k in found[partly[found]].tolist():
                    at = np.flatnonzero(firsts[k].values.to_numpy() < doc_id) + start[k]
                    begins.append(at)
                    ends.append(at + min_bytes)
                np.add.at(change, np.concatenate(begins), 1)
                np.add.at(change, np.concatenate(ends), -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = int(gone.sum())
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append({"doc_id": doc_id, "n_bytes": len(text), "n_removed": removed, "n_spans": spans, "kept": kept})
        return pa.Table.from_pylist(out, schema)

    return texts.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, OUTPUT)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove from every text what documents with smaller ids already hold.

    Texts are judged as UTF-8 bytes, as they are given and not as they are after
    removal; matches never cross documents.  Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes, which can begin or end inside a character.

    Null texts count as empty.  Texts shorter than ``min_bytes`` keep every byte.
    Rows without an id are left out, as they have no place in the order; rows
    repeated with one id give a row each and hold nothing against each other.  An empty table gives an empty
    result.  Other columns are ignored.  ``block_bytes`` is the text that one
    task holds at a time.
    """
    if min_bytes < GRAM:
        raise ValueError(f"min_bytes must be at least {GRAM}")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).cast("binary").alias("text"))
    texts = texts.filter("doc_id is not null").withColumn("mark", F.xxhash64("text"))  # tells rows with one id apart
    known = written(texts.select("doc_id", "mark", F.sha2("text", 256).alias("digest"), F.length("text").cast("long").alias("n_bytes")), "texts")
    # Every byte of a copy is covered, so only the first of equal texts is searched.
    groups = known.filter(F.col("n_bytes") >= min_bytes).groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = known.join(groups.filter("n > 1"), "digest").filter("doc_id > first").select("doc_id", "mark", "n_bytes")
    copies = written(copies, "copies")
    total = known.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    parts = 4 * max(4, total // (4 * block_bytes) + 1)
    # A bucket holds four blocks of text, or more of them where Spark allows no more buckets.
    buckets = min(parts // 4, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    table = f"passages_{uuid.uuid4().hex}"
    blocks = (
        texts.join(copies.select("doc_id", "mark"), ["doc_id", "mark"], "left_anti")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
        .repartition(buckets, "block")
    )
    with shuffles_removed(spark):
        path = fresh_path(spark, "passages")
        blocks.write.bucketBy(buckets, "block").sortBy("block").option("compression", "zstd").option("path", path).saveAsTable(table)
    blocks = spark.table(table)
    shared = written(_shared_triggers(blocks, parts, min_bytes), "triggers")
    found = written(_shared_phrases(blocks, shared, parts, min_bytes), "shared-phrases")
    repeats = (
        found.select("block", "doc_id", "mark", "start", "windows", "trigger", "phrase")
        .join(_first_documents(found, min_bytes), ["trigger", "phrase"])
        .filter("first < doc_id or exists(firsts, x -> x < doc_id)")
        .select("block", "doc_id", "mark", "start", "windows", F.expr("if(first < doc_id, null, firsts)").alias("firsts"))
    )
    whole = copies.select(
        "doc_id",
        "n_bytes",
        F.col("n_bytes").alias("n_removed"),
        F.lit(1).cast("long").alias("n_spans"),
        F.lit(b"").alias("kept"),
    )
    return _cut(blocks, repeats, min_bytes).unionByName(whole)
