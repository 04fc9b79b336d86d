"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Two fingerprints within ``radius`` bits agree on at least one of ``radius + 1``
blocks of bits.  Fingerprints are therefore dealt into shards by the value of
each block, and every shard that holds too many is divided in the same way over
its remaining bits.  Each shard becomes a BK-tree, in which a search follows only
the edges whose distance can lead to a match.  Identical fingerprints are one
entry, and a shard reports a spanning forest of its links, so a large family of
near copies never turns into all its pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gradwell.llm.components import components
from gradwell.llm.rows import text_or_empty, written

#: The bits of each byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
#: With so few bits left to differ in, a shard is small whatever it holds and is not divided again.
FEW_BITS = 9
_LANES = (np.arange(8) * 256).astype(np.int64)


def simhash(text: str, words: int) -> int:
    """The 64-bit fingerprint, as a signed integer, of the text's shingles of ``words`` words.

    A-Z count as lower case and words are divided by ASCII white space.  A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(parts) - size + 1]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1 :].tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    values = np.bincount((hashes + _LANES).ravel(), minlength=2048).reshape(8, 256)
    majority = values @ _BITS * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority.ravel()).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash fingerprint of each text."""

    @F.arrow_udf(LongType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, words) for t in texts.to_pylist()], pa.int64())

    return run(text)


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = (value, item, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """The items whose fingerprints differ from ``value`` in ``radius`` bits at most."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            at, item, children = todo.pop()
            distance = (value ^ at).bit_count()
            if distance <= radius:
                found.append(item)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        return found


def link_shard(values: list[int], radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints, as pairs of positions."""
    tree, parent, links = BKTree(), list(range(len(values))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values):
        value &= (1 << 64) - 1
        for j in tree.within(value, radius):
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                links.append((i, j))
        tree.add(value, i)
    return links


def _split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` joined with each of ``parts`` blocks of the bits that it leaves free."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << b for b in free[x:y]) for x, y in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(nodes: DataFrame, radius: int, shard_size: int = 512) -> DataFrame:
    """Links (a, b) that connect all nodes within ``radius`` bits, directly or through others.

    ``nodes`` has ``node`` and a distinct ``fingerprint``.  No shard with more than
    ``shard_size`` fingerprints is searched: it is divided again, until only
    ``FEW_BITS`` bits are free.
    """

    @F.arrow_udf(ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())])))
    def search(shards: pa.Array) -> pa.Array:
        out = []
        for shard in shards.to_pylist():
            pairs = link_shard([x["fingerprint"] for x in shard], radius)
            out.append([{"a": shard[i]["node"], "b": shard[j]["node"]} for i, j in pairs])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    def dealt(rows: DataFrame, masks: list[int]) -> DataFrame:
        return rows.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])))

    members = F.struct("fingerprint", "node")
    found, masks, rows = [], _split_mask(0, radius + 1), nodes
    rows = dealt(rows, masks)
    while True:
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
        sized = rows.join(written(sizes, "shards"), ["mask", "key"])
        crowded = F.col("n") > (shard_size if 64 - masks[0].bit_count() > FEW_BITS else 1 << 64 - min(m.bit_count() for m in masks))
        small = sized.filter(~crowded).groupBy("mask", "key").agg(F.collect_list(members).alias("shard"))
        found.append(written(small.select(F.inline(search("shard"))), "links"))
        large = written(sized.filter(crowded).select("node", "fingerprint", "mask"), "large-shards")
        if large.isEmpty():
            break
        finer = {m: _split_mask(m, radius + 1) for m in masks}
        pairs = [(_signed(m), [_signed(x) for x in below]) for m, below in finer.items()]
        table = nodes.sparkSession.createDataFrame(pairs, "mask long, finer array<long>")
        rows = large.join(F.broadcast(table), "mask").select("node", "fingerprint", F.explode("finer").alias("mask"))
        masks = sorted({x for below in finer.values() for x in below})
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(
    docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of ``radius`` bits at most.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id in the document's group.

    Null texts count as empty texts, which all have fingerprint 0 and link like any
    other.  Rows repeated with one id are grouped alike.  A row without an id gets
    the group of its fingerprint, or null when no row with an id has it.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    prints = written(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(text_or_empty(text_col), words).alias("fp")),
        "fingerprints",
    )
    nodes = written(prints.filter("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    roots = components(links(nodes.select("node", F.col("fp").alias("fingerprint")), radius))
    # A row with several texts under one id can be the first of several fingerprints.
    grouped = nodes.join(roots.groupBy("node").agg(F.min("root").alias("root")), "node", "left").select(
        "fp", F.coalesce("root", "node").alias("component_id")
    )
    return prints.join(grouped, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
