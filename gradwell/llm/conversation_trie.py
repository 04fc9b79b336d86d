"""The trie of conversation prefixes, with what sharing them would save.

A node is a sequence of first turns, named by a digest that grows turn by turn.
Conversations are dealt in pieces of bounded length.  Each batch of pieces is a shard
of the trie: its distinct digests get slots through a minimal perfect hash, counts go
into flat arrays over these slots, and sums pass from every slot to its parent's, the
deepest first.  Spark adds up the shards by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradwell.llm.rows import written
from gradwell.llm.turns import digest_in_order, number_turns

MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class SlotTable:
    """A minimal perfect hash: distinct pairs of 64-bit digests get the slots 0 to n-1.

    Each level hashes the keys that are left to a few more places than keys.  Keys
    alone at their place are settled there, the others go on to the next level.  The
    stored keys confirm every lookup.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        slots, settled, left = np.empty(len(x), np.int64), 0, np.arange(len(x))
        while len(left):
            size = len(left) + len(left) // 2 + 1
            places = self._places(x[left], y[left], size)
            alone = np.bincount(places, minlength=size) == 1
            rank = np.where(alone, np.cumsum(alone) - 1 + settled, -1)
            self.levels.append((rank, size))
            here = alone[places]
            slots[left[here]] = rank[places[here]]
            settled, left = settled + int(here.sum()), left[~here]
        self.x, self.y = np.empty_like(x), np.empty_like(y)
        self.x[slots], self.y[slots] = x, y

    def _places(self, x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
        mixed = (x ^ (y * MIX[1])) + np.uint64(len(self.levels) + 1) * MIX[0]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX[2]
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where the table does not hold it."""
        found, left, levels = np.full(len(x), -1, np.int64), np.arange(len(x)), self.levels
        self.levels = []
        for level in levels:
            places = self._places(x[left], y[left], level[1])
            found[left] = level[0][places]
            left = left[found[left] < 0]
            self.levels.append(level)
        right = (found >= 0) & (self.x[found] == x) & (self.y[found] == y) if len(self.x) else found >= 0
        return np.where(right, found, -1)


class Shard:
    """The nodes that the conversation pieces of one batch pass through."""

    def __init__(self, batch: pa.RecordBatch, piece_turns: int):
        turns = batch.column("turns")
        lengths = np.diff(turns.offsets.to_numpy())
        field = dict(zip(("depth", "x", "y", "size"), (f.to_numpy() for f in turns.flatten().flatten())))
        self.piece = np.repeat(np.arange(batch.num_rows), lengths)
        self.last = np.cumsum(lengths) - 1
        first = np.cumsum(lengths) - lengths
        self.depth, self.size = field["depth"], field["size"]
        keys, parents = [], []
        for name in "xy":
            carry = batch.column(f"{name}_before").to_numpy().view(np.uint64)
            own = field[name].view(np.uint64)
            run = np.bitwise_xor.accumulate(own)
            # The digest of a prefix combines its turns; what came before the piece replaces the pieces before it.
            key = run ^ (run[first] ^ own[first] ^ carry)[self.piece]
            keys.append(key)
            parents.append(key ^ own)
        order = np.lexsort(keys)
        new = np.ones(len(order), bool)
        new[1:] = (keys[0][order[1:]] != keys[0][order[:-1]]) | (keys[1][order[1:]] != keys[1][order[:-1]])
        one = order[new]
        self.table = SlotTable(keys[0][one], keys[1][one])
        self.slot = self.table.slots(*keys)
        self.n = len(one)
        self.example = np.empty(self.n, np.int64)  # a turn of each slot
        self.example[self.slot[one]] = one
        self.parent_key = [p[self.example] for p in parents]
        # All conversations are cut at the same depths, so no sum crosses a cut twice.
        inside = self.depth[self.example] % piece_turns != 0
        self.parent = np.where(inside, self.table.slots(*self.parent_key), -1)

    def columns(self, **more: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"x": self.table.x.view(np.int64), "y": self.table.y.view(np.int64), **more})


def _count_members(batches: Iterator[pa.RecordBatch], piece_turns: int) -> Iterator[pa.RecordBatch]:
    """Each shard's nodes with the number of conversations that start with them, and the smallest."""
    for batch in batches:
        if batch.num_rows:
            shard = Shard(batch, piece_turns)
            least = np.full(shard.n, np.iinfo(np.int64).max)
            np.minimum.at(least, shard.slot, batch.column("conv_id").to_numpy()[shard.piece])
            px, py = (p.view(np.int64) for p in shard.parent_key)
            yield shard.columns(px=px, py=py, depth=shard.depth[shard.example], size=shard.size[shard.example],
                                conv_id=least, n_convs=np.bincount(shard.slot, minlength=shard.n))


def _sum_subtrees(batches: Iterator[pa.RecordBatch], piece_turns: int) -> Iterator[pa.RecordBatch]:
    """Each shard's part of the saved bytes and the leaves below every node, the node included."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = Shard(batch, piece_turns)
        column = lambda name: batch.column(name).to_numpy()
        sums = {"saved": np.zeros(shard.n, np.int64), "n_leaves": np.zeros(shard.n, np.int64)}
        # A conversation pays for the turns from ``own_from`` on and shares those before.
        np.add.at(sums["saved"], shard.slot, np.where(shard.depth < column("own_from")[shard.piece], shard.size, 0))
        np.add.at(sums["saved"], shard.slot[shard.last], column("saved_after"))
        np.add.at(sums["n_leaves"], shard.slot[shard.last], column("leaf"))
        depth = shard.depth[shard.example]
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[shard.parent[level] >= 0]
            for total in sums.values():
                np.add.at(total, shard.parent[level], total[level])
        yield shard.columns(**sums)


def _node(x: str, y: str) -> Column:
    digest = F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (x, y)])
    return F.lower(digest).alias("node")


def build_trie(turns: DataFrame, conversations: DataFrame, piece_turns: int = 512) -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)`` of the conversations whose ids ``conversations`` lists in ``conv_id``.

    ``turns`` has (conv_id, turn, role, text).  A node is a distinct sequence of first
    turns, the root the empty one.  ``nodes`` has one row each: ``node`` (its digest),
    ``conv_id`` (the smallest conversation that starts with it), ``depth``,
    ``parent_conv_id`` (of the parent node; null for the root), ``n_convs``,
    ``n_children``, and over the node and all below it ``n_leaves`` and ``saved_bytes``,
    the text bytes of turns that conversations share beyond the first.  ``ends`` has
    each ``conv_id`` with the ``node`` of all its turns.

    Turns are ordered by number, nulls first; turns of equal number in a fixed order.
    Null roles and texts count as empty, rows and ids that are null are left out, a
    listed conversation may have no turns, and without conversations there is no node.
    Other columns are ignored.  Long conversations are worked on in pieces of
    ``piece_turns`` turns.  Two prefixes are the same when 128 bits of digest agree;
    a disagreement in depth or bytes behind equal digests fails the job.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    light = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("text"), role).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
    rows = number_turns(light, ["a", "b"]).select(
        "conv_id", (F.col("pos") + 1).alias("depth"), F.xxhash64("pos", "a", "b").alias("x"),
        F.xxhash64("b", "pos", "a").alias("y"), "size",
    )
    # The root is a step of every conversation, with the digest 0.
    rows = rows.unionByName(ids.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "x", "y", "size")]))
    pieces = rows.groupBy("conv_id", F.floor(F.col("depth") / piece_turns).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "x", "y", "size"))).alias("turns"),
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"),
    )
    pieces = written(pieces, "pieces")
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    heads = pieces.select("conv_id", "piece", *[F.bit_xor(c).over(before).alias(f"{c}_before") for c in "xy"])
    carried = written(heads.filter("piece > 0"), "prefixes")
    pieces = pieces.drop("x", "y").join(carried, ["conv_id", "piece"], "left").fillna(0, ["x_before", "y_before"])

    counted = pieces.select("conv_id", "turns", "x_before", "y_before").mapInArrow(
        partial(_count_members, piece_turns=piece_turns), "x long, y long, px long, py long, depth long, size long, conv_id long, n_convs long"
    )
    same = lambda name: F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
        F.raise_error(F.lit("two conversation prefixes share a digest")).cast("long"))
    found = counted.groupBy("x", "y").agg(
        *[same(c).alias(c) for c in ("depth", "size", "px", "py")], F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    found = written(found, "nodes")
    children = found.filter("depth > 0").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = written(found.join(children, ["x", "y"], "left").fillna(0, ["n_children"]), "nodes")

    # The smallest conversation of a node pays for its turn.  Going down, members only leave,
    # so the nodes that a conversation pays for are the last ones on its way.
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")
    )
    pieces = pieces.join(written(owners, "owners"), "conv_id", "left").fillna({"own_from": 1 << 62, "leaf": 0})
    shared = F.aggregate("turns", F.lit(0).cast("long"), lambda s, t: s + F.when(t.depth < F.col("own_from"), t["size"]).otherwise(0))
    later = Window.partitionBy("conv_id").orderBy(F.col("piece").desc())
    tails = pieces.filter("piece > 0").select("conv_id", "piece", shared.alias("shared")).select(
        "conv_id", (F.col("piece") - 1).alias("piece"), F.sum("shared").over(later).alias("saved_after")
    )
    pieces = pieces.join(written(tails, "tails"), ["conv_id", "piece"], "left").fillna(0, ["saved_after"])
    summed = pieces.select("turns", "x_before", "y_before", "own_from", "leaf", "saved_after").mapInArrow(
        partial(_sum_subtrees, piece_turns=piece_turns), "x long, y long, saved long, n_leaves long"
    )
    sums = summed.groupBy("x", "y").agg(F.sum("saved").alias("saved_bytes"), F.sum("n_leaves").alias("n_leaves"))
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    named = nodes.join(parents, ["px", "py"]).join(sums, ["x", "y"]).select(
        _node("x", "y"), "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
    ends = rows.groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    return named, ends.select("conv_id", _node("x", "y"))


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of ``build_trie``, each with a digest of the conversations that end there.

    ``ends_sha256`` is the SHA-256 of their ids, ascending and joined by commas, or of
    the empty text, so two runs can be compared node by node.
    """
    nodes, ends = build_trie(turns, conversations)
    # The ids of a node that very many conversations share are joined range by range first.
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    digests = digest_in_order(ranges, "node", ["range"], "ids", ",")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
