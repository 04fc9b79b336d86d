"""Repair of conversation structure by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Which edits make it so at the least cost is a dynamic
programme over the turns with four states.  Its costs are computed from the end and
kept only at checkpoints, one for every square root of the turns; a block between
two checkpoints is computed again when the walk from the start reaches it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gradwell.llm.rows import written
from gradwell.llm.turns import digest_in_order, number_turns

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; the last one is paid for a truncated turn that stays
#: States: nothing yet, behind a system turn, behind a user turn, behind an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind the turn that an insertion or a new role gives in each state.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a turn may stay as it is: its role and the states before it.
KEEP = {"s": ({START}, SYSTEM), "u": ({START, SYSTEM, ASSISTANT}, USER), "a": ({USER}, ASSISTANT)}
#: The costs behind the last turn: what is missing is inserted.
LAST = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}
BLOCK = 4096


def _moves(role: str, fault: str, state: int, after: tuple) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of every edit that uses up the turn."""
    moves = [(DELETE + after[state], "D", state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        states, behind = KEEP.get(role, ((), state))
        if state in states:
            moves.append((extra + after[behind], "K", behind))
        behind = NEXT[state]
        moves.append((extra + REROLE + after[behind], "R", behind))
    return moves


@lru_cache(maxsize=1 << 16)
def _step(role: str, fault: str, after: tuple) -> tuple:
    """The costs of all states before a turn, insertions included, from those behind it.

    ``after`` is relative to its smallest value, so few cases occur.
    """
    costs = [min(_moves(role, fault, state, after))[0] for state in range(4)]
    for _ in range(3):  # insertions lead through at most three other states
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _before(role: str, fault: str, after: tuple) -> tuple:
    least = min(after)
    return tuple(least + cost for cost in _step(role, fault, tuple(cost - least for cost in after)))


def cheapest_edits(roles: str, faults: str) -> tuple[int, int, list[str]]:
    """``(cost, width, blocks)``: the edits of the turns, ``width`` turns to a block.

    ``roles`` and ``faults`` hold a character a turn: the initial of the role (any
    other character where it is none of s, u and a), and b, d or t for a blank,
    duplicate or truncated turn.  Edits are K (keep), D (delete), U and A (new role
    user or assistant), u and a (insert an empty turn of that role).  Of equally
    cheap edits the walk takes delete before insert, keep and new role, which gives
    the first in the order of the letters D, I, K and R.
    """
    n = len(roles)
    width = max(1, math.isqrt(n))
    saved, costs = {}, LAST
    for i in range(n, 0, -1):
        if i % width == 0 or i == n:
            saved[(i - 1) // width] = costs
        costs = _before(roles[i - 1], faults[i - 1], costs)
    total, state, blocks = costs[START], START, []
    for start in range(0, n, width):
        end = min(start + width, n)
        table = [saved[start // width]]
        for i in range(end, start, -1):
            table.append(_before(roles[i - 1], faults[i - 1], table[-1]))
        table.reverse()
        edits = []
        for i in range(start, end):
            now, after = table[i - start], table[i - start + 1]
            while True:
                tight = {edit: behind for cost, edit, behind in _moves(roles[i], faults[i], state, after) if cost == now[state]}
                if "D" not in tight and INSERT + now[NEXT[state]] == now[state]:
                    state = NEXT[state]
                    edits.append("a" if state == ASSISTANT else "u")
                    continue
                edit = min(tight)
                state = tight[edit]
                edits.append(edit if edit != "R" else "A" if state == ASSISTANT else "U")
                break
        blocks.append("".join(edits))
    while state in (SYSTEM, USER):
        state = NEXT[state]
        blocks[-1] += "a" if state == ASSISTANT else "u"
    return total, width, blocks


REPAIR = StructType([StructField(name, LongType()) for name in ("illegal", "cost", "width")]
                    + [StructField("blocks", ArrayType(StringType()))])


@F.arrow_udf(REPAIR)
def _repairs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    remembered: dict[tuple[str, str], dict] = {}
    for roles, faults in batches:
        rows = []
        for key in zip(roles.to_pylist(), faults.to_pylist()):
            found = remembered.get(key)
            if found is None:
                illegal = sum(a + b not in LEGAL for a, b in zip(key[0], key[0][1:]))
                found = dict(zip(REPAIR.names, (illegal, *cheapest_edits(*key))))
                if len(key[0]) <= 16 and len(remembered) < 200_000:
                    remembered[key] = found
            rows.append(found)
        yield pa.array(rows, to_arrow_type(REPAIR))


def _joined(part: str, by: str) -> Column:
    """The strings ``part`` of a group in the order of ``by``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, part))), lambda x: x[part]), "")


def find_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)`` of the conversations in ``turns`` (conv_id, turn, role, text).

    ``report`` has one row per conversation: ``gaps`` (turn numbers missing between
    the first and the last), ``blank``, ``duplicate`` and ``truncated`` (turns whose
    first fault it is: no visible character, role and text of an earlier turn, no
    final ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles may not follow
    each other), ``cost`` and ``audit``, the initials of the cheapest edits: Keep,
    Rerole, Delete, Insert.  ``repaired`` has the turns that the edits leave:
    ``conv_id``, ``pos``, ``step`` (their order), ``role`` and ``text``.

    Turns are ordered by number, nulls first, and equal numbers by role and text.
    Null roles and texts count as empty, rows without a conv_id are left out, and an
    empty table gives empty results.  Other columns are ignored.  Only a character a
    turn is gathered for a conversation, as many as its audit has.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    rows = number_turns(rows, ["role", "text"])
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    initial = F.substring("role", 1, 1)
    light = rows.select(
        "conv_id", "turn", "pos",
        F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit("role"), "role").alias("b"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    )
    same = ["conv_id", "a", "b"]
    copies = light.filter("fault != 'b'").groupBy(*same).agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    marked = light.join(written(copies.filter("n > 1").drop("n"), "copies"), same, "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & (F.col("pos") > F.col("first")), "d").otherwise(F.col("fault"))
    )
    blocks = marked.groupBy("conv_id", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        _joined("role", "pos").alias("role"), _joined("fault", "pos").alias("fault")
    )
    whole = blocks.groupBy("conv_id").agg(_joined("role", "block").alias("roles"), _joined("fault", "block").alias("faults"))
    repairs = written(whole.select("conv_id", "faults", _repairs("roles", "faults").alias("r")), "repairs")
    numbers = light.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    count = lambda letter: (F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))).cast("long")
    report = repairs.join(numbers, "conv_id").select(
        "conv_id", "gaps", *[count(letter).alias(name) for name, letter in faults.items()], "r.illegal", "r.cost",
        F.translate(F.array_join("r.blocks", ""), "uaUA", "IIRR").alias("audit"),
    )
    # The edits of each turn are the insertions before it and what becomes of it.
    parts = repairs.select("conv_id", "r.width", F.posexplode("r.blocks").alias("block", "edits"))
    parts = parts.select(
        "conv_id", (F.col("block") * F.col("width")).alias("begin"),
        F.posexplode(F.regexp_extract_all("edits", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))).alias("place", "edits"),
    )
    edits = parts.select("conv_id", (F.col("begin") + F.col("place")).alias("pos"), "edits").filter("edits != 'D'")
    steps = edits.join(rows.select("conv_id", "pos", "role", "text"), ["conv_id", "pos"], "left")
    steps = steps.select("conv_id", "pos", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    repaired = steps.filter("edit NOT IN ('', 'D')").select(
        "conv_id", "pos", "step", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text")
    )
    return report, repaired


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``find_repairs`` for every id that ``conversations`` lists in ``conv_id``.

    ``repaired_sha256`` is the SHA-256 of the repaired turns, written ``role:text`` and
    joined by line breaks.  A conversation without turns has zeros, an empty audit and
    the digest of the empty text; null ids are left out.
    """
    report, repaired = find_repairs(turns)
    lines = repaired.select("conv_id", "pos", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = digest_in_order(lines, "conv_id", ["pos", "step"], "line", "\n")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
    found = ids.join(report, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
