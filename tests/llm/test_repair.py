"""Conversation repair against all edits of short conversations, and row by row on odd ones."""

import itertools
import random
import re

import pytest

from gradwell.llm.repair import cheapest_edits, find_repairs

SOUND = re.compile(r"(s?(ua)+)?")
COSTS = {"D": 4, "u": 3, "a": 3, "K": 0, "U": 3, "A": 3}
INITIALS = str.maketrans("uaUA", "IIRR")
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def all_edits(roles, faults):
    """The least (cost, audit) over every edit of each turn with up to two insertions in each gap."""
    gaps = ["", "u", "a", "ua", "au"]
    best = None
    for edits in itertools.product("KDUA", repeat=len(roles)):
        if any(f in "bd" and e != "D" for f, e in zip(faults, edits)):
            continue
        kept = sum(3 for f, e in zip(faults, edits) if f == "t" and e != "D")
        names = [{"K": r, "D": ""}.get(e, e.lower()) for r, e in zip(roles, edits)]
        for added in itertools.product(gaps, repeat=len(roles) + 1):
            if SOUND.fullmatch("".join(a + n for a, n in zip(added, [*names, ""]))):
                audit = "".join(a + e for a, e in zip(added, [*edits, ""]))
                found = (kept + sum(COSTS[e] for e in audit), audit.translate(INITIALS))
                best = min(best, found) if best else found
    return best


def test_edits_are_the_cheapest_and_the_first_of_equals():
    rng = random.Random(6)
    cases = [("".join(p), "-" * n) for n in (1, 2) for p in itertools.product("sua-", repeat=n)]
    cases += [("".join(rng.choice("sua-") for _ in range(3)), "".join(rng.choice("-----tbd") for _ in range(3))) for _ in range(60)]
    for roles, faults in cases:
        cost, _, blocks = cheapest_edits(roles, faults)
        assert (cost, "".join(blocks).translate(INITIALS)) == all_edits(roles, faults), (roles, faults)


def test_checkpoints_do_not_change_the_edits(monkeypatch):
    rng = random.Random(7)
    for n in (5, 16, 17, 80, 1000):
        roles = "".join(rng.choice("suuaa-") for _ in range(n))
        faults = "".join(rng.choice("----tbd") for _ in range(n))
        cost, width, blocks = cheapest_edits(roles, faults)
        assert width == int(n**0.5) and len(blocks) == -(-n // width)
        monkeypatch.setattr("gradwell.llm.repair.math.isqrt", lambda n: n)
        assert cheapest_edits(roles, faults)[::2][0] == cost and cheapest_edits(roles, faults)[2] == ["".join(blocks)]
        monkeypatch.undo()


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up chat turns, damaged on purpose; the column "cost" must not disturb the result.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 4, "user", "One?"), (2, 4, "user", "One?"), (2, 7, "assistant", "cut off"), (2, None, "tool", " \n"),
        (3, 0, None, None), (4, 0, "assistant", "Only me."), (None, 0, "user", "No conversation."),
        *[(5, i, "ua"[i % 2], f"Turn {i}.") for i in range(3000)],
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_report_and_repaired_turns(turns):
    report, repaired = find_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (2, 1, 1, 1, 2, 11, "DKDK")
    assert found[3] == (0, 1, 0, 0, 0, 4, "D")
    assert found[4] == (0, 0, 0, 0, 0, 3, "IK")
    assert found[5] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    assert len(found) == 5
    left = {}
    for r in repaired.orderBy("conv_id", "pos", "step").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert left[2] == [("user", "One?"), ("assistant", "cut off")]
    assert 3 not in left
    assert left[4] == [("user", ""), ("assistant", "Only me.")]
    assert left[5] == [("ua"[i % 2], f"Turn {i}.") for i in range(3000)]


def test_no_turns_give_no_rows(turns):
    report, repaired = find_repairs(turns.limit(0))
    assert report.count() == repaired.count() == 0
