"""Conversation repair against a shortest-path search over all edits."""

import heapq
import random
from hashlib import sha256

import pytest

from parity.llm.turn_repair import cheapest_edits, number_turns, plan_repairs, repair_conversations, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_by_search(codes: str) -> tuple[int, str]:
    """The first finished conversation in order of cost, then edits, found without any alignment."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, i, last = heapq.heappop(waiting)
        if i == len(codes) and last in ("", "a"):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i < len(codes):
            heapq.heappush(waiting, (cost + 2, edits + "D", i + 1, last))
        for role in FOLLOWS[last]:
            if role != "s":
                heapq.heappush(waiting, (cost + 5, edits + "I", i, role))
            if i == len(codes) or codes[i] == "-":
                continue
            stays = cost + 5 * codes[i].isupper()
            if codes[i].lower() == role:
                heapq.heappush(waiting, (stays, edits + "K", i + 1, role))
            elif role != "s":
                heapq.heappush(waiting, (stays + 1, edits + "R", i + 1, role))
    raise AssertionError("a conversation can always be emptied")


def test_cheapest_edits_are_those_of_a_search():
    random.seed(3)
    for _ in range(3000):
        codes = "".join(random.choices("suaxSUAX-", k=random.randint(0, 10)))
        assert cheapest_edits(codes) == cheapest_by_search(codes), codes
    longer = "".join(random.choices("uauauauaxS-", k=400))
    assert cheapest_edits(longer) == cheapest_by_search(longer)


# Made-up turns, faulty on purpose.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
    (2, 4, "user", "One."), (2, 4, "user", "One."), (2, 7, "assistant", "and then"), (2, 8, "assistant", "Two."),
    (3, None, None, None), (3, 1, "user", " \t"),
    (None, 1, "user", "Nobody's. "), (None, 2, "tool", "Result."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, number string")


def test_faults_and_repairs(turns):
    plans = {r["conv_id"]: r for r in plan_repairs(number_turns(turns)).collect()}
    told = {c: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for c, r in plans.items()}
    assert told == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 4, "KDDK"), 3: (0, 2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "KR")}


def test_repaired_conversations(turns):
    numbered = number_turns(turns)
    rows = sorted(repaired_turns(numbered, plan_repairs(numbered)).collect(), key=lambda r: (r["conv_id"] or 0, r["turn"]))
    assert [tuple(r) for r in rows] == [
        (None, 1, "user", "Nobody's. "), (None, 2, "assistant", "Result."),
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello!"), (2, 1, "user", "One."), (2, 2, "assistant", "Two.")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_conversations(turns).collect()}
    assert digests == {c: sha256(t.encode()).hexdigest() for c, t in {
        1: "system:Be kind.\nuser:Hi?\nassistant:Hello!", 2: "user:One.\nassistant:Two.", 3: "", None: "user:Nobody's. \nassistant:Result."}.items()}


def test_least_edits_among_equally_cheap_ones():
    assert cheapest_edits("suA") == (4, "RRD")
    assert cheapest_edits("uauauau") == (2, "KKKKKKD")


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
