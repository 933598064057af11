"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import heapq
import random

from tillsight.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns: str) -> tuple[int, str]:
    """Cheapest edits by trying them in order of cost and then letters."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if 2 * at == len(turns) and last in ("", "a"):
            return cost, letters
        if 2 * at < len(turns):
            role, fault = turns[2 * at : 2 * at + 2]
            heapq.heappush(waiting, (cost + 2, letters + "D", at + 1, last))
            for new in NEXT[last] if fault in "-t" else "":
                kept = cost + 5 * (fault == "t")
                if new == role:
                    heapq.heappush(waiting, (kept, letters + "K", at + 1, new))
                if new in "ua":
                    heapq.heappush(waiting, (kept + 1, letters + "R", at + 1, new))
        for new in NEXT[last]:
            if new in "ua":
                heapq.heappush(waiting, (cost + 5, letters + "I", at, new))


def test_edits_equal_a_search_through_all():
    r = random.Random(3)
    for k in range(1500):
        turns = "".join(r.choice("suuaa ") + r.choice("-----tbd") for _ in range(r.randrange(10) if k < 1480 else 60))
        assert conversations.cheapest_repair(turns) == searched(turns), turns


def repaired(spark, rows):
    schema = "conv_id long, turn long, role string, text string, turns string, cost string, audit string"
    df = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], schema)
    return {r["conv_id"]: r for r in conversations.repair_conversations(df).collect()}


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Which way?"), (2, 5, "user", "Which way?"), (2, 7, "user", "Left. "), (2, 9, "user", "So I go left"), (2, 10, "assistant", " \t"),
        (3, None, None, None), (3, None, None, None), (3, None, "user", ""),
        (4, 1, "assistant", "Yes."), (4, None, "user", "Is it?"),
        (5, 0, "user", "One"), (5, 1, "assistant", "Two."), (5, 2, "user", "Three."), (5, 3, "assistant", "Four."),
    ]
    got = repaired(spark, rows)
    counts = lambda i: tuple(got[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert counts(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(2) == (2, 1, 1, 1, 3, 7, "KDRDD")
    assert [tuple(t) for t in got[2]["turns"]] == [("user", "Which way?"), ("assistant", "Left. ")]
    assert counts(3) == (0, 3, 0, 0, 2, 6, "DDD") and got[3]["turns"] == []
    assert counts(4) == (0, 0, 0, 0, 0, 0, "KK")
    assert counts(5)[3:] == (1, 0, 4, "DDKK")


def test_long_conversation_and_empty_table(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000) if t != 1501]
    got = repaired(spark, rows)[1]
    assert (got["gaps"], got["illegal"], got["cost"], len(got["turns"])) == (1, 1, 2, 2998)
    assert repaired(spark, []) == {}
