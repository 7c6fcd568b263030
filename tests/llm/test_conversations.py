"""Conversation repair against a search through all repairs by cost; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from natalflow.llm.conversations import cheapest_repair, repair_conversations


def by_cost(speakers, cut):
    """The first end reached when ways are taken up by (cost, letters), whatever they are."""
    ways, done = [(0, "", 0, "")], set()
    while ways:
        cost, letters, i, last = heapq.heappop(ways)
        if i > len(speakers):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        turn = "a" if last == "u" else "u"
        if i == len(speakers) and last in ("", "a"):
            heapq.heappush(ways, (cost, letters, i + 1, last))
        heapq.heappush(ways, (cost + 2, letters + "I", i, turn))
        if i < len(speakers):
            heapq.heappush(ways, (cost + 3, letters + "D", i + 1, last))
            if speakers[i]:
                heapq.heappush(ways, (cost + 2 + cut[i], letters + "R", i + 1, turn))
                if speakers[i] == turn or speakers[i] == "s" and last == "":
                    heapq.heappush(ways, (cost + cut[i], letters + "K", i + 1, speakers[i]))


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(3000):
        speakers = rng.choices(["s", "u", "a", "x", ""], rng.choice([(1, 5, 5, 1, 1), (3, 3, 3, 3, 3), (0, 9, 1, 0, 0)]), k=rng.randint(0, 9))
        cut = [bool(who) and rng.random() < 0.3 for who in speakers]
        assert cheapest_repair(speakers, cut) == by_cost(speakers, cut)


def test_a_long_conversation_is_repaired():
    speakers = random.Random(1).choices(["s", "u", "a", "x", ""], k=5000)
    cost, letters = cheapest_repair(speakers, [False] * 5000)
    assert len(letters.replace("I", "")) == 5000 and cost > 0


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Go on"), (1, 6, "assistant", "Done. "),
        (2, None, "system", "Be brief."), (2, 4, "user", " \t"), (2, 3, "assistant", "What?"), (3, None, None, None), (None, 1, "user", "Alone."),
    ]
    # another column with a name that the repair uses itself must not disturb it
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 0, 1, 1, 1, 4, "KKDKK")
    assert [tuple(t) for t in first.repaired] == [("user", "Hi."), ("assistant", "Hello!"), ("user", "Go on"), ("assistant", "Done. ")]
    second = got[2]
    assert (second.gaps, second.blank, second.illegal, second.cost, second.audit) == (0, 1, 1, 5, "KIKD")
    assert [t.role for t in second.repaired] == ["system", "user", "assistant"]
    assert (got[3].gaps, got[3].blank, got[3].cost, got[3].audit, got[3].repaired) == (0, 1, 3, "D", [])
    assert (got[None].cost, got[None].audit) == (2, "KI")
    assert repair_conversations(table.limit(0)).count() == 0
