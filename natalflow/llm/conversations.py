"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong speaker.

A sound conversation has at most one system turn, at its start, and then user and assistant in
turn, the assistant last.  Turns are kept, given to the speaker whose turn it is, deleted, or
inserted without text, at the costs in EDITS.  Blank and doubled turns have to go; a truncated one
may stay at a cost.  The cheapest repair is taken, and of equally cheap ones that whose letters
(D, I, K, R) come first in ASCII order.

A depth-first search finds it, trying the most promising edit first.  A lower bound for the turns
that are left ends every way that can't match the best repair so far, and a table of the best way
to each point ends all others that lead there.  Once no way is left, the repair is proved best.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of deleting a turn, inserting one, keeping one and giving one to another speaker.
EDITS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: What a truncated turn costs if it isn't deleted.
TRUNCATED = 1

#: Speakers by initial.  START and END stand for what comes before the first and after the last turn.
START, END = "^", "$"
LEGAL = frozenset(("^s", "^u", "^$", "su", "ua", "au", "a$"))
NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}

SPACE = " \t\n\v\f\r"
#: A turn that must be deleted, as opposed to those that are known by their speaker's initial.
GONE = ""

REPAIRS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


class Way:
    """Edits up to a point, as the last one and the way before it."""

    __slots__ = ("before", "letter", "length")

    def __init__(self, before: Way | None, letter: str):
        self.before, self.letter, self.length = before, letter, before.length + 1 if before else 0

    def letters(self, since: Way | None = None) -> str:
        found, way = [], self
        while way is not since and way.before:
            found.append(way.letter)
            way = way.before
        return "".join(reversed(found))

    def __lt__(self, other: Way) -> bool:
        """By letters, which are read only as far back as the two ways differ."""
        a, b = self, other
        while a is not b:
            if a.length >= b.length:
                a, b = (a.before, b) if a.length > b.length else (a.before, b.before)
            else:
                b = b.before
        return self.letters(a) < other.letters(a)


def edits(who: str | None, cut: bool, before: str) -> Iterator[tuple[str, int, str, int]]:
    """What can be done about a turn of `who` (None at the end) after one of `before`.

    Each edit comes with the turns it passes, the speaker of the last turn after it, and its cost.
    """
    turn = NEXT[before]
    if who is not None:
        yield "D", 1, before, EDITS["D"]
    yield "I", 0, turn, EDITS["I"]
    if who:
        if before + who in LEGAL:
            yield "K", 1, who, EDITS["K"] + TRUNCATED * cut
        yield "R", 1, turn, EDITS["R"] + TRUNCATED * cut


def least_costs(speakers: list[str], cut: list[bool]) -> list[dict[str, int]]:
    """What the turns from each one on cost at least, by the speaker before them.

    Solved for ever longer ends of the conversation, each from the one before.  Letters don't count here.
    """
    after, found = {}, []
    for who, truncated in [(None, False), *zip(reversed(speakers), reversed(cut))]:
        least = {before: 0 if who is None and before + END in LEGAL else 1 << 62 for before in NEXT}
        for _ in range(3):  # no repair needs more than two insertions at one place
            for before in NEXT:
                least[before] = min(least[before], *(price + (after if passed else least)[last] for _, passed, last, price in edits(who, truncated, before)))
        found.append(least)
        after = least
    return found[::-1]


def cheapest_repair(speakers: list[str], cut: list[bool]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns by these initials (GONE: must be deleted), `cut` marking truncated ones."""
    n, least = len(speakers), least_costs(speakers, cut)
    best: tuple[int, Way] | None = None
    known: dict[tuple[int, str], tuple[int, Way]] = {}
    stack = [(least[0][START], "", 0, START, 0, Way(None, ""))]
    while stack:
        bound, _, i, before, cost, way = stack.pop()
        if best and bound > best[0] or (i, before) in known and not (cost, way) < known[i, before]:
            continue
        known[i, before] = cost, way
        if i == n and before + END in LEGAL:
            best = min(best or (cost, way), (cost, way))
            continue
        who, truncated = (speakers[i], cut[i]) if i < n else (None, False)
        found = ((letter, i + passed, last, cost + price) for letter, passed, last, price in edits(who, truncated, before))
        stack.extend(sorted(((c + least[j][last], letter, j, last, c, Way(way, letter)) for letter, j, last, c in found), key=itemgetter(0, 1), reverse=True))
    return best[0], best[1].letters()


def repair(turns: list[dict]) -> dict:
    """Faults and the best repair of one conversation, its turns being in order."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    seen, speakers, cut = set(), [], []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for t in turns:
        said, turn = t["text"].rstrip(SPACE), (t["role"], t["text"])
        fault = "blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add(turn)
        speakers.append(GONE if fault in ("blank", "duplicate") else t["role"][:1] or " ")
        cut.append(fault == "truncated")
    cost, audit = cheapest_repair(speakers, cut)
    repaired, before, rest = [], START, iter(turns)
    for letter in audit:
        t = {"role": None, "text": ""} if letter == "I" else next(rest)
        if letter != "D":
            role = t["role"] if letter == "K" else NAMES[NEXT[before]]
            repaired.append({"role": role, "text": t["text"]})
            before = role[0]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **faults,
        "illegal": sum(a["role"][:1] + b["role"][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of `turns` (conv_id, turn, role, text); other columns are ignored.

    Turns are taken by number, those without one first; equal numbers are ordered by role and text.
    Null roles and texts count as empty.  Returns a row for each conv_id, null being one too: the
    missing turn numbers (gaps), turns by their first fault (blank, duplicate, truncated), pairs of
    neighbours in the wrong order (illegal), and the repair's cost, letters and turns.
    A conversation is repaired in one task, which holds its turns and no others.
    """
    said = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    kinds = {"audit": pa.string(), "repaired": pa.list_(_TURN)}
    names = [column.split()[0] for column in REPAIRS.split(", ", 7)]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair(conversation.as_py()) for conversation in batch.column("turns")]
            columns = [pa.array([r[name] for r in found], kinds.get(name, pa.int64())) for name in names]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    return whole.mapInArrow(repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPAIRS}")
