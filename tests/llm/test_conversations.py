"""Repaired conversations against a search from left to right; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from orderlens.llm.conversations import cheapest, conversation_digests, parse, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, block string, fault string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def with_inserts(best):
    for _ in range(3):
        for before, (cost, edits, lines) in list(best.items()):
            for role in FOLLOWS[before].replace("s", ""):
                found = cost + 5, edits + "I", (*lines, f"{NAMES[role]}:")
                best[role] = min(best.get(role, found), found, key=lambda b: b[:2])
    return best


def searched(turns: list[tuple[str, str, str]]):
    """Least (cost, edits, lines) over all ways to edit (role, text, fault) turns one after the other."""
    best = {"": (0, "", ())}
    for role, text, fault in turns:
        ways: dict[str, list] = {}
        for before, (cost, edits, lines) in with_inserts(best).items():
            ways.setdefault(before, []).append((cost + 2, edits + "D", lines))
            for after in FOLLOWS[before] if fault in ("", "truncated") else "":
                extra = 5 if fault else 0
                if role[:1] == after:
                    ways.setdefault(after, []).append((cost + extra, edits + "K", (*lines, f"{role}:{text}")))
                elif after != "s":
                    ways.setdefault(after, []).append((cost + extra + 1, edits + "R", (*lines, f"{NAMES[after]}:{text}")))
        best = {after: min(found, key=lambda b: b[:2]) for after, found in ways.items()}
    best = with_inserts(best)
    return min((best[end] for end in ("", "a") if end in best), key=lambda b: b[:2])


def faults(turns: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in turns:
        found.append("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "truncated" if text.strip()[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def check(spark, conversations: dict[int | None, list[tuple[str, str]]]):
    rows = [(c, i, r, t, "x", "y", "z") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert set(report) == set(conversations)
    for conv_id, turns in conversations.items():
        own, row = faults(turns), report[conv_id]
        cost, edits, lines = searched([(r, t, f) for (r, t), f in zip(turns, own)])
        assert (row.cost, row.audit) == (cost, edits)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(own.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert digests.get(conv_id) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_random_conversations(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Who?", "cut", "more", " \t", "", "Last.\n", "three . four"]
    conversations = {c: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 12))]
                     for c in range(400)}
    check(spark, conversations | {None: [("user", "No id."), ("assistant", "None.")]})


def test_a_conversation_of_many_blocks(spark):
    rng = random.Random(12)
    turns = [(NAMES[rng.choice("uuuaaas")], rng.choice(["Text {}.", "Text {}!", "text {}"]).format(i)) for i in range(5000)]
    check(spark, {1: turns, 2: turns[:3]})


def test_every_way_to_cut_a_span_gives_one_cell():
    rng = random.Random(13)
    for _ in range(50):
        span = "".join(rng.choice("sua?") + rng.choice("btww") for _ in range(9))
        whole = cheapest([parse(span)])
        assert all(cheapest([parse(span[:2 * k]), parse(span[2 * k:])]) == whole for k in range(1, 9))


def test_gaps_nulls_and_ties(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 9, None, "Who?"),
            (2, None, "user", None), (3, 7, "", "Odd.")]
    report, repaired = repair_conversations(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (4, 0, 1, 0, 2, 4, "KKDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D")}
    assert [(r.role, r.text) for r in repaired.orderBy("place", "part").collect()] == [("user", "Hi."), ("assistant", "Hello.")]
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
