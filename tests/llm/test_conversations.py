"""Conversation repair against a search over all repairs."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from kilnworks.llm.conversations import digest_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, note string, part long"
# Made-up turns: most are fine, the others are blank, cut off or repeated.
TEXTS = ["Yes.", "No!", "Why?", "Well. ", "", " \t", "cut off", "Yes.", " ", None]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]


def faults_of(turns):
    seen, found = set(), []
    for turn in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", turn[1])
        found.append("blank" if not words else "duplicate" if turn in seen
                     else "truncated" if words[-1] not in ".!?" else None)
        seen.add(turn)
    return found


def best_repair(turns, faults):
    """The least (cost, letters, lines) over all repairs with up to two insertions in a row."""
    @cache
    def rest(at, before, inserted):
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[before]
        forced = follows[-1]
        name = {"u": "user", "a": "assistant"}[forced]
        options = []
        if inserted < 2:
            options.append((3, "I", (f"{name}:",), rest(at, forced, inserted + 1)))
        if at == len(turns):
            if before in ("", "a"):
                options.append((0, "", (), (0, "", ())))
        else:
            (role, text), extra = turns[at], 3 * (faults[at] == "truncated")
            options.append((4, "D", (), rest(at + 1, before, 0)))
            if faults[at] not in ("blank", "duplicate"):
                options.append((3 + extra, "R", (f"{name}:{text}",), rest(at + 1, forced, 0)))
                if role[0] in follows:
                    options.append((extra, "K", (f"{role}:{text}",), rest(at + 1, role[0], 0)))
        return min(((cost + more, letter + letters, line + lines) for cost, letter, line, (more, letters, lines)
                    in options), default=(1 << 30, "", ()))

    return rest(0, "", 0)


@pytest.mark.parametrize("part_turns", [1, 3, 1000])
def test_repair_equals_search(spark, part_turns):
    draw = random.Random(part_turns)
    rows = [(conversation if conversation else None, turn if turn != 3 else None, draw.choice(ROLES), draw.choice(TEXTS), "x", 9)
            for conversation in range(250) for turn in range(draw.randrange(1, 11))]
    rows += rows[:40]
    conversations = {}
    for conversation, turn, role, text, *_ in rows:
        conversations.setdefault(conversation, []).append(
            (-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    parts = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), part_turns)
    found = {}
    for row in sorted(parts.collect(), key=lambda row: row["part"]):
        found.setdefault(row["conv_id"], []).append(row)
    digests = dict(digest_conversations(parts).collect())
    assert found.keys() == conversations.keys() == digests.keys()
    for conversation, turns in conversations.items():
        turns = [turn[1:] for turn in sorted(turns)]
        faults, of = faults_of(turns), found[conversation]
        cost, letters, lines = best_repair(tuple(turns), faults)
        assert "".join(part["audit"] for part in of) == letters
        assert sum(part["cost"] for part in of) == cost
        assert tuple(f"{turn['role']}:{turn['text']}" for part in of for turn in part["turns"]) == lines
        assert digests[conversation] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert sum(part[fault] for part in of) == faults.count(fault)
        assert sum(part["illegal"] for part in of) == sum(
            a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_no_conversations(spark):
    parts = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert parts.count() == 0 and digest_conversations(parts).count() == 0
