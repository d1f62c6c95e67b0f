"""Conversation repair against the cheapest of all edits, tried one after another.

All turns are made up for the tests, with faults on purpose.
"""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from chargelake.llm import conversation_repair

WHITE = " \t\n\x0b\f\r"


def _repaired(rows):
    """Gaps, faults, cost, audit and digest of one conversation's (turn, role, text)."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]

    @cache
    def best(at, last, inserted=0):
        wanted = "a" if last == "u" else "u"
        options = []
        if inserted < 2:
            cost, audit = best(at, wanted, inserted + 1)
            options.append((cost + 5, "I" + audit))
        if at == len(rows):
            return min(options + [(0, "")] * (last in ("", "a"))) if options or last in ("", "a") else (10**9, "")
        cost, audit = best(at + 1, last)
        options.append((cost + 2, "D" + audit))
        if faults[at] not in ("blank", "duplicate"):
            more = 5 * (faults[at] == "truncated")
            if initials[at] == wanted or initials[at] == "s" and last == "":
                cost, audit = best(at + 1, initials[at])
                options.append((cost + more, "K" + audit))
            cost, audit = best(at + 1, wanted)
            options.append((cost + more + 1, "R" + audit))
        return min(options)

    cost, audit = best(0, "")
    lines, at, last = [], 0, ""
    for edit in audit:
        wanted = "assistant" if last == "u" else "user"
        if edit != "D":
            role, text = (wanted, "") if edit == "I" else (rows[at][1] if edit == "K" else wanted, rows[at][2])
            lines.append(f"{role}:{text}")
            last = role[0]
        at += edit != "I"
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return [gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()]


@pytest.mark.parametrize("block_turns", [4, 8192])
def test_cheapest_edits_match_trying_all(spark, block_turns):
    rng = random.Random(9)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, "", "User"]
    texts = ["Yes.", "No!", "Why? \n", "and then", "", None, " \t", "é。", "Hm?", "A.", "B.", "C.", "D.", "E", "F."]
    talks = {}
    for i in range(-5, 160):
        talks[i] = []
        for n in range(rng.choice([1, 2, 5, 9])):
            text = rng.choice(texts)
            if i % 2 and text:
                text = f"{n}{text}"
            talks[i].append((n if i % 3 else rng.choice([None, 3, 4, 90]), rng.choice(roles), text))
    talks[200] = [(n, rng.choice(roles[:6]), f"{n}{rng.choice(texts[:4])}") for n in range(300)]
    rows = [(i, *turn, "x") for i, talk in talks.items() for turn in talk] + [(None, 1, "user", "Lost.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    repair = conversation_repair.repair(table, block_turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.digests(repair.turns).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {r.conv_id: [*(r[n] for n in names), digests.get(r.conv_id, hashlib.sha256().hexdigest())] for r in repair.summary.collect()}
    assert found == {i: _repaired(talk) for i, talk in talks.items()}


def test_empty_table(spark):
    repair = conversation_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.summary.count() == repair.turns.count() == conversation_repair.digests(repair.turns).count() == 0
