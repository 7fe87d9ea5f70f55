"""Repairs of conversations against brute force. All turns are made up for the tests."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tenantflow.llm.conversation_repair import BLOCK, LETTERS, ROLE_OF, block_part, cheapest_audit, joined_part, judged, plan_repairs, repair_conversations, repaired_turns

KIND = "conv_id long, turn long, role string, text string, number string"


def by_table(turns):
    """Cheapest edits by a plain table over all turns: cost, initials and the roles they give, ``None`` for a kept one."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    found = {"": (0, "", [])}

    def better(table, state, label):
        if state not in table or label[:2] < table[state][:2]:
            table[state] = label

    def inserted(table):
        for _ in range(3):
            for state, (cost, audit, roles) in list(table.items()):
                new = "a" if state == "u" else "u"
                better(table, new, (cost + 3, audit + "I", [*roles, (None, new)]))
        return table

    for i, (initial, fault) in enumerate(turns):
        new = {}
        more = 3 if fault == "truncated" else 0
        for state, (cost, audit, roles) in inserted(found).items():
            better(new, state, (cost + 4, audit + "D", roles))
            if fault in (None, "truncated"):
                if initial and initial in follows[state]:
                    better(new, initial, (cost + more, audit + "K", [*roles, (i, None)]))
                asked = "a" if state == "u" else "u"
                better(new, asked, (cost + 3 + more, audit + "R", [*roles, (i, asked)]))
        found = new
    return min((v for k, v in inserted(found).items() if k in ("", "a")), key=lambda v: v[:2])


def expected(rows):
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    turns, seen = [], set()
    for _, _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit, roles = by_table(turns)
    lines = [(f"{'user' if new == 'u' else 'assistant'}" if new else rows[i][2]) + ":" + (rows[i][3] if i is not None else "") for i, new in roles]
    known = [t for there, t, _, _ in rows if there]
    return {"gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
            **{f: sum(t[1] == f for t in turns) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_search_equals_a_plain_table():
    chance = random.Random(1)
    letters = "".join(LETTERS.values())
    for _ in range(1500):
        turns = "".join(chance.choices(letters, k=chance.randint(1, 9)))
        plain = by_table([(ROLE_OF[t] if ROLE_OF[t] != "x" else "", "blank" if t.isdigit() else "truncated" if t.isupper() else None) for t in turns])
        assert min(p for g in (0, 3) if (p := cheapest_audit(turns, 0, g))) == plain[:2]


def test_joined_blocks_equal_one():
    chance = random.Random(2)
    for _ in range(100):
        parts = ["".join(chance.choices("".join(LETTERS.values()), k=chance.randint(1, 5))) for _ in range(3)]
        assert json.loads(joined_part([block_part(p) for p in parts])) == json.loads(block_part("".join(parts)))


@pytest.fixture(scope="module")
def conversations():
    chance = random.Random(3)
    texts = ["Hello.", "What is it?", "no end", "", None, " \n", "Good!\n", "é.", "Well. "]
    found = {}
    for conv in range(60):
        turns = [(chance.choice([None, *range(9)]) if conv % 3 == 0 else t, chance.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                  chance.choice(texts)) for t in range(chance.randint(1, 9))]
        found[conv if conv else None] = turns + turns[:1] * (conv % 5 == 0)
    found[99] = [(t, ("user", "assistant", "assistant")[t % 3 if t % 50 == 0 else t % 2], f"Turn {t // 2}{'.' if t % 7 else ''}") for t in range(5 * BLOCK)]
    return found


def test_conversations_equal_brute_force(spark, conversations):
    rows = [(c, t, r, x, "other") for c, turns in conversations.items() for t, r, x in turns]
    found = {r.conv_id: r.asDict() for r in repair_conversations(spark.createDataFrame(rows, KIND)).collect()}
    assert found == {c: {"conv_id": c, **expected(turns)} for c, turns in conversations.items()}


def test_repaired_turns_are_in_order(spark, conversations):
    turns = judged(spark.createDataFrame([(c, t, r, x, "") for c, some in conversations.items() for t, r, x in some], KIND))
    roles = repaired_turns(turns, plan_repairs(turns)).groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "role"))).alias("turns"))
    for r in roles.collect():
        assert [t.place for t in r.turns] == list(range(1, len(r.turns) + 1))
        assert re.fullmatch("s?(ua)+", "".join(t.role[0] for t in r.turns))


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], KIND)).count() == 0
