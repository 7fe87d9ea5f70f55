"""Repair of conversations with the cheapest edits, by a search from both ends of the edit lattice.

A repaired conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. The lattice has a node for each number of turns
done and each state of the result. Long conversations are cut into blocks,
which are searched by themselves for each pair of states and then joined.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.operators.ranking import sequence_number

#: Turns of a block, and blocks that are joined at once.
BLOCK, JOINED = 64, 16
#: Costs of the edits, and what an undeleted turn without an end costs.
DELETE, REROLE, INSERT, OPEN_END = 4, 3, 3, 3
SPACE = " \t\n\x0b\x0c\r"
#: States of the result: nothing yet, after the system's, after a user's, after an assistant's turn.
STATES, COMPLETE = range(4), (0, 3)
ASKED = {0: 2, 1: 2, 2: 3, 3: 2}
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: A turn as one letter: the role's initial (x: any other), a capital without an end, a digit if it must go.
LETTERS = {"s": "sS1", "u": "uU2", "a": "aA3", "x": "xX4"}
ROLE_OF = {letter: role for role, letters in LETTERS.items() for letter in letters}


def _edits(letter: str, state: int) -> list[tuple[int, str, int]]:
    """Cost, initial and next state of each edit of a turn."""
    found = [(DELETE, "D", state)]
    if not letter.isdigit():
        more = OPEN_END if letter.isupper() else 0
        found.append((REROLE + more, "R", ASKED[state]))
        if (state, ROLE_OF[letter]) in AFTER:
            found.append((more, "K", AFTER[state, ROLE_OF[letter]]))
    return found


FORWARD = {(letter, state): _edits(letter, state) for letter in ROLE_OF for state in STATES}
REVERSE = {(letter, state): [(c, e, s) for s in STATES for c, e, t in FORWARD[letter, s] if t == state] for letter in ROLE_OF for state in STATES}
ASKS = {state: [s for s in STATES if ASKED[s] == state] for state in STATES}


def cheapest_audit(turns: str, start: int, goal: int) -> tuple[int, str] | None:
    """Least cost from state ``start`` to ``goal`` over all ``turns``, and the least initials of edits that reach it.

    Two heaps, one from each end, settle nodes by cost, and nodes of equal cost
    in the order of the turns, so that a settled node has its least initials.
    Once no cheaper crossing can follow, all of those with the least cost are
    compared. Equal costs imply equal lengths up to inserts, so no initials of
    a node begin with others of the same cost, and the least parts make the
    least whole.
    """
    n = len(turns)
    ends = ((0, start), (n, goal))
    labels: tuple[dict, dict] = ({ends[0]: (0, "")}, {ends[1]: (0, "")})
    settled: tuple[set, set] = (set(), set())
    heaps = ([(0, 0, start)], [(0, 0, goal)])
    best = 0 if ends[0] == ends[1] else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = min((0, 1), key=lambda k: (heaps[k][0][0], len(settled[k])))
        cost, done, state = heapq.heappop(heaps[side])
        at = n - done if side else done
        node = at, state
        if node in settled[side]:
            continue
        settled[side].add(node)
        initials = labels[side][node][1]
        if side:
            edges = [(INSERT, "I", (at, s)) for s in ASKS[state]]
            edges += [(c, e, (at - 1, s)) for c, e, s in REVERSE[turns[at - 1], state]] if at else []
        else:
            edges = [(INSERT, "I", (at, ASKED[state]))]
            edges += [(c, e, (at + 1, s)) for c, e, s in FORWARD[turns[at], state]] if at < n else []
        for more, edit, other in edges:
            label = cost + more, edit + initials if side else initials + edit
            if other not in settled[side] and (other not in labels[side] or label < labels[side][other]):
                labels[side][other] = label
                heapq.heappush(heaps[side], (label[0], n - other[0] if side else other[0], other[1]))
            if other in labels[1 - side]:
                total = label[0] + labels[1 - side][other][0]
                best = total if best is None else min(best, total)
    if best is None:
        return None
    crossings = []
    for at, state in settled[0]:
        cost, initials = labels[0][at, state]
        edges = [(0, "", (at, state)), (INSERT, "I", (at, ASKED[state]))]
        edges += [(c, e, (at + 1, s)) for c, e, s in FORWARD[turns[at], state]] if at < n else []
        crossings += [initials + edit + labels[1][other][1] for more, edit, other in edges
                      if other in settled[1] and cost + more + labels[1][other][0] == best]
    return best, min(crossings)


@lru_cache(maxsize=20_000)
def block_part(turns: str) -> str:
    """First and last role of a block, its pairs of turns out of order, and the cheapest edits for each pair of states."""
    roles = [ROLE_OF[t] for t in turns]
    paths = {f"{s}{t}": found for s in STATES for t in STATES if (found := cheapest_audit(turns, s, t))}
    return json.dumps([roles[0], roles[-1], sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), paths])


def joined_part(parts: list[str]) -> str:
    """The same for blocks that follow each other."""
    one = json.loads(parts[0])
    for part in parts[1:]:
        first, last, illegal, paths = json.loads(part)
        both: dict[str, tuple[int, str]] = {}
        for a, (cost, initials) in one[3].items():
            for b, (more, others) in paths.items():
                if a[1] == b[0]:
                    found = cost + more, initials + others
                    both[a[0] + b[1]] = min(both.get(a[0] + b[1], found), found)
        one = [one[0], last, one[2] + illegal + (one[1] + first not in ("su", "ua", "au")), both]
    return json.dumps(one)


def judged(turns: DataFrame) -> DataFrame:
    """Turns with their ``number`` in the conversation and their first fault: blank, duplicate, truncated or none.

    The conversation is named by ``conv``, a struct, so that a null id is one too.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    numbered = sequence_number(turns.select(F.struct("conv_id").alias("conv"), "turn", text("role"), text("text")), ["conv"], ["turn", "role", "text"], "number")
    same = [F.xxhash64("conv", "role", "text").alias("same"), F.xxhash64("text", "role", "conv").alias("also")]
    numbered = numbered.select("*", *same)
    again = numbered.groupBy("same", "also").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    words = F.rtrim("text", F.lit(SPACE))
    fault = F.when(words == "", "blank").when(F.col("number") > F.col("first"), "duplicate") \
        .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    return numbered.join(again, ["same", "also"], "left").select("conv", "turn", "role", "text", "number", fault.alias("fault"))


def turn_letter() -> Column:
    role = F.substring("role", 1, 1)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    letters = F.create_map(*[F.lit(x) for pair in LETTERS.items() for x in pair])
    return F.substring(F.coalesce(F.try_element_at(letters, role), F.lit(LETTERS["x"])), kind + 1, F.lit(1))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns``, a result of :func:`judged`.

    Returns ``conv, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    missing numbers between the first and the last turn, turns by their first
    fault, neighbours whose roles are out of order, and the cost and initials of
    the edits (Keep, Rerole, Delete, Insert). Of several cheapest ways the one
    whose initials come first counts.
    """
    part, join = F.pandas_udf(lambda t: t.map(block_part), "string"), F.pandas_udf(lambda p: p.map(joined_part), "string")
    in_order = lambda order, value: F.transform(F.array_sort(F.collect_list(F.struct(order, value.alias("value")))), lambda x: x["value"])
    blocks = turns.select("conv", "number", turn_letter().alias("letter"), F.floor((F.col("number") - 1) / BLOCK).alias("block")) \
        .groupBy("conv", "block").agg(F.array_join(in_order("number", F.col("letter")), "").alias("turns")) \
        .select("conv", "block", part("turns").alias("part"))
    last = turns.agg(F.max("number")).first()[0] or 0
    reach = -(-last // BLOCK)
    while reach > 1:
        blocks = blocks.groupBy("conv", F.floor(F.col("block") / JOINED).alias("to")).agg(in_order("block", F.col("part")).alias("parts")) \
            .select("conv", F.col("to").alias("block"), join("parts").alias("part"))
        reach = -(-reach // JOINED)

    def finish(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in batch:
                _, _, illegal, paths = json.loads(part)
                rows.append((illegal, *min(tuple(paths[f"0{t}"]) for t in COMPLETE if f"0{t}" in paths)))
            yield pd.DataFrame(rows, columns=["illegal", "cost", "audit"])

    cheapest = blocks.select("conv", F.pandas_udf(finish, "illegal long, cost long, audit string")("part").alias("found")).select("conv", "found.*")
    faults = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    return faults.join(cheapest, "conv")


def audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn that the edits leave: its place, the number it had (null: inserted), the edit and a new role."""
    for batch in batches:
        for i, audit in enumerate(batch.column(1)):
            edits = np.frombuffer(audit.as_py().encode(), np.uint8)
            stays, old = edits != ord("D"), edits != ord("I")
            place = np.cumsum(stays)
            system = int(place[-1]) % 2 if len(place) else 0  # pairs follow the system's turn
            place, number, old, edits = place[stays], np.cumsum(old)[stays], old[stays], edits[stays]
            role = np.where((place - system) % 2 == 1, "user", "assistant").astype(object)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.full(len(place), i))), pa.array(place), pa.array(number, mask=~old),
                 pa.array([chr(e) for e in edits], pa.string()), pa.array(role, pa.string(), mask=edits == ord("K"))],
                ["conv", "place", "number", "edit", "new_role"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv, place, edit, role, text``. Inserted ones have an empty text."""
    schema = StructType([plans.schema["conv"]]).add("place", "long").add("number", "long").add("edit", "string").add("new_role", "string")
    left = plans.select("conv", "audit").mapInArrow(audit_rows, schema)
    return left.join(turns.select("conv", "number", "role", "text"), ["conv", "number"], "left") \
        .select("conv", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation: ``conv, digest``.

    A digest is sequential, so one task reads a conversation, a batch at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda conv, state: pa.RecordBatch.from_arrays([conv, pa.array([state.hexdigest()])], ["conv", "digest"])
        at, conv, state = None, None, None
        for batch in batches:
            for i, (own, role, text) in enumerate(zip(batch.column(0), batch.column(1), batch.column(2))):
                if state is None or own != at:
                    if state is not None:
                        yield row(conv, state)
                    at, conv, state = own, batch.column(0).slice(i, 1), hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state is not None:
            yield row(conv, state)

    return turns.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "role", "text") \
        .mapInArrow(digest, StructType([turns.schema["conv"]]).add("digest", "string"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, edits and digest of every conversation, from its turns ``conv_id, turn, role, text``.

    Turns are in the order of ``turn``, nulls first, then of role and text. A
    null role or text counts as one space. Copies of a turn are duplicates. A
    null ``conv_id`` names a conversation too. Roles count by their first
    letter; one other than s, u or a can only be changed or deleted. Where
    nothing is left, the digest is that of an empty string. Other columns are
    ignored. No turns: no rows. Returns ``conv_id`` and the columns of
    :func:`plan_repairs` and ``repaired_sha256``; :func:`repaired_turns` gives
    the turns themselves.
    """
    turns = judged(turns)
    plans = plan_repairs(turns)
    digests = conversation_digests(repaired_turns(turns, plans))
    return plans.join(digests, "conv", "left").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
