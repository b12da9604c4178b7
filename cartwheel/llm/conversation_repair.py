"""Repairs the turns of damaged conversations with the cheapest edits.

A conversation may start with a system turn; then user and assistant take turns,
and the assistant has the last word. Edits keep, rerole, delete or insert turns.
They are the steps of a lattice of (turns read, state), which a bidirectional
Dijkstra search crosses.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: From each state, the state that a role's initial leads to. States: start, after system, after user, after assistant.
SPEAKS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or reroled turn gets in each state.
WANTED = ("user", "user", "assistant", "user")
FINAL = (0, 3)
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
GOOD_PAIRS = ("su", "ua", "au")

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault, or an empty text: blank, duplicate of an earlier one, or truncated in a sentence."""
    out, seen = [], set()
    for role, text in turns:
        said = text.strip(BLANKS)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said.endswith(SENTENCE_ENDS) else "truncated")
        seen.add((role, text))
    return out


class EditLattice:
    """The edits of one conversation: from (turns read, state), steps of an initial, a cost and the node they lead to."""

    def __init__(self, turns: list[tuple[str, str]], faults: list[str]) -> None:
        self.size = len(turns)
        self.initials = [role[:1] for role, _ in turns]
        self.lost = [f in ("blank", "duplicate") for f in faults]
        self.extra = [CUT_SHORT * (f == "truncated") for f in faults]

    def ahead(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Steps from a node, in order of their initials."""
        i, state = node
        after = SPEAKS[state][WANTED[state][0]]
        if i < self.size:
            yield "D", DELETE, (i + 1, state)
        yield "I", INSERT, (i, after)
        if i < self.size and not self.lost[i]:
            if (kept := SPEAKS[state].get(self.initials[i])) is not None:
                yield "K", self.extra[i], (i + 1, kept)
            yield "R", REROLE + self.extra[i], (i + 1, after)

    def back(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Steps that lead to a node, each with the node that it comes from."""
        i, state = node
        for origin in ((i, s) for i in (i - 1, i) if i >= 0 for s in range(len(SPEAKS))):
            for edit, cost, target in self.ahead(origin):
                if target == node:
                    yield edit, cost, origin


def cheapest_edits(lattice: EditLattice) -> tuple[int, str]:
    """The least total cost, and the ASCII-least initials of edits that have it.

    One heap grows from the start and one from the ends. They go on until their
    least costs add up to more than the best crossing, so every node of every
    cheapest way is settled from one side at least. A walk along these nodes then
    always takes the least initial.
    """
    sides = [({}, [(0, 0, (0, 0))], {(0, 0): 0}, lattice.ahead), ({}, [], {}, lattice.back)]
    ends = {(lattice.size, state): 0 for state in FINAL}
    sides[1][1].extend((0, 0, end) for end in ends)
    sides[1][2].update(ends)
    best = float("inf")
    while all(heap for _, heap, _, _ in sides) and sides[0][1][0][0] + sides[1][1][0][0] <= best:
        settled, heap, known, steps = min(sides, key=lambda side: side[1][0][0])
        other = sides[1][2] if known is sides[0][2] else sides[0][2]
        cost, rank, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled[node] = cost
        best = min(best, cost + other.get(node, best))
        for _, more, target in steps(node):
            if cost + more < known.get(target, float("inf")):
                known[target] = cost + more
                heapq.heappush(heap, (cost + more, rank + (target[0] != node[0]), target))
    ahead, behind = sides[0][0], sides[1][0] | ends

    def goes_on(cost: int, node: tuple[int, int]) -> bool:
        return behind.get(node, best + 1) == best - cost or (node in useful and ahead[node] == cost)

    useful: set[tuple[int, int]] = set()
    for node in reversed(ahead):  # in the order of settling, so what follows a node has been looked at
        if any(goes_on(ahead[node] + more, target) for _, more, target in lattice.ahead(node)):
            useful.add(node)
    audit, cost, node = [], 0, (0, 0)
    while node[0] < lattice.size or cost < best:
        edit, more, node = next(s for s in lattice.ahead(node) if goes_on(cost + s[1], s[2]))
        audit.append(edit)
        cost += more
    return int(best), "".join(audit)


def apply_edits(turns: Iterable[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns. Inserted ones have no text."""
    out, left, state = [], iter(turns), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else WANTED[state]
        out.append((role, text))
        state = SPEAKS[state][role[0]]
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    faults, known = find_faults(turns), [x for x in numbers if x is not None]
    cost, audit = cheapest_edits(EditLattice(turns, faults))
    initials = [role[:1] for role, _ in turns]
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in GOOD_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)],
    }


TURN = StructType([StructField("role", StringType()), StructField("text", StringType())])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, the edits that repair it, and the repaired turns.

    `turns` has conv_id, turn, role and text; `conversations` may name more ids, of
    conversations without a turn. gaps counts the missing turn numbers; blank,
    duplicate and truncated count turns by their first fault; illegal counts
    neighbours whose roles can't follow each other. audit has the initial of each
    edit (Keep, Rerole, Delete, Insert), cost their sum, and `turns` what they make.
    Turns are taken by number, nulls first, then by role and text. Null roles and
    texts count as empty, rows without a conv_id make up one conversation, and
    other columns are left out. A conversation is read as a whole, so it must fit
    in a row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([grouped.schema["conv_id"], *(StructField(c, LongType()) for c in counts), StructField("audit", StringType()), StructField("turns", ArrayType(TURN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                made = [repair([x["turn"] for x in said], [(x["role"], x["text"]) for x in said]) for said in part.column("said").to_pylist()]
                _, *fields = target = to_arrow_schema(schema)
                columns = [part.column("conv_id"), *(pa.array([m[f.name] for m in made], f.type) for f in fields)]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return grouped.mapInArrow(run, schema)


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """The repaired turns' digest, `role:text` joined by line breaks, in place of the turns."""
    written = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit(":"), x.text)), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(written, 256)).drop("turns")
