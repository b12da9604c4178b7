"""Vector groups, conversation repair and moved middles, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import embeddings
from cartwheel.llm.conversation_repair import EditLattice, apply_edits, cheapest_edits, digest_repairs, find_faults, repair_conversations
from cartwheel.llm.embeddings import CELL_SIZE, cells_of, near_duplicate_vectors, nearest_cell
from cartwheel.llm.fill_middle import fill_in_middle, restore_texts


def near(rng, v, cosine):
    other = rng.normal(size=len(v))
    other -= other @ v * v
    return cosine * v + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def made_vectors():
    """Clusters about some vectors, chains that lead away from others, copies, and vectors on their own."""
    rng, out = np.random.default_rng(5), []
    for k in range(60):
        v = rng.normal(size=64)
        v /= np.linalg.norm(v)
        out.append((v, k % 3))
        if k < 8:
            out += [(near(rng, v, 0.991), k % 3) for _ in range(25)]
        elif k < 16:
            for _ in range(12):
                v = near(rng, v, 0.985)
                out.append((v, k % 3))
        elif k < 20:
            out += [(v, k % 3), (3 * v, k % 3), (v, 4)]
    return [(i, v.astype(np.float32).tolist(), label) for i, (v, label) in enumerate(out)]


SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_groups(rows, least=0.98):
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows}
    links = {i: {j for j, _, m in rows if i != j and m == label and unit[i] @ unit[j] >= least} for i, _, label in rows}
    own = {}
    for i in sorted(links):
        todo = [i] if i not in own else []
        while todo:
            k = todo.pop()
            if k not in own:
                own[k] = i
                todo += links[k]
    return {(i, len(links[i]), own[i], own[i] == i) for i in links}


@pytest.mark.parametrize("part_rows", [2_000, 10])
def test_vector_groups_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(embeddings, "PART_ROWS", part_rows)
    rows = made_vectors()
    assert {tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_groups(rows)


def test_vectors_that_cannot_be_compared_stay_alone(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v, 1), (1, v, 1), (2, v, None), (3, None, 1), (4, [0.0] * 3, 1), (5, [1.0, None, 3.0], 1), (6, [1.0, float("nan"), 3.0], 1), (7, [], 1), (8, [1.0, 2.0], 1), (None, v, 1), (9, [float("inf"), 2.0, 3.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("theirs") for c in ("point", "component", "kept", "copies")})
    got = near_duplicate_vectors(table)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*[(1, 2, 1, True)] * 2, (None, 2, 1, False), *[(i, 0, i, True) for i in range(2, 10)]], key=str)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_lattice_cells():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1.5, (300, 8))
    cell = nearest_cell(x)
    doubled = 2 * cell
    assert (doubled == np.rint(doubled)).all() and (cell.sum(1) % 2 == 0).all()
    around = cell[:, None] + embeddings.NEIGHBOURS
    assert (((x - cell) ** 2).sum(1) <= ((x[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()
    assert len(np.unique(embeddings.NEIGHBOURS, axis=0)) == 240 and CELL_SIZE > 0


def test_close_vectors_nearly_always_share_a_cell():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(4_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = np.array([near(rng, v, 0.98) for v in a])
    shared = np.array([len(np.intersect1d(x, y)) > 0 for x, y in zip(cells_of(a), cells_of(b))])
    apart = np.array([len(np.intersect1d(x, y)) > 0 for x, y in zip(cells_of(a), cells_of(a[::-1].copy()))])
    assert shared.mean() > 0.999 and apart.mean() < 0.02


# Made-up turns for the tests below.
ROLES = ["system", "user", "assistant", "tool", ""]
TEXTS = ["Fine.", "Sure!", "cut off", " ", "Why?"]


def brute_edits(turns, faults):
    """The least (cost, audit) among all ways to edit the turns, found by trying every one."""
    best = {("", 0): (0, "")}

    def insert(table):
        for _ in range(2):
            for (roles, i), (cost, audit) in list(table.items()):
                for r in "ua":
                    key, new = (roles + r, i), (cost + 2, audit + "I")
                    table[key] = min(table.get(key, new), new)
        return table

    for i, ((role, _), fault) in enumerate(zip(turns, faults)):
        after = {}
        for (roles, _), (cost, audit) in insert(best).items():
            options = [(roles, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                options += [(roles + (role[:1] or "?"), cost + cut, "K"), *((roles + r, cost + cut + 2, "R") for r in "ua")]
            for key, c, edit in options:
                if re.fullmatch(r"(s?(ua)*u?)?", key):
                    after[key, i + 1] = min(after.get((key, i + 1), (c, audit + edit)), (c, audit + edit))
        best = after
    return min(v for (roles, _), v in insert(best).items() if re.fullmatch(r"(s?(ua)+)?", roles))


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(3)
    for n in [0, 1, 2, 3, 4, 5, 6] * 40:
        turns = [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(n)]
        faults = find_faults(turns)
        cost, audit = cheapest_edits(EditLattice(turns, faults))
        assert (cost, audit) == brute_edits(turns, faults), turns
        assert re.fullmatch(r"(s?(ua)+)?", "".join(r[0] for r, _ in apply_edits(turns, audit)))


def test_a_very_long_conversation_is_repaired():
    turns = [("user" if i % 3 else "assistant", f"turn {i}.") for i in range(6_000)]
    _, audit = cheapest_edits(EditLattice(turns, find_faults(turns)))
    assert re.fullmatch("(ua)+", "".join(r[0] for r, _ in apply_edits(turns, audit)))


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "and"),
        (2, None, None, None), (2, 3, "user", ""),
        (None, 1, "system", "Be kind."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("theirs"))
    ids = spark.createDataFrame([(1,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in digest_repairs(repair_conversations(turns, ids)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {
        # The last turn is cut short; to delete it costs as much as to keep it and add an answer.
        1: (2, 0, 1, 1, 1, 6, "KKDD", sha("user:Hello?\nassistant:Hi.")),
        2: (0, 2, 0, 0, 1, 6, "DD", sha("")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 3, "D", sha("")),
    }
    assert repair_conversations(turns.limit(0)).count() == 0


def plain_rearranged(doc_id, text):
    """The same result by slices of a string."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, len(p), len(m), f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}"


def test_middles_move_and_come_back(spark):
    rng = random.Random(8)
    letters = ["ab", "Zé", " ", "\n", "<", "P>", "漢字", "\U0001f600", "x1", "\x00", "<S"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(600)] + ["long wörds " * 200_000, "", "a<P>b"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (7_000, None)], "doc_id long, text string").withColumn("form", F.lit("theirs"))
    moved = fill_in_middle(docs, carry=("doc_id", "text", "form"))
    got = restore_texts(moved, carry=moved.columns).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert r.restored == (r.text or "")
        if r.doc_id is not None:
            assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_rearranged(r.doc_id, r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
