"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, line_dedup, queries
from cartwheel.llm.chat import digest_conversations, format_conversations, read_turns
from cartwheel.llm.components import connected_components
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.html_text import LAYOUTS, fit_pages, main_texts, parse, relayout, teach
from cartwheel.llm.language_model import score_texts
from cartwheel.llm.licences import find_licences
from cartwheel.llm.line_dedup import Shard, drop_shared_lines
from cartwheel.llm.pieces import Vocabulary
from cartwheel.llm.repetition import score_repetition
from cartwheel.llm.segmentation import Sampler, default_model_file, sample_splits
from cartwheel.llm.simhash import link_fingerprints, near_duplicates
from cartwheel.llm.texts import mix, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(n: int, seed: int = 1) -> list[str]:
    """Texts of few different words and lines, so that repeats are frequent."""
    rng = random.Random(seed)
    words = ["Alpha", "beta,", "γάμμα", "delta***", "the", "of", "Epsilon!", "zeta"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(40)]
    return ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return made_texts(300)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_repetition_counts(docs, texts):
    for r in score_repetition(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        symbols = sum(texts[r.doc_id].count(c) for c in "#*$%&|<>")
        want = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


@pytest.mark.parametrize("most", [1 << 20, 0])
def test_shared_lines_are_dropped_but_for_the_last_holder(docs, texts, most, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBED_LINES", 100)
    holders, keys = defaultdict(set), {}
    for i, text in enumerate(texts):
        keys[i] = [x.encode().strip().lower().decode() for x in text.split("\n")]
        for k in keys[i]:
            holders[k].add(i)
    for r in drop_shared_lines(docs, max_index_bytes=most, shard_lines=7).collect():
        out = [len(k) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != r.doc_id for k in keys[r.doc_id]]
        assert r.text == "\n".join(x for x, gone in zip(texts[r.doc_id].split("\n"), out) if not gone)
        assert (r.n_lines, r.n_dropped) == (len(out), sum(out))


def test_perfect_hash_gives_each_key_its_own_place():
    keys = mix(np.arange(5_000, dtype=np.uint64))
    numbers = np.arange(5_000)
    shard = Shard.from_bytes(Shard.build(keys, keys, numbers, numbers).to_bytes())
    assert sorted(shard.place(keys)) == list(numbers)
    known, keeper = shard.keepers(keys, keys)
    assert known.all() and (keeper == numbers).all()
    others = mix(np.arange(5_000, 9_000, dtype=np.uint64))
    assert not shard.keepers(others, others)[0].any()


def brute_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups(values: list[int]) -> dict[int, int]:
    """The smallest value that each can reach in steps of two bits or fewer."""
    own = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and own[a] != own[b]:
                    own[a] = own[b] = min(own[a], own[b])
                    changed = True
    return own


def test_near_duplicates(docs, texts):
    prints = [brute_fingerprint(t) for t in texts]
    own = groups(sorted(set(prints)))
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(own[p], i)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == {
        (i, f"{p:016x}", first[own[p]]) for i, p in enumerate(prints)
    }


@pytest.mark.parametrize("crowded", [1, 40])
def test_links_connect_a_dense_cluster(spark, crowded):
    rng = random.Random(4)
    values = {0x0123456789ABCDEF}
    while len(values) < 120:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    values |= {rng.getrandbits(63) for _ in range(60)}
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), crowded=crowded)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == groups(sorted(values))


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_benchmark_items_are_found_in_any_order(spark):
    rng = random.Random(2)
    item = [f"w{i}" for i in range(40)]
    filler = lambda n: [f"x{rng.randrange(10_000)}" for _ in range(n)]
    rows = [
        (1, filler(50) + item + filler(9)),
        (2, item[20:] + filler(4) + item[:20]),
        (3, filler(30) + item[:20]),
        (4, [item[i] for i in rng.sample(range(40), 40)]),
        (5, filler(80)),
    ]
    docs = spark.createDataFrame([(i, " ".join(w).title() + "!") for i, w in rows], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "x y"), (9, None)], "item_id long, text string")
    for block in (10, 1_000):
        got = {r.doc_id: [tuple(x) for x in r.leaks] for r in find_contamination(docs, bench, block_words=block).collect()}
        assert got == {1: [(7, 1.0)], 2: [(7, 1.0)], 3: [], 4: [], 5: []}


def brute_coverage(text: list[str], item: list[str], least: int = 5) -> float:
    """Greedy string tiling by its definition: the longest free match again and again, the first of several."""
    least, marked_text, marked_item = min(least, len(item)), set(), set()
    while True:
        best = (0, 0, 0)
        for x in range(len(text)):
            for y in range(len(item)):
                n = 0
                while x + n < len(text) and y + n < len(item) and text[x + n] == item[y + n] and x + n not in marked_text and y + n not in marked_item:
                    n += 1
                best = max(best, (n, -x, -y))
        n, x, y = best
        if n < least:
            return len(marked_item) / len(item)
        marked_text.update(range(-x, n - x))
        marked_item.update(range(-y, n - y))


@pytest.mark.parametrize("pairs", [1 << 21, 3])
def test_coverage_equals_brute_force_tiling(spark, monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    rng = random.Random(9)
    items = [rng.choices("abcdef", k=rng.choice([1, 3, 5, 9, 20])) for _ in range(12)] + [["a"] * 12]
    texts = [rng.choices("abcdef", k=60) + rng.choice(items) + rng.choice(items)[2:] for _ in range(40)] + [["a"] * 50, ["a"] * 8]
    found = {}
    search = decontamination._search(SimpleNamespace(value=decontamination.Items.of(list(range(len(items))), [" ".join(i) for i in items])), 0.3)
    table = pa.table({"text": [" ".join(t) for t in texts], "leaks": pa.array([[]] * len(texts), pa.list_(pa.struct({"item_id": pa.int64(), "coverage": pa.float64()})))})
    for batch in search(table.to_batches()):
        found |= {(i, leak["item_id"]): leak["coverage"] for i, leaks in enumerate(batch["leaks"].to_pylist()) for leak in leaks}
    want = {(i, k): c for i, t in enumerate(texts) for k, item in enumerate(items) if (c := brute_coverage(t, item)) >= 0.3}
    assert found == want


def test_a_text_of_one_word_needs_little_memory():
    items = decontamination.Items.of([1], ["the " * 100])
    words, rows = decontamination.words_of(pa.array(["the " * 400_000]))
    tracemalloc.start()
    here, there, seeds = items.matches(words, rows)
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()
    assert decontamination.tile(here, there, seeds, 5, 100) == 100


def test_licences(spark):
    rows = [
        (1, "x MIT\nLicense; the Apache License. mit-license"),
        (2, "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "No licence, a license of mit"),
    ]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 6, "apache,mit")
    assert [got[i].labels for i in (1, 2, 3, 4)] == ["apache,mit", "bsd", "cc-by-nc", ""]
    assert got[4].n_base == 0 and got[4].first_word is None and all(0 <= r.score <= 1 for r in got.values())


def test_other_parts_of_licences_are_found(spark):
    quoted = {
        "mit": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY",
        "apache": "Each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
        "gpl": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty",
        "bsd": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "": "The program is useful, and the contributors hope that the warranty of the software will be distributed to the public without any terms.",
    }
    rows = [(i, f"some words before. {text} And some after.") for i, text in enumerate(quoted.values())]
    got = {r.doc_id: r.labels for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(rows))] == list(quoted)


def test_places_of_phrases_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["MIT", "license", "Apache", "general", "public", "é", "x"]
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 25)))) for i in range(300)]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", rows[r.doc_id][1].lower())
        at = [(i, label) for i in range(len(said)) for p, label in phrases.items() if said[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(said), len(at), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))


def test_conversations_are_read_back(spark):
    # Made up for the test: texts that look like the template's marks.
    rng = random.Random(3)
    parts = ["<|", "|>", "<|>", "<|user|>", "\\", "<", "a", "\n", ">"]
    rows = [(i // 4, i % 4, rng.choice(["user", "assistant", "<|x"]), "".join(rng.choices(parts, k=8))) for i in range(400)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = format_conversations(turns).select("conv_id", "segments", "formatted", read_turns(F.col("formatted")).alias("turns"))
    for r in got.collect():
        assert [tuple(t) for t in r.turns] == [x[2:] for x in rows if x[0] == r.conv_id]
        assert "".join(s.text for s in r.segments) == r.formatted


def test_turn_order(spark):
    # Made up for the test.
    roles = {1: "system user assistant", 2: "user assistant user", 3: "assistant user", 4: "user user", 5: "user system"}
    rows = [(c, i, role, "x") for c, text in roles.items() for i, role in enumerate(text.split())]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id for r in got.collect() if r.valid} == {1, 2}


def test_digests_cover_the_turns_and_the_learned_text(spark):
    # Made up for the test.
    said = {1: [("user", "<|a|>"), ("assistant", "b\\"), ("user", "c"), ("assistant", "<|>é")], 2: [("assistant", "first"), ("system", "x")], 3: [("user", "")]}
    rows = [(c, i, *turn) for c, turns in said.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = digest_conversations(turns)
    for r in digests.collect():
        learned = "".join(t for role, t in said[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said[r.conv_id]), sha("".join(f"{a}\n{b}\n" for a, b in said[r.conv_id])))
        assert (r.loss_chars, r.loss_sha256, r.valid) == (len(learned), sha(learned), r.conv_id != 2)
    assert "answered" in digests._jdf.queryExecution().optimizedPlan().toString()
    for r in format_conversations(turns).collect():
        assert [s.loss for s in r.segments] == [k == 1 and role == "assistant" for role, _ in said[r.conv_id] for k in range(3)]


def test_splits_follow_their_chances():
    vocabulary, n = Vocabulary.load(default_model_file()), 20_000
    sampler = Sampler(pa.array(["hello"] * n), mix(np.arange(n, dtype=np.uint64)), vocabulary, 2)
    drawn = [sampler.splits(i) for i in range(n)]
    chance = {tuple(path): np.exp(p) for s in drawn for path, p, _ in s}
    for k in range(2):
        seen = Counter(tuple(s[k][0]) for s in drawn)
        for path, p in chance.items():
            want = p if k == 0 else sum(q * p / (1 - q) for other, q in chance.items() if other != path)
            assert seen[path] / n == pytest.approx(want, abs=0.015)


def test_splits_are_exact_distinct_and_repeatable(spark, docs):
    first = {r.doc_id: r for r in sample_splits(docs, default_model_file(), k=3).collect()}
    assert all(r.exact and len({tuple(s.ids) for s in r.splits}) == len(r.splits) for r in first.values())
    again = sample_splits(docs.repartition(5), default_model_file(), k=3)
    assert {r.doc_id: r for r in again.collect()} == first


def test_word_model_and_attention_model(docs, texts):
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0, default_model_file(), common=3).collect()}
    lower = [WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t)) + [" "] for t in texts]
    counts = Counter(w for i, words in enumerate(lower) if i % 3 for w in words)
    total = sum(counts.values())
    for i, words in enumerate(lower):
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(want) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i].score < 0


@pytest.mark.parametrize("texts", [1000, 1])
def test_context_tells_less_frequent_words_apart(spark, texts):
    # Made up for the test: each word has a partner that always follows it, and all of them end alike and are less frequent than the filling.
    pieces = [p.decode() for p in Vocabulary.load(default_model_file()).pieces if re.fullmatch(rb" [a-z]{4,}", p)]
    words, filling = [p for p in pieces if p[-1] == "e"][:80], "".join([p for p in pieces if p[-1] != "e"][:60] * 2)
    pairs, rng = list(zip(words[::2], words[1::2])), random.Random(4)
    learned = [filling + "".join(a + b for a, b in rng.choices(pairs, k=40)) for _ in range(1000)]
    learned = ["".join(learned[i::texts]) for i in range(texts)]
    right = "".join(a + b for a, b in pairs)
    wrong = "".join(a + b for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]))
    rows = spark.createDataFrame(list(enumerate([right, wrong, *learned])), "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(rows, F.col("doc_id") > 1, default_model_file(), passes=20).filter("doc_id < 2").collect()}
    assert score[0] > score[1] + 0.3 * len(pairs)


def test_quality_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in queries.read(spark, sf001, "labels").collect()}
    held = [r for r in queries.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95


def test_page_texts_in_known_and_other_layouts(spark, sf001):
    pages = [r.html for r in queries.read(spark, sf001, "pages").select("html").collect()]
    model = fit_pages(pages[:120])
    for i, page in enumerate(pages[120:200]):
        other = relayout([t for _, t in parse(page)[1]], LAYOUTS[i % len(LAYOUTS)])
        for html in (page, other):
            nodes, blocks = parse(html)
            label = teach(nodes)
            assert main_texts([html], model) == ["\n\n".join(t for k, t in blocks if label[k])]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<html><head><title>T</title><meta name=a><body><p>Text</p></body></html>", ["Text"]),
        ("<head><style>p {}</style><p>Text</p>", ["Text"]),
        ('<p>a<svg width="1"/>b</p><p>c</p><svg><path d="1"/></svg>', ["ab", "c"]),
        ("<div><button>Go<p>Text</p></div>", ["Text"]),
        ("<p>Text</p><script>if (a) '<p>b</p>'", ["Text"]),
    ],
)
def test_hidden_elements_end_where_they_should(page, texts):
    assert [t for _, t in parse(page)[1]] == texts


def test_digest_of_kept_lines(spark, sf0001):
    r = queries.documents_without_shared_lines(spark, sf0001).where("n_dropped = 0").first()
    text = queries.read(spark, sf0001, "documents").where(F.col("doc_id") == r.doc_id).first().text
    assert r.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_spelling_is_checked_for_each_text():
    vocabulary = Vocabulary.load(default_model_file())
    texts = texts_of(pa.array(["ab", "", "é b", "x"]))
    bytes_of = lambda text: [int(vocabulary.byte_ids[b]) for b in text.encode()]
    right = [bytes_of(" ab"), [], bytes_of(" é b"), bytes_of(" x")]
    for spelled, want in ((right, [True] * 4), ([bytes_of(" ac"), *right[1:]], [False, True, True, True]), ([*right[:3], bytes_of(" xy")], [True, True, True, False])):
        first = np.append(0, np.cumsum([len(x) for x in spelled]))
        assert vocabulary.spells(np.array([i for x in spelled for i in x]), first, texts).tolist() == want
