"""The attention model against a plain loop, and its scores for rows dealt differently."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.attention import WIDTH, WINDOW, AttentionModel, Windows, add_up
from cartwheel.llm.language_model import score_texts
from cartwheel.llm.queries import default_model_file, read

RNG = np.random.default_rng(1)
CLASSES = np.append(0, 1 + np.arange(39) % 4)


@pytest.fixture
def model():
    out = AttentionModel.start(RNG.integers(0, 50, (5, 5)), CLASSES, RNG.integers(0, 90, 40))
    out.weights[:] = RNG.normal(0, 0.4, out.weights.shape)
    return out


def chances(model: AttentionModel, before: list[int]) -> np.ndarray:
    """The chance of each next token after the given ones, of which the first is 0, by a loop over those it looks at."""
    p = {k: model.weights[rows].astype(float) for k, rows in model.parts().items()}
    weight = lambda x: np.maximum(1 + x / 64, 0.5) ** 64
    own = len(before) - 1
    start, place = (own // WINDOW - 1) * WINDOW, p["place"].reshape(WINDOW, 2 * WINDOW)
    query, total, mixed = p["embed"][before[own]] @ p["query"] / WIDTH**0.5, 0, 0
    for i in range(max(start, 0), own + 1):
        token = p["embed"][before[i]]
        w = weight(query @ (token @ p["key"]) + place[own % WINDOW, i - start])
        total, mixed = total + w, mixed + w * (token @ p["value"])
    mixed = mixed / total + p["embed"][before[own]]
    follow = weight(p["out"] @ mixed + model.pairs[CLASSES[before[own]]])
    out = follow[CLASSES] / follow.sum()
    for token in range(len(out)):
        _, nodes, sides = model.choices.ways(np.array([token]))
        for node, side in zip(nodes, sides):
            out[token] /= 1 + np.exp(-side * (p["node"][node] @ mixed + model.choices.odds[node]))
    return out


def test_scores_equal_a_plain_loop_and_chances_add_up_to_one(model):
    sizes = np.array([1, 700, 16, 17, 40])
    texts = [RNG.integers(1, 40, n) for n in sizes]
    windows = Windows.of(np.concatenate(texts), sizes)
    got = np.split(model.log_probs(windows)[windows.real], np.cumsum(sizes)[:-1])
    for text, scores in zip(texts, got):
        each = [chances(model, [0, *text[:i]]) for i in range(len(text))]
        assert np.allclose([x.sum() for x in each], 1)
        assert np.allclose(scores, np.log([x[t] for x, t in zip(each, text)]), atol=1e-3)
    assert model.log_probs(Windows.of(np.array([], int), np.array([], int))).size == 0


def test_slopes_equal_small_steps(model):
    # Weights near zero, where the model's stand-in for exp(x) has nearly its slope.
    model.weights *= 0.2
    model.pairs[:] = 0
    sizes = np.array([50, 3])
    windows = Windows.of(RNG.integers(1, 40, 53), sizes)
    total = lambda: model.log_probs(windows)[windows.real].astype(float).sum()
    for part, (rows, slope) in model.slopes(windows).items():
        first = model.parts()[part].start
        step = np.sign(slope).astype(np.float32) * np.float32(0.01)
        start = model.weights.copy()
        model.weights[first + rows] += step
        more = total()
        model.weights[first + rows] -= 2 * step
        assert (more - total()) / 0.02 == pytest.approx(np.abs(slope).sum(), rel=0.05, abs=0.1), part
        model.weights[:] = start


def test_scores_hardly_depend_on_how_rows_are_dealt(spark):
    # Ten thousand documents, so that each task has much to learn from; with a thousand, the scores differ by a tenth.
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    few, many = (
        {r.doc_id: r.score / r.n_tokens for r in score_texts(docs.repartition(n, "doc_id"), F.col("doc_id") % 3 != 0, default_model_file()).collect()}
        for n in (2, 8)
    )
    a, b = (np.array([x[k] for k in few]) for x in (few, many))
    assert np.corrcoef(a, b)[0, 1] > 0.98 and np.abs(a - b).mean() < 0.1 * np.abs(a).mean()


def test_sums_by_row_equal_a_plain_loop():
    rows, at = RNG.integers(0, 9, 50), RNG.integers(0, 20, 50)
    values, times = RNG.normal(0, 1, (20, WIDTH)).astype(np.float32), RNG.normal(0, 1, 50).astype(np.float32)
    found, sums = add_up(rows, values, at, times)
    assert found.tolist() == sorted(set(rows.tolist()))
    for row, total in zip(found, sums):
        assert np.allclose(total, sum(values[a] * t for r, a, t in zip(rows, at, times) if r == row), atol=1e-5)
    assert len(add_up(rows[:0], values, at[:0], times[:0])[0]) == 0


def test_choices_come_first_ones_first(model):
    tokens = np.array([0, 5, 1, 39, 5])
    at, nodes, sides = model.choices.ways(tokens)
    many = np.bincount(at, minlength=len(tokens))
    nth = [int((at[:i] == a).sum()) for i, a in enumerate(at)]
    assert nth == sorted(nth) and at[0] == at[nth.index(1)] and many[at[0]] == many.max()
    for i, token in enumerate(tokens):
        _, own, own_sides = model.choices.ways(np.array([token]))
        assert nodes[at == i].tolist() == own.tolist() and sides[at == i].tolist() == own_sides.tolist()
