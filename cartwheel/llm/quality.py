"""Quality of documents from their lines, by a linear-chain conditional random field.

Each line is good or bad. Its own features, those of the lines beside it and the
labels next to it decide which; a text's quality is the share of its characters
that lie in good lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cartwheel.llm.repetition import repeated
from cartwheel.llm.texts import IS_FIRST, IS_SPACE, count_before, mix, texts_of, with_text_columns

#: Labelled documents that the model is fitted on at most, and the longest text among them, in characters.
TRAIN_DOCS = 4_000
TRAIN_CHARS = 20_000

_CODES = np.arange(256)
#: Kinds of bytes whose share of a line is a feature.
KINDS = {
    "symbol": np.isin(_CODES, np.frombuffer(b"#*$%&|<>{}[]\\^~=+@_", np.uint8)),
    "shout": _CODES == ord("!"),
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "lower": ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, np.frombuffer(b".,;:?", np.uint8)),
}


@dataclass(frozen=True)
class Lines:
    """The lines with a word of some texts: their rows, lengths and features."""

    n_rows: int
    rows: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def lines_of(column: pa.Array) -> Lines:
    texts = texts_of(column)
    start, end, row = texts.lines()
    full = count_before(~IS_SPACE[texts.data])
    has = full[end] > full[start]
    start, end, row = start[has], end[has], row[has]
    first = count_before(IS_FIRST[texts.data])
    chars = first[end] - first[start]
    seen = np.maximum(full[end] - full[start], 1)
    shares = [(c[end] - c[start]) / seen for c in (count_before(k[texts.data]) for k in KINDS.values())]

    a, b, _ = texts.spans(~IS_SPACE)
    line = np.searchsorted(start, a, "right") - 1
    n_words = np.bincount(line, minlength=len(start))
    words = texts.hashes(a, b)
    again = np.bincount(line, repeated(mix(words ^ mix(line.astype(np.uint64))), with_first=False), len(start)) / np.maximum(n_words, 1)
    echo = np.append(False, (words[1:] == words[:-1]) & (line[1:] == line[:-1])) if len(words) else np.zeros(0, bool)
    echo = np.bincount(line, echo, len(start)) / np.maximum(n_words, 1)
    lone = np.bincount(line, (b - a) == 1, len(start)) / np.maximum(n_words, 1)
    own = np.column_stack(
        [*shares, *(np.minimum(1, 10 * s) for s in shares), again, echo, np.minimum(1, 4 * echo), lone, np.log1p(chars) / 8, np.minimum(1, seen / np.maximum(n_words, 1) / 12)]
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = row[1:] == row[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return Lines(len(texts), row, chars, np.hstack([own, before, after, np.ones((len(own), 1))]))


@dataclass
class ChainModel:
    """Log-odds of a good line, from `weights` of its features and from `steps`, the scores of label pairs."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def messages(self, rows: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward log-odds with a line's own score, and backward ones without it.

        All texts are worked through side by side, a line of each at a time.
        """
        begin = np.flatnonzero(np.diff(rows, prepend=-1))
        size = np.diff(np.append(begin, len(rows)))
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        (t00, t01), (t10, t11) = self.steps
        forward, backward = scores.copy(), np.zeros(len(rows))
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        for t, n in enumerate(active[1:], 1):
            at = begin[:n] + t
            x = forward[at - 1]
            forward[at] += np.logaddexp(x + t11, t01) - np.logaddexp(x + t10, t00)
        last = begin + size - 1
        for t, n in enumerate(active[1:], 1):
            at = last[:n] - t
            x = backward[at + 1] + scores[at + 1]
            backward[at] = np.logaddexp(x + t11, t10) - np.logaddexp(x + t01, t00)
        return forward, backward

    def good(self, lines: Lines) -> np.ndarray:
        """Each line's marginal chance of being good."""
        forward, backward = self.messages(lines.rows, lines.features @ self.weights)
        return sigmoid(forward + backward)

    def share(self, lines: Lines) -> np.ndarray:
        """Each text's share of good characters; 0 without a word."""
        good = np.bincount(lines.rows, lines.chars * self.good(lines), lines.n_rows)
        return good / np.maximum(np.bincount(lines.rows, lines.chars, lines.n_rows), 1)

    def score(self, lines: Lines) -> np.ndarray:
        return sigmoid(self.slope * self.share(lines) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def ascend(start: np.ndarray, slope_at, rounds: int, rate: float) -> np.ndarray:
    """Gradient ascent with steps scaled to each parameter's recent slopes."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        g = slope_at(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * mean / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x


def fit_chain(lines: Lines, quality: np.ndarray, *, rounds: int = 150, passes: int = 3, penalty: float = 1e-3) -> ChainModel:
    """Fits the model to texts labelled 1 (good) or 0.

    Lines start with their text's label. After each pass, lines of a bad text that
    look good are relabelled, except for its worst one, as bad texts have good lines too.
    """
    x, n = lines.features, max(1, len(lines.rows))
    label = quality[lines.rows].astype(float)
    follows = np.flatnonzero(lines.rows[1:] == lines.rows[:-1])
    model = ChainModel(np.zeros(x.shape[1]), np.zeros((2, 2)))

    def slope_at(p: np.ndarray) -> np.ndarray:
        trial = ChainModel(p[4:], p[:4].reshape(2, 2))
        scores = x @ trial.weights
        forward, backward = trial.messages(lines.rows, scores)
        a, b = forward[follows], (backward + scores)[follows + 1]
        joint = np.stack([np.zeros_like(a), b, a, a + b]) + p[:4, None]
        joint = np.exp(joint - joint.max(0, initial=-np.inf))
        expected = (joint / joint.sum(0)).sum(1)
        pairs = (2 * label[follows] + label[follows + 1]).astype(int)
        steps = np.bincount(pairs, minlength=4) - expected
        return np.concatenate([steps, x.T @ (label - sigmoid(forward + backward))]) / n - penalty * p

    for _ in range(passes):
        p = ascend(np.concatenate([model.steps.ravel(), model.weights]), slope_at, rounds, 0.1)
        model = ChainModel(p[4:], p[:4].reshape(2, 2))
        good = model.good(lines)
        worst = np.full(lines.n_rows, np.inf)
        np.minimum.at(worst, lines.rows, good)
        label = np.where(quality[lines.rows] == 1, 1.0, (good > 0.5) & (good > worst[lines.rows]))
    share = model.share(lines)
    model.slope, model.shift = ascend(
        np.array([1.0, 0.0]), lambda p: np.array([((e := quality - sigmoid(p[0] * share + p[1])) * share).mean(), e.mean()]) - 1e-5 * p, 2_000, 0.1
    )
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, text: str = "text", train_docs: int = TRAIN_DOCS, train_chars: int = TRAIN_CHARS
) -> ChainModel:
    """Fits the model to at most train_docs labelled texts of at most train_chars characters.

    They are drawn by a hash of doc_id. Labels without an id or a quality are left
    out, and so are null texts. Without any labelled text, every score is 0.5.
    """
    drawn = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter("doc_id is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(train_docs)
    )
    own = docs.select("doc_id", F.col(text).alias("text")).filter(F.length("text") <= train_chars)
    rows = sorted(own.join(drawn, "doc_id").select("doc_id", "quality", "text").collect(), key=lambda r: (r.doc_id, r.quality, r.text))
    lines = lines_of(pa.array([r.text for r in rows], pa.large_string()))
    if not rows:
        return ChainModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), 0.0, 0.0)
    return fit_chain(lines, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: ChainModel, *, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns `carry` and `score`, each whole text's chance of being good.

    Null, empty and blank texts get the score of a text that is bad throughout.
    Rows are scored one by one. An earlier column `score` is replaced.
    """
    field = StructField("score", DoubleType())
    return with_text_columns(docs, [field], lambda column: [model.score(lines_of(column))], carry=carry, text=text)
