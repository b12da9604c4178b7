"""A small causal self-attention model over subword pieces, in numpy."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np

#: Tokens scored in one window; each looks back on those before it in its window and on the whole window before.
WINDOW = 16
#: Windows in a row whose keys and values are worked out once, and such runs worked on at once.
RUN = 16
BATCH = 16
#: Numbers that stand for a token, and the length of a step in learning.
WIDTH = 16
RATE = 0.1
#: What scores are multiplied by before one is added and the sum raised to the power of 64.
SMALL = np.float32(1 / 64)
#: Added to what a token looks at: nothing for itself and what came before, enough to hide what comes after.
FAR = np.float32(-1e4)
HIDDEN = np.where(np.arange(2 * WINDOW)[None, :] <= np.arange(WINDOW)[:, None] + WINDOW, 0, FAR).astype(np.float32)


def soft_weights(x: np.ndarray) -> np.ndarray:
    """Positive weights that rise with a score, (1 + score/64) ** 64 in place of exp(score). Takes x = 1 + score/64 and changes it.

    They stay large enough for products of them not to slow the processor as
    denormal numbers do, and small enough to be added up.
    """
    if x.size and (x.min() < 0.5 or x.max() > 3.5):
        x.clip(0.5, 3.5, out=x)
    for _ in range(6):
        np.multiply(x, x, out=x)
    return x


def row_sums(x: np.ndarray) -> np.ndarray:
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)


def add_up(rows: np.ndarray, values: np.ndarray, at: np.ndarray | None = None, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, all below 65,536, which sort faster as short numbers, and the sum of the values of each.

    With `at` and `times`, row i has values[at[i]] * times[i]. Adds the values two by
    two, as complex numbers, which takes half as many steps.
    """
    short = rows.astype(np.uint16)
    order = np.argsort(short, kind="stable")
    short = short[order]
    first = np.flatnonzero(np.append(True, short[1:] != short[:-1])[: len(short)])
    values = values.take(order if at is None else at[order], 0)
    if times is not None:
        values *= times[order][:, None]
    return short[first].astype(np.int64), np.add.reduceat(values.view(np.complex64), first, 0).view(np.float32) if len(first) else values


@cache
def consecutive(**sizes: int) -> dict[str, slice]:
    ends = np.cumsum([*sizes.values()]).tolist()
    return {k: slice(end - n, end) for (k, n), end in zip(sizes.items(), ends)}


def with_last(x: np.ndarray) -> np.ndarray:
    """Runs of windows (run, 1 + RUN, WINDOW, n) as a view that has each window after the one before it."""
    runs, n, size, width = x.shape
    return np.lib.stride_tricks.as_strided(x, (runs, n - 1, 2 * size, width), x.strides)


def with_last_turned(x: np.ndarray) -> np.ndarray:
    """The same with each token as a column, which makes products with it faster than turning the view would."""
    runs, n, size, width = x.shape
    x = np.ascontiguousarray(x.reshape(runs, n * size, width).transpose(0, 2, 1))
    run, line, token = x.strides
    return np.lib.stride_tricks.as_strided(x, (runs, n - 1, width, 2 * size), (run, size * token, line, token))


def by_run(x: np.ndarray) -> np.ndarray:
    """All windows of a run end to end: products of one run at a time stay in the processor's cache."""
    return x.reshape(len(x), -1, x.shape[-1])


def summed_product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x.T @ y over the tokens of all runs."""
    return np.matmul(x.transpose(0, 2, 1), y).sum(0)


def fold(x: np.ndarray, out: np.ndarray) -> None:
    """Adds up what such a view's two halves hold for the same tokens."""
    out[:, 0] = x[:, 0, :WINDOW]
    np.add(x[:, :-1, WINDOW:], x[:, 1:, :WINDOW], out=out[:, 1:-1])
    out[:, -1] = x[:, -1, WINDOW:]


@dataclass(frozen=True)
class Choices:
    """Two-way choices that lead from each class to each of its tokens, with short ways to frequent ones.

    Token t takes the choices first[t] to first[t + 1] of `node`, each to its `side`, -1 or 1.
    `odds` has each node's log-odds of side 1 by the tokens' counts.
    """

    first: np.ndarray
    node: np.ndarray
    side: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, classes: np.ndarray, counts: np.ndarray) -> Choices:
        n = len(classes)
        parent, side, odds = np.full(2 * n, -1), np.zeros(2 * n, np.float32), []
        order = np.argsort(classes, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1):
            heap = [(float(counts[t]), int(t)) for t in members]
            heapq.heapify(heap)
            while len(heap) > 1:
                (few, a), (many, b) = heapq.heappop(heap), heapq.heappop(heap)
                parent[[a, b]], side[[a, b]] = len(odds), (-1, 1)
                heapq.heappush(heap, (few + many, n + len(odds)))
                odds.append(np.log(many / few))
        token, at, found = np.arange(n), np.arange(n), []
        while len(token):
            up = parent[at] >= 0
            token, at = token[up], at[up]
            found.append((token, parent[at], side[at]))
            at = n + parent[at]
        token, node, side = map(np.concatenate, zip(*found))
        order = np.argsort(token, kind="stable")
        return cls(np.append(0, np.cumsum(np.bincount(token, minlength=n))), node[order], side[order], np.array(odds, np.float32))

    def ways(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The choices that lead to each of the tokens: its place among them, node and side.

        First come the first choices of all tokens that have any, those with most
        choices in front, then their second ones in the same order, and so on.
        """
        begin = self.first[tokens]
        n = self.first[tokens + 1] - begin
        order = np.argsort(-n.astype(np.int16), kind="stable")
        begin, many = begin[order], (len(n) - np.cumsum(np.bincount(n))[:-1]).tolist()
        if not many:
            return order[:0], self.node[:0], self.side[:0]
        at = np.concatenate([begin[:k] + i for i, k in enumerate(many)])
        return np.concatenate([order[:k] for k in many]), self.node[at], self.side[at]


@dataclass
class AttentionModel:
    """Chances of the next token, given the tokens before it: of its class, then of the token within the class.

    The log-odds of classes are those of class pairs, and the log-odds of tokens
    within a class those of their counts, both over the whole corpus. To both
    comes what one attention head makes of the tokens before. `weights` has a row
    for each token, line of the query, key and value maps, class and two-way
    choice, and some for how much each place in a window looks at each other; `squares` says how far each row has been moved.
    Token 0 stands before every text and is alone in class 0.
    """

    pairs: np.ndarray
    classes: np.ndarray
    choices: Choices
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def start(cls, pair_counts: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> AttentionModel:
        chance = (pair_counts + 0.1) / (pair_counts + 0.1).sum(1, keepdims=True)
        choices = Choices.of(classes, counts + 1)
        moving, places = len(classes) + 3 * WIDTH, 2 * WINDOW * WINDOW // WIDTH
        weights = np.zeros((moving + places + len(chance) + len(choices.odds), WIDTH), np.float32)
        weights[:moving] = np.random.default_rng(3).normal(0, 0.25, (moving, WIDTH))
        return cls(np.log(chance).astype(np.float32), classes, choices, weights, np.ones(len(weights), np.float32))

    def parts(self) -> dict[str, slice]:
        """Which rows of the weights are whose."""
        places = 2 * WINDOW * WINDOW // WIDTH
        return consecutive(embed=len(self.classes), query=WIDTH, key=WIDTH, value=WIDTH, place=places, out=len(self.pairs), node=len(self.choices.odds))

    def maps(self) -> np.ndarray:
        """The query, key and value maps side by side."""
        p = self.parts()
        return np.hstack([self.weights[p["query"]] * np.float32(WIDTH**-0.5), self.weights[p["key"]], self.weights[p["value"]]])

    def attend(self, mapped: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much each token looks at each of those before it, and the mix of their values."""
        query, key, value = (mapped[..., i * WIDTH : (i + 1) * WIDTH] for i in range(3))
        looks = np.matmul(query[:, 1:], with_last_turned(key))
        looks += self.weights[self.parts()["place"]].reshape(WINDOW, 2 * WINDOW) + HIDDEN
        looks[first, :, :WINDOW] = FAR
        looks *= SMALL
        looks += np.float32(1)
        looks /= row_sums(soft_weights(looks))
        return looks, np.matmul(looks, with_last(value))

    def follow(self, mixed: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Weights of the classes that may follow the tokens `last`, given what is mixed from those before."""
        out = np.matmul(by_run(mixed), (self.weights[self.parts()["out"]] * SMALL).T.copy())
        out += (self.pairs * SMALL + np.float32(1)).take(self.classes.take(last.reshape(len(last), -1)), 0)
        return soft_weights(out)

    def log_probs(self, texts: Windows) -> np.ndarray:
        """Natural log of the chance of each token of `texts.after`."""
        p = {k: self.weights[rows] for k, rows in self.parts().items()}
        mapped, out = p["embed"] @ self.maps(), np.empty(texts.after.shape, np.float32)
        for i in range(0, len(out), BATCH):
            tokens, then = texts.own[i : i + BATCH], texts.after[i : i + BATCH].ravel()
            mixed = self.attend(mapped.take(tokens, 0), texts.first[i : i + BATCH])[1]
            mixed += p["embed"].take(tokens[:, 1:], 0)
            follow, mixed = self.follow(mixed, tokens[:, 1:]).reshape(len(then), -1), mixed.reshape(-1, WIDTH)
            right = follow[np.arange(len(then)), self.classes.take(then)]
            at, node, side = self.choices.ways(then)
            odds = side * (np.einsum("ij,ij->i", mixed.take(at, 0), p["node"].take(node, 0)) + self.choices.odds[node])
            within = np.bincount(at, np.log1p(np.exp(-np.maximum(odds, -80))), len(then))
            out[i : i + BATCH] = (np.log(np.maximum(right, 1e-30) / row_sums(follow)[:, 0]) - within).reshape(-1, RUN, WINDOW)
        return out

    def slopes(self, texts: Windows) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """How the log-probability of the real tokens changes with the rows of each part: (rows, slopes)."""
        p = {k: self.weights[rows] for k, rows in self.parts().items()}
        tokens, then, real = texts.own, texts.after.ravel(), texts.real.ravel()
        seen, maps = p["embed"].take(tokens, 0), self.maps()
        mapped = np.matmul(by_run(seen), maps).reshape(*tokens.shape, 3 * WIDTH)
        query, key, value = (mapped[..., i * WIDTH : (i + 1) * WIDTH] for i in range(3))
        looks, values = self.attend(mapped, texts.first)
        mixed = values + seen[:, 1:]

        error = self.follow(mixed, tokens[:, 1:])
        error *= texts.real.reshape(len(tokens), -1, 1) / -row_sums(error)
        error.ravel()[np.arange(0, error.size, error.shape[-1]) + self.classes.take(then)] += real
        to_mixed = np.matmul(error, p["out"]).reshape(-1, WIDTH)
        at, node, side = self.choices.ways(np.where(real, then, 0))
        # The token with most choices comes first among those with a first choice, a second one, and so on.
        nth = [*np.flatnonzero(at == at[:1]).tolist(), len(at)]
        one = at[: nth[min(1, len(nth) - 1)]]
        context, chosen = mixed.reshape(-1, WIDTH).take(one, 0), p["node"].take(node, 0)
        odds, slope = self.choices.odds[node], np.zeros_like(context)
        for start, end in zip(nth, nth[1:]):
            odds[start:end] += np.einsum("ij,ij->i", context[: end - start], chosen[start:end])
        miss = side / (1 + np.exp(np.minimum(side * odds, 80)))
        chosen *= miss[:, None]
        for start, end in zip(nth, nth[1:]):
            slope[: end - start] += chosen[start:end]
        to_mixed[one] += slope

        by_window = to_mixed.reshape(values.shape)
        to_looks = np.matmul(by_window, with_last_turned(value))
        to_looks -= row_sums(by_window * values)
        to_looks *= looks
        to_mapped = np.empty_like(mapped)
        to_mapped[:, 0, :, :WIDTH] = 0
        np.matmul(to_looks, with_last(key), out=to_mapped[:, 1:, :, :WIDTH])
        to_both = np.empty((*looks.shape[:2], 2 * WINDOW, 2 * WIDTH), np.float32)
        np.matmul(to_looks.transpose(0, 1, 3, 2), query[:, 1:], out=to_both[..., :WIDTH])
        np.matmul(looks.transpose(0, 1, 3, 2), by_window, out=to_both[..., WIDTH:])
        fold(to_both, to_mapped[..., WIDTH:])
        to_seen = np.matmul(by_run(to_mapped), maps.T.copy()).reshape(seen.shape)
        to_seen[:, 1:] += by_window
        to_maps, lines = summed_product(by_run(seen), by_run(to_mapped)), np.arange(WIDTH)
        return {
            "embed": add_up(tokens.ravel(), to_seen.reshape(-1, WIDTH)),
            "query": (lines, to_maps[:, :WIDTH] * np.float32(WIDTH**-0.5)),
            "key": (lines, to_maps[:, WIDTH : 2 * WIDTH]),
            "value": (lines, to_maps[:, 2 * WIDTH :]),
            "place": (np.arange(len(p["place"])), to_looks.sum((0, 1)).reshape(-1, WIDTH)),
            "out": (np.arange(len(self.pairs)), summed_product(by_run(mixed), error).T),
            "node": add_up(node, mixed.reshape(-1, WIDTH), at, miss),
        }

    def learn(self, texts: Windows) -> None:
        """Gradient ascent over all the windows once, in a random order of runs. Rows that have moved much take smaller steps."""
        order, parts = np.random.default_rng(5).permutation(len(texts.own)), self.parts()
        for i in range(0, len(order), BATCH):
            found = self.slopes(texts.pick(order[i : i + BATCH]))
            rows = np.concatenate([rows + parts[k].start for k, (rows, _) in found.items()])
            slope = np.concatenate([slope for _, slope in found.values()])
            squares = self.squares[rows] + np.einsum("ij,ij->i", slope, slope) / np.float32(WIDTH)
            self.squares[rows] = squares
            slope *= (np.float32(RATE) / np.sqrt(squares))[:, None]
            self.weights[rows] += slope


@dataclass(frozen=True)
class Windows:
    """Texts' tokens as runs of windows that have each token once in `after`: (run, window, token).

    `own` are the tokens before those of `after`, with one more window at the start
    of each run: the last of the run before. `first` marks windows that begin a
    text, and `real` tells tokens from the filling at a text's end.
    """

    own: np.ndarray
    after: np.ndarray
    real: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, sizes: np.ndarray) -> Windows:
        blocks = -(-sizes // WINDOW)
        start = np.append(0, np.cumsum(blocks))
        runs = -(-start[-1] // RUN)
        place = np.repeat(start[:-1] * WINDOW - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(len(tokens))
        after = np.zeros(runs * RUN * WINDOW, tokens.dtype)
        real, first = np.zeros(len(after), bool), np.zeros(runs * RUN, bool)
        after[place], real[place], first[start[:-1][blocks > 0]] = tokens, True, True
        own = np.append(np.zeros(WINDOW + 1, after.dtype), after)[:-1].reshape(-1, WINDOW)
        own[1:][first, 0] = 0
        own = own[np.arange(runs)[:, None] * RUN + np.arange(RUN + 1)]
        return cls(own, after.reshape(-1, RUN, WINDOW), real.reshape(-1, RUN, WINDOW), first.reshape(-1, RUN))

    def pick(self, runs: np.ndarray) -> Windows:
        return Windows(self.own[runs], self.after[runs], self.real[runs], self.first[runs])
