"""Draws several different ways to split each text into SentencePiece pieces, without replacement.

Splits are the paths through the lattice of a text's pieces. Every path gets a
perturbed score, its log-probability plus Gumbel noise, and the k paths with the
highest ones are a sample without replacement. They are found by best-first
search: the best score below a branch is drawn before the branch is followed, so
that only k paths are ever written out.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from cartwheel.llm.pieces import Chunks, Lattice, Vocabulary
from cartwheel.llm.texts import mix, texts_of, with_text_columns

MODEL_NAME = "piece_bpe_32k.model"
#: Branches with a log-probability below this (2 ** -53) have no weight at double precision.
FAINT = -36.7
#: Text that shares one lattice, in bytes.
SHARED_BYTES = 4 << 20

SPLIT = StructType(
    [StructField("ids", ArrayType(IntegerType())), StructField("log_prob", DoubleType()), StructField("log_inclusion", DoubleType())]
)


def default_model_file() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def uniform(seeds: np.ndarray, counter: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on seed and counter alone."""
    drawn = mix(seeds + np.uint64((counter * 0xD1342543DE82EF95) % (1 << 64)))
    return ((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def draw_paths(lattice: Lattice, begin: np.ndarray, stop: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A path through each chunk, by chance: its edges end to end, and where each chunk's begin."""
    here, active, taken, owners, step = begin, np.arange(len(begin)), [], [], 0
    size = np.zeros(len(begin), np.int64)
    while len(active):
        edge, rest = lattice.first[here], uniform(seeds[active], step)
        last = lattice.first[here + 1] - 1
        open_ = np.flatnonzero((rest > lattice.chance[edge]) & (edge < last))
        while len(open_):  # on to the place's next edge
            rest[open_] -= lattice.chance[edge[open_]]
            edge[open_] += 1
            open_ = open_[(rest[open_] > lattice.chance[edge[open_]]) & (edge[open_] < last[open_])]
        taken.append(edge)
        owners.append(active)
        size[active] += 1
        here, step = lattice.end[edge], step + 1
        going = here < stop[active]
        active, here = active[going], here[going]
    first = np.append(0, np.cumsum(size))
    path = np.zeros(first[-1], np.int64)
    for k, (edge, owner) in enumerate(zip(taken, owners)):
        path[first[owner] + k] = edge
    return path, first


class Sampler:
    """Splits some texts that share a lattice."""

    def __init__(self, column: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, k: int) -> None:
        self.texts = texts_of(column)
        self.chunks = chunks = Chunks.of(self.texts)
        self.lattice = Lattice.of(chunks, vocabulary)
        self.seeds, self.k = seeds, k
        self.log = np.maximum(self.lattice.chance, 1e-300)
        np.log(self.log, out=self.log)
        self.stop = chunks.end[chunks.kind]
        self.row_chunk = np.searchsorted(chunks.row, np.arange(chunks.n_rows + 1))
        place = np.arange(len(chunks.kind)) - self.row_chunk[chunks.row]
        own = mix(seeds[chunks.row] + np.uint64(1)) + place.astype(np.uint64)
        self.draws = [draw_paths(self.lattice, chunks.start[chunks.kind], self.stop, mix(own + np.uint64(i << 40))) for i in range(k)]

    def splits(self, row: int) -> list[tuple[np.ndarray, float, float]]:
        """Up to k different paths of a text as (edges, log_prob, log_inclusion), the highest perturbed score first."""
        a, b = self.row_chunk[row], self.row_chunk[row + 1]
        noise = np.random.default_rng(int(self.seeds[row]))
        path, first = self.draws[0]
        bound = -np.log(-np.log(noise.random()))
        # A path, and after how many of its edges each chunk ends.
        found = [(path[first[a] : first[b]], first[a + 1 : b + 1] - first[a])]
        queue: list[tuple[float, int, int, tuple[int, ...], float]] = []
        self.branch(queue, 0, found[0][0], 0, 0.0, bound, noise)
        while queue and len(found) < self.k:
            bound, i, step, barred, before = heapq.heappop(queue)
            bound, (path, ends) = -bound, found[i]
            k = int(np.searchsorted(ends, step, "right"))
            at = self.lattice.end[path[step - 1]] if step > (ends[k - 1] if k else 0) else self.chunks.start[self.chunks.kind[a + k]]
            edge, left = self.draw_edge(at, barred, noise)
            if left > 1e-12:
                self.push(queue, i, step, (*barred, edge), before, left, bound, noise)
            tail = [edge]
            while (at := self.lattice.end[tail[-1]]) < self.stop[a + k]:
                tail.append(self.draw_edge(at, (), noise)[0])
            fresh, first = self.draws[len(found)]
            after = step + len(tail)
            ends = np.concatenate([ends[:k], [after], first[a + k + 2 : b + 1] - first[a + k + 1] + after])
            path = np.concatenate([path[:step], tail, fresh[first[a + k + 1] : first[b]]])
            found.append((path, ends))
            self.branch(queue, len(found) - 1, path, step + 1, before + self.log[edge], bound, noise)
        beyond = -queue[0][0] if queue else -np.inf
        out = []
        for path, _ in found:
            log_prob = float(self.log[path].sum())
            gap = log_prob - beyond
            out.append((path, log_prob, 0.0 if gap > 30 else gap if gap < -30 else float(np.log(-np.expm1(-np.exp(gap))))))
        return out

    def draw_edge(self, place: int, barred: tuple[int, ...], noise: np.random.Generator) -> tuple[int, float]:
        """One of a place's edges but for the barred ones, and the chance of those that then remain."""
        edges = [e for e in range(self.lattice.first[place], self.lattice.first[place + 1]) if e not in barred]
        chances = [self.lattice.chance[e] for e in edges]
        rest = noise.random() * sum(chances)
        for edge, chance in zip(edges, chances):
            rest -= chance
            if rest <= 0:
                break
        return edge, sum(chances) - chance if len(edges) > 1 else 0.0

    def branch(self, queue: list, i: int, path: np.ndarray, step: int, before: float, bound: float, noise: np.random.Generator) -> None:
        """Queues the best of what path i leaves aside from a step on, as far as it has weight."""
        part = path[step:]
        for size in (384, len(part)):
            logs = before + np.append(0, np.cumsum(self.log[part[:size]]))
            if logs[-1] < FAINT or size >= len(part):
                break
        left = 1 - self.lattice.chance[part[:size]]
        at = np.flatnonzero((logs[:-1] > FAINT) & (left > 1e-12))
        if len(at):
            best = perturbed(logs[at] + np.log(left[at]), bound, noise.random(len(at)))
            for j in np.argpartition(-best, min(self.k, len(best)) - 1)[: self.k].tolist():
                k = int(at[j])
                heapq.heappush(queue, (-float(best[j]), i, step + k, (int(part[k]),), float(logs[k])))

    @staticmethod
    def push(queue: list, i: int, step: int, barred: tuple[int, ...], before: float, left: float, bound: float, noise: np.random.Generator) -> None:
        """Queues the paths that leave path i at a step by other edges than the barred ones."""
        heapq.heappush(queue, (-float(perturbed(before + np.log(left), bound, noise.random())), i, step, barred, before))


def perturbed(weight, bound: float, drawn):
    """The highest perturbed score among paths of a summed log-probability, given that it is at most `bound`."""
    return weight - np.log(np.exp(weight - bound) - np.log(drawn))


def sample_splits(
    docs: DataFrame,
    model_file: str,
    *,
    carry: Sequence[str] = ("doc_id",),
    key: str = "doc_id",
    text: str = "text",
    k: int = 2,
) -> DataFrame:
    """The columns `carry`, `splits` and `exact`.

    `splits` lists up to k different splits of the whole text, drawn without
    replacement: the piece ids, the split's log-probability, and the log of its
    chance to be among the first k given the best score beyond them. A text with
    fewer splits gets them all. `exact` says that the first one decodes to the
    text. The noise depends on `key` and the seed alone, so a rerun draws the same
    splits; rows with equal keys and texts get equal ones, and null is a key of its
    own. Null and empty texts have one split, without pieces. Earlier columns
    `splits` and `exact` are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def run(column: pa.Array, keys: pa.Array) -> list[pa.Array]:
        words = vocabulary.value
        sampler = Sampler(column, keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), words, k)
        ids, log_prob, log_inclusion, sizes = [], [], [], []
        for row in range(len(column)):
            splits = sampler.splits(row)
            sizes.append(len(splits))
            for path, p, q in splits:
                ids.append(sampler.lattice.id[path])
                log_prob.append(p)
                log_inclusion.append(q)
        firsts = [ids[i] for i in np.append(0, np.cumsum(sizes))[:-1]]
        exact = words.spells(np.concatenate(firsts), np.append(0, np.cumsum([len(x) for x in firsts])), sampler.texts)
        offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
        found = pa.StructArray.from_arrays([lists, pa.array(log_prob, pa.float64()), pa.array(log_inclusion, pa.float64())], ["ids", "log_prob", "log_inclusion"])
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), found), pa.array(exact)]

    seeded = docs.withColumn("split_seed", F.xxhash64(F.col(key)))
    fields = [StructField("splits", ArrayType(SPLIT)), StructField("exact", BooleanType())]
    return with_text_columns(seeded, fields, run, carry=carry, text=text, beside=("split_seed",), most=SHARED_BYTES)
