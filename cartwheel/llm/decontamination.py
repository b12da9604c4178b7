"""Finds documents that hold benchmark items, by greedy string tiling.

Tiles are runs of words that a document and an item share. The longest are laid
first and never overlap, so an item is found even when its sentences come in
another order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cartwheel.llm.texts import IS_ALNUM, LOWER, Texts, mix, powers, slices, texts_of
from cartwheel.sources.sinks import checkpoint_root

#: Shortest tile, in words. Shorter items are looked for as a whole.
MIN_TILE = 5
MIN_COVERAGE = 0.7
#: Words of benchmark text that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000
#: Pairs of equal seeds that are held at once.
PAIRS = 1 << 21
_STEP = powers(0xD1342543DE82EF95, MIN_TILE)
_FILTER_BITS = 22


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the words: runs of letters and digits, A-Z lower-cased."""
    texts = texts_of(column)
    texts = Texts(LOWER[texts.data], texts.offsets)
    starts, ends, rows = texts.spans(IS_ALNUM)
    return texts.hashes(starts, ends), rows


def seeds_of(words: np.ndarray, rows: np.ndarray, length: int = MIN_TILE) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of each run of `length` words within a row, and where they begin."""
    places = max(0, len(words) - length + 1)
    rolled = np.zeros(places, np.uint64)
    for k in range(length):
        rolled += words[k : k + places] * _STEP[k]
    at = np.flatnonzero(rows[:places] == rows[length - 1 :]) if places else np.zeros(0, np.int64)
    return mix(rolled[at] + np.uint64(length)), at


@dataclass(frozen=True)
class Items:
    """Benchmark items of one block: their words end to end, and their seeds in order of hash."""

    ids: list[int | None]
    first: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    at: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Items:
        words, rows = words_of(pa.array(texts, pa.large_string()))
        first = np.searchsorted(rows, np.arange(len(ids) + 1))
        size = np.diff(first)
        found = [seeds_of(words, rows)]
        for length in range(1, MIN_TILE):
            seeds, at = seeds_of(words, rows, length)
            short = size[rows[at]] == length
            found.append((seeds[short], at[short]))
        seeds, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(seeds, kind="stable")
        mask = np.zeros(1 << _FILTER_BITS, bool)
        mask[seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(ids, first, words, seeds[order], at[order], mask)

    def item_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, "right") - 1

    def matches(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of seeds that texts and items share: where they begin in both, and how many seeds they have.

        Pairs of equal seeds are made a share at a time and at once merged into runs,
        so that a text that repeats itself doesn't fill the memory with them.
        """
        size, found = np.diff(self.first), []
        for length in [x for x in range(1, MIN_TILE) if (size == x).any()] + [MIN_TILE]:
            seeds, at = seeds_of(words, rows, length)
            maybe = self.filter[seeds >> np.uint64(64 - _FILTER_BITS)]
            seeds, at = seeds[maybe], at[maybe]
            low = np.searchsorted(self.seeds, seeds, "left")
            n = np.searchsorted(self.seeds, seeds, "right") - low
            low, at, n = low[n > 0], at[n > 0], n[n > 0]
            ends, i = np.cumsum(n), 0
            while i < len(at):
                j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + PAIRS, "right")))
                k = n[i:j]
                there = self.at[np.repeat(low[i:j] - np.cumsum(k) + k, k) + np.arange(k.sum())]
                found.append(self.merge(rows, np.repeat(at[i:j], k), there, np.ones(len(there), np.int64)))
                i = j
        return self.merge(rows, *map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3

    def merge(self, rows: np.ndarray, here: np.ndarray, there: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Joins runs of seeds that follow each other on both sides, within a text and an item."""
        order = np.lexsort((here, here - there))
        here, there, size = here[order], there[order], size[order]
        apart = (np.diff(here - there) != 0) | (here[1:] != here[:-1] + size[:-1])
        apart |= (np.diff(rows[here]) != 0) | (np.diff(self.item_at(there)) != 0)
        first = np.append(0, np.flatnonzero(apart) + 1)
        return here[first], there[first], np.add.reduceat(size, first)


def tile(here: np.ndarray, there: np.ndarray, seeds: np.ndarray, least: int, size: int) -> int:
    """Words of an item of `size` words that tiles cover, given where runs of seeds of `least` words begin, and their numbers.

    The longest match is marked first; what is left of the others is cut to the
    places that are still free on both sides, and counts if it's long enough.
    """
    by_length: dict[int, list[tuple[int, int]]] = {}
    for x, y, n in zip(here.tolist(), there.tolist(), seeds.tolist()):
        by_length.setdefault(n + least - 1, []).append((x, y))
    used_here: set[int] = set()
    used_there: set[int] = set()
    length = max(by_length)
    while length >= least:
        for x, y in sorted(by_length.pop(length, ())):
            if len(used_there) == size:
                return size
            free = [i for i in range(length) if x + i not in used_here and y + i not in used_there]
            if len(free) == length:
                used_here.update(range(x, x + length))
                used_there.update(range(y, y + length))
                continue
            start = 0
            for k in range(1, len(free) + 1):
                if k == len(free) or free[k] != free[k - 1] + 1:
                    if (run := k - start) >= least:
                        by_length.setdefault(run, []).append((x + free[start], y + free[start]))
                    start = k
        length = max((k for k in by_length if k <= length), default=0)
    return len(used_there)


def item_blocks(spark: SparkSession, benchmark: DataFrame, block_words: int) -> Iterator[Items]:
    """The benchmark's items in blocks of about block_words words, each of them small enough to broadcast."""
    ids, texts, words = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        words += len((row[1] or "").split())
        if words >= block_words:
            yield Items.of(ids, texts)
            ids, texts, words = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_coverage: float = MIN_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """docs with `leaks`: the benchmark items that each text holds, as (item_id, coverage).

    Coverage is the share of an item's words that lie in tiles of five words or
    more shared with the text; items of fewer words must occur as a whole. Items
    with min_coverage or more are listed in order of item_id, each row once.
    Texts are read once for each block of the benchmark; executors hold one block at
    a time, and what each block finds is written before the next is sent. Null texts and items,
    and those without a word, match nothing. An earlier column `leaks` is replaced.
    """
    spark = docs.sparkSession
    leak = StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType())])
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(ArrayType(leak)))
    earlier = None
    for block in item_blocks(spark, benchmark, block_words):
        if earlier:
            checkpoint_root(spark)
            out = out.checkpoint()
            earlier.destroy()
        earlier = spark.sparkContext.broadcast(block)
        out = out.mapInArrow(_search(earlier, min_coverage), out.schema)
    return out


def _search(shared, min_coverage: float):
    def leaks(words: np.ndarray, rows: np.ndarray, n: int) -> list[list[dict]]:
        items, found = shared.value, [[] for _ in range(n)]
        here, there, seeds = items.matches(words, rows)
        item = items.item_at(there)
        order = np.lexsort((item, rows[here]))
        here, there, seeds, item = here[order], there[order], seeds[order], item[order]
        cut = np.flatnonzero((np.diff(rows[here]) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip([0, *cut], [*cut, len(here)]) if len(here) else ():
            k = int(item[a])
            size = int(items.first[k + 1] - items.first[k])
            least = min(MIN_TILE, size)
            if seeds[a:b].sum() + (b - a) * (least - 1) < min_coverage * size:  # they can't cover enough words
                continue
            coverage = tile(here[a:b], there[a:b], seeds[a:b], least, size) / size
            if coverage >= min_coverage:
                found[rows[here[a]]].append({"item_id": items.ids[k], "coverage": coverage})
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, rows = words_of(part.column("text"))
                both = [a + b for a, b in zip(part.column("leaks").to_pylist(), leaks(words, rows, len(part)))]
                both = [sorted(x, key=lambda y: (y["item_id"] is None, y["item_id"] or 0)) for x in both]
                i = part.schema.get_field_index("leaks")
                yield part.set_column(i, part.schema.field(i), pa.array(both, part.schema.field(i).type))

    return run
