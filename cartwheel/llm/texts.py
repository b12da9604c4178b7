"""Texts of Arrow batches as byte arrays: spans of words or lines, and their hashes.

A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Bytes of text that are worked on at once; a longer text is still taken whole.
SLICE_BYTES = 1 << 20
HASH_BLOCK = 1 << 17

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII letters and digits, and every byte of a character beyond ASCII.
IS_ALNUM = np.zeros(256, bool)
IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: First bytes of characters, for counting code points.
IS_FIRST = (np.arange(256) & 0xC0) != 0x80
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64."""
    out = np.full(n, base & _M64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POW, _INV = powers(_BASE, HASH_BLOCK + 1), powers(pow(_BASE, -1, 1 << 64), HASH_BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each value's bits over all 64, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_term(data: np.ndarray, place: int) -> np.ndarray:
    """What bytes at a place of their spans add to the sums that `Texts.hashes` mixes."""
    return _BYTE[data] * _POW[place]


@dataclass(frozen=True)
class Texts:
    """Some rows' texts: their UTF-8 bytes end to end, and where each row begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each longest run of bytes for which `inside` holds."""
        m, n = inside[self.data], len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        first, last = m.copy(), m.copy()
        first[1:] &= ~m[:-1] | edge[1:n]
        last[:-1] &= ~m[1:] | edge[1:n]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Start, end and row of each \n-separated line, empty ones included."""
        breaks = np.flatnonzero(self.data == 10)
        at = np.searchsorted(self.offsets, breaks, "right") - 1
        rows = np.concatenate([np.arange(len(self)), at])
        starts, ends = np.concatenate([self.offsets[:-1], breaks + 1]), np.concatenate([breaks, self.offsets[1:]])
        order = np.lexsort((starts, rows))
        return starts[order], ends[np.lexsort((ends, np.concatenate([at, np.arange(len(self))])))], rows[order]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
        out, i = np.zeros(len(starts), np.uint64), 0
        while i < len(starts):
            at = int(starts[i])
            j = int(np.searchsorted(ends, at + HASH_BLOCK, "right"))
            if j > i:
                part = _BYTE[self.data[at : int(ends[j - 1])]]
                total = np.concatenate([[np.uint64(0)], np.cumsum(part * _POW[: len(part)], dtype=np.uint64)])
                out[i:j] = (total[ends[i:j] - at] - total[starts[i:j] - at]) * _INV[starts[i:j] - at]
            else:
                j, value = i + 1, 0
                for k in range(at, int(ends[i]), HASH_BLOCK):
                    part = _BYTE[self.data[k : min(k + HASH_BLOCK, int(ends[i]))]]
                    value += int((part * _POW[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, k - at, 1 << 64)
                out[i] = value & _M64
            i = j
        return mix(out)


class HashIndex:
    """Finds 64-bit hashes among distinct, sorted ones. A slot for each start of so many bits points to the first that has it."""

    def __init__(self, hashes: np.ndarray, bits: int) -> None:
        self.hashes, self.shift = np.append(hashes, np.uint64(_M64)), np.uint64(64 - bits)
        self.slots = np.full(1 << bits, -1, np.int32)
        self.slots[(hashes >> self.shift)[::-1]] = np.arange(len(hashes))[::-1]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are there, and their places."""
        at = self.slots[wanted >> self.shift]
        maybe = np.flatnonzero(at >= 0)
        at, wanted = at[maybe], wanted[maybe]
        late = np.flatnonzero(self.hashes[at] < wanted)
        while len(late):
            at[late] += 1
            late = late[self.hashes[at[late]] < wanted[late]]
        hit = (self.hashes[at] == wanted) & (at < len(self.hashes) - 1)
        return maybe[hit], at[hit]


def count_before(flags: np.ndarray) -> np.ndarray:
    """How many of the flags are set before each place, the end included."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def draw_rows(df: DataFrame, most: int, *key: str) -> DataFrame:
    """About `most` rows, never more, or all if there are fewer; a hash of the key columns chooses them."""
    drawn = F.pmod(F.xxhash64(*key), F.lit(1 << 40))
    share = min(1.0, 1.2 * most / max(1, df.count()))
    return df.filter(drawn < int(share * (1 << 40))).orderBy(drawn, *key).limit(most)


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about `most` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, i = np.cumsum(sizes), 0
    while i < len(sizes):
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(i, j - i)
        i = j


def with_text_columns(
    df: DataFrame,
    fields: Sequence[StructField],
    function: Callable[..., Sequence],
    *,
    carry: Sequence[str],
    text: str = "text",
    beside: Sequence[str] = (),
    most: int = SLICE_BYTES,
) -> DataFrame:
    """The columns `carry` of df and, for each row, new columns made from its text.

    `function` gets the texts of some rows, and their columns `beside`, and
    returns one array per field. Rows come in runs of about `most` bytes of text.
    A carried column with the name of a new one gives way to it.
    """
    new = {f.name.lower() for f in fields}
    carry = [c for c in carry if c.lower() not in new]
    schema = StructType([*(df.schema[c] for c in carry), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, text, most):
                made = function(*(part.column(c) for c in (text, *beside)))
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                columns = [*(part.column(c) for c in carry), *made]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)

    return df.select(*dict.fromkeys([*carry, text, *beside])).mapInArrow(run, schema)
