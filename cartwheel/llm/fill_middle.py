"""Moves the middle of a text to its end, so that a model learns to fill gaps, and moves it back.

The text is cut twice and gets a mark before each part. Then neighbouring parts
change places within one byte array, by three reversals.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from cartwheel.llm.texts import IS_FIRST, count_before, texts_of, with_text_columns

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Of a hundred texts, how many are rearranged, and how many of those have the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def exchange(data: bytearray, start: int, border: int) -> None:
    """Lets the blocks from start to border and from border to the end change places."""
    view = np.frombuffer(data, np.uint8)
    for part in (view[start:border], view[border:], view[start:]):
        part[:] = part[::-1].copy()


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two places, as prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    data = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    exchange(data, first + MARK if form == "psm" else 0, second + 2 * MARK)
    return bytes(data)


def restore(text: bytes, form: str) -> bytes:
    """The text that `rearrange` was given."""
    if form == "plain":
        return text
    data = bytearray(text)
    start, border = (data.find(SUFFIX), data.find(MIDDLE)) if form == "psm" else (0, data.find(PREFIX))
    exchange(data, start, border)
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.find(mark)
        del data[at : at + MARK]
    return bytes(data)


def units_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where units begin, a run of letters or any other character; each text's first unit; and characters before each byte.

    Places count from the first text's start.
    """
    texts = texts_of(column)
    letter = IS_LETTER[texts.data]
    begins = IS_FIRST[texts.data]
    goes_on = letter[1:] & letter[:-1]
    begins[1:] &= ~goes_on
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(texts.data))
    return starts, np.searchsorted(starts, texts.offsets), count_before(IS_FIRST[texts.data])


def fill_in_middle(docs: DataFrame, *, seed: int = 1, doc_id: str = "doc_id", carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Adds n_units, form, prefix_chars, middle_chars and output, the rearranged text.

    The seed and the doc_id draw a text's cuts, which lie between words and other
    characters, and its form: 'psm', 'spm' or 'plain'. Plain texts stay as they are
    and have no part lengths. So do texts that are empty or hold a mark. A null text
    counts as empty, and a null doc_id as an id of its own; rows with equal ids and
    texts get equal results. Earlier columns with the new names are replaced.
    """

    def run(column: pa.Array, ids: pa.Array) -> list:
        starts, first_unit, chars = units_of(column)
        rows = []
        for i, (raw, key) in enumerate(zip(column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist(), ids.to_pylist())):
            raw, n, begin = raw or b"", int(first_unit[i + 1] - first_unit[i]), int(starts[first_unit[i]])
            h1, h2, h3, h4 = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])
            if not raw or h3 % 100 >= REARRANGED or any(m in raw for m in MARKS):
                rows.append((n, "plain", None, None, raw))
                continue
            form = "spm" if h4 % 100 < SUFFIX_FIRST else "psm"
            one, two = (int(starts[first_unit[i] + x]) for x in sorted((h1 % (n + 1), h2 % (n + 1))))
            lengths = int(chars[one] - chars[begin]), int(chars[two] - chars[one])
            rows.append((n, form, *lengths, rearrange(raw, one - begin, two - begin, form)))
        *columns, output = zip(*rows)
        return [*(pa.array(c) for c in columns), pa.array(output, pa.large_binary()).cast(pa.large_string())]

    fields = [StructField("n_units", LongType()), StructField("form", StringType()), *(StructField(c, LongType()) for c in ("prefix_chars", "middle_chars")), StructField("output", StringType())]
    return with_text_columns(docs, fields, run, carry=carry, text=text, beside=(doc_id,))


def restore_texts(rearranged: DataFrame, *, carry: Sequence[str]) -> DataFrame:
    """Adds `restored`, the text that each row's `output` and `form` stand for."""

    def run(column: pa.Array, forms: pa.Array) -> list[pa.Array]:
        texts = column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
        back = [restore(t or b"", f) for t, f in zip(texts, forms.to_pylist())]
        return [pa.array(back, pa.large_binary()).cast(pa.large_string())]

    return with_text_columns(rearranged, [StructField("restored", StringType())], run, carry=carry, text="output", beside=("form",))
