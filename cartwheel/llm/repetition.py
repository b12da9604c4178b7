"""Quality rules from repetition: how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from cartwheel.llm.texts import IS_FIRST, IS_SPACE, count_before, mix, powers, texts_of, with_text_columns

#: Largest share of a text's word characters that may lie in repeats of runs of so many words.
MAX_RUN_SHARE = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_LINE_SHARE = 0.30
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STEP = powers(0xD1342543DE82EF95, 64)


def repeated(keys: np.ndarray, *, with_first: bool) -> np.ndarray:
    """Whether an equal key stands at an earlier place (or, with_first, at any other)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    if with_first:
        out[order[:-1]] |= same
    return out


def run_cover(words: np.ndarray, rows: np.ndarray, n: int, *, with_first: bool) -> np.ndarray:
    """Which words lie in an n-word run that its row repeats, by rolling hashes."""
    places = len(words) - n + 1
    if places <= 0:
        return np.zeros(len(words), bool)
    rolled = np.zeros(places, np.uint64)
    for k in range(n):
        rolled += words[k : k + places] * _STEP[k]
    inside = np.flatnonzero(rows[:places] == rows[n - 1 :])
    keys = mix(rolled[inside] ^ mix(rows[inside].astype(np.uint64) + np.uint64(1)))
    hits = inside[repeated(keys, with_first=with_first)]
    change = np.bincount(hits, minlength=len(words) + 1) - np.bincount(hits + n, minlength=len(words) + 1)
    return np.cumsum(change)[: len(words)] > 0


def score_repetition(
    docs: DataFrame,
    *,
    carry: tuple[str, ...] = ("doc_id",),
    text: str = "text",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_run_share: Mapping[int, float] = MAX_RUN_SHARE,
    max_line_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Repetition figures of every text, and whether it passes the rules.

    `n_repeat_words` counts words in three-word runs that occur twice or more.
    `run_share` is the largest share of characters inside later copies of a run,
    relative to that run length's limit; `line_share` is the share inside repeated
    lines. Empty and null texts have no words and fail `min_words`. Rows are
    judged one by one, so repeated rows get equal results.
    """

    def measure(column: pa.Array) -> list[np.ndarray]:
        texts = texts_of(column)
        n = len(texts)
        starts, ends, rows = texts.spans(~IS_SPACE)
        words = texts.hashes(starts, ends)
        chars = count_before(IS_FIRST[texts.data])
        width = (chars[ends] - chars[starts]).astype(np.float64)
        total = np.bincount(rows, width, n)
        n_words = np.bincount(rows, minlength=n)
        symbols = count_before(SYMBOLS[texts.data])
        in_threes = np.bincount(rows, run_cover(words, rows, 3, with_first=True), n)
        share = np.zeros(n)
        for length, most in max_run_share.items():
            inside = run_cover(words, rows, length, with_first=False)
            share = np.maximum(share, np.bincount(rows, width * inside, n) / np.maximum(total, 1) / most)

        line_start, line_end, line_row = texts.lines()
        full = count_before(~IS_SPACE[texts.data])
        full = full[line_end] > full[line_start]
        line_start, line_end, line_row = line_start[full], line_end[full], line_row[full]
        keys = mix(texts.hashes(line_start, line_end) ^ mix(line_row.astype(np.uint64) + np.uint64(1)))
        again = repeated(keys, with_first=False)
        line_chars = (chars[line_end] - chars[line_start]).astype(np.float64)
        line_share = np.bincount(line_row, line_chars * again, n) / np.maximum(np.bincount(line_row, line_chars, n), 1)

        failed = (n_words < min_words) | (in_threes > max_repeat_share * n_words)
        return [
            n_words,
            total.astype(np.int64),
            symbols[texts.offsets[1:]] - symbols[texts.offsets[:-1]],
            np.bincount(line_row, again, n).astype(np.int64),
            in_threes.astype(np.int64),
            share,
            line_share,
            failed,
            ~failed & (share <= 1) & (line_share <= max_line_share),
        ]

    whole = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [
        *(StructField(c, LongType()) for c in whole),
        *(StructField(c, DoubleType()) for c in ("run_share", "line_share")),
        *(StructField(c, BooleanType()) for c in ("base_failed", "kept")),
    ]
    return with_text_columns(docs, fields, measure, carry=carry, text=text)
