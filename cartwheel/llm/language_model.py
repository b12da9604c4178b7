"""Log-probabilities of whole texts, under word counts and under a self-attention model over subword pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from cartwheel.llm.attention import AttentionModel, Windows
from cartwheel.llm.pieces import Chunks, Vocabulary, longest_pieces
from cartwheel.llm.texts import IS_SPACE, LOWER, HashIndex, Texts, slices, texts_of, with_text_columns
from cartwheel.sources.sinks import checkpoint_root

#: Words whose counts are sent to every executor at most; those of the rest are joined.
COMMON_WORDS = 400_000
#: Shares of the learned rows that the attention weights are fitted to in turn.
ROUNDS = 4
#: Classes of pieces, of which the model first tells one: the start of a text, the most frequent pieces, and groups of the others.
CLASSES = 64
GROUPS = 16
LOOKUP_BYTES = 4 << 20
END_PIECE = 2


def lowered(column: pa.Array) -> Texts:
    texts = texts_of(column)
    return Texts(LOWER[texts.data], texts.offsets)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: (word, n), by the word's 64-bit hash."""
    schema = StructType([StructField("word", LongType()), StructField("n", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", LOOKUP_BYTES):
                own = lowered(part.column(0))
                words, n = np.unique(own.hashes(*own.spans(~IS_SPACE)[:2]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(run, schema).groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The words with at least some count that `most` words or fewer have, sorted, their counts, and that count."""
    powers = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    kept, least = 0, 0
    for power, n in sorted(map(tuple, powers), reverse=True):
        if kept + n > most:
            least = 2 ** (power + 1)
            break
        kept += n
    found = counts.filter(F.col("n") >= least).toPandas()
    order = np.argsort(found.word.to_numpy(np.int64).view(np.uint64))
    return found.word.to_numpy(np.int64).view(np.uint64)[order], found.n.to_numpy(np.int64)[order], least


def pieces_of(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The longest pieces that fit, from the left, for each text and an end piece: all ids, and how many each text has."""
    chunks = Chunks.of(texts)
    split, size = longest_pieces(chunks, vocabulary)
    start = np.cumsum(size) - size
    n = size[chunks.kind]
    total = np.bincount(chunks.row, n, len(texts)).astype(np.int64) + 1
    out = np.full(total.sum(), END_PIECE, np.uint16)
    real = np.ones(len(out), bool)
    real[np.cumsum(total) - 1] = False
    stop = np.cumsum(n)
    out[real] = split[np.repeat(start[chunks.kind] - stop + n, n) + np.arange(n.sum())]
    return out, total


def group_pieces(counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Each piece's class: one of its own for frequent pieces, else by its first space and last byte."""
    own = CLASSES - GROUPS - 1
    out = np.array([1 + own + (p[:1] == b" ") * (GROUPS // 2) + (p[-1] if p else 0) % (GROUPS // 2) for p in vocabulary.pieces])
    out[np.argsort(-counts, kind="stable")[:own]] = np.arange(1, own + 1)
    return out


def tally(read: DataFrame, length: int, cells) -> np.ndarray:
    """Sums over all rows' pieces: how often cells(pieces, sizes) gives each number below `length`."""
    schema = StructType([StructField("cell", LongType()), StructField("n", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += np.bincount(cells(*unpack(batch.column(0))), minlength=length)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    found = read.select("pieces").mapInArrow(run, schema).groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(length)
    out[found.cell.to_numpy(np.int64)] = found.n
    return out


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.uint16).astype(np.int64), np.array([len(x) // 2 for x in raw], np.int64)


def learn_all(taught: DataFrame, model: AttentionModel, passes: int) -> None:
    """Fits the model to every piece of the rows (_row, pieces).

    In each round, every task goes `passes` times over its part of one share of
    the rows, starting from the same model. A row of the model then moves by the
    mean of its moves in the tasks that have moved it. Scores therefore
    depend on how the rows are dealt over tasks, the less the more rows each has:
    between 2 and 8 tasks they differ by a tenth for 1,000 documents, and by 3% for 10,000.
    """
    spark = taught.sparkSession
    moves = [f"move_{i}" for i in range(model.weights.shape[1])] + ["square"]
    schema = StructType([StructField("row", LongType()), *(StructField(c, DoubleType()) for c in moves)])
    for i in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = shared.value
            own = replace(start, weights=start.weights.copy(), squares=start.squares.copy())
            for batch in batches:
                for part in slices(batch, "pieces"):
                    pieces, sizes = unpack(part.column(0))
                    texts = Windows.of(pieces + 1, sizes)
                    for _ in range(passes):
                        own.learn(texts)
            rows = np.flatnonzero(own.squares != start.squares)
            moved = np.column_stack([own.weights[rows] - start.weights[rows], own.squares[rows] - start.squares[rows]]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, np.ascontiguousarray(moved.T))], schema.names)

        share = taught.filter(F.col("_row") % ROUNDS == i).select("pieces")
        found = share.mapInArrow(run, schema).groupBy("row").agg(*(F.avg(c).alias(c) for c in moves)).toArrow()
        rows = found["row"].to_numpy()
        model.weights[rows] += np.column_stack([found[c].to_numpy() for c in moves[:-1]]).astype(np.float32)
        model.squares[rows] += found["square"].to_numpy().astype(np.float32)
        shared.unpersist()


def score_texts(
    docs: DataFrame,
    learned: Column,
    model_file: str,
    *,
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
    common: int = COMMON_WORDS,
    passes: int = 1,
) -> DataFrame:
    """Log10-probabilities of every whole text, from what the `learned` rows hold.

    Adds n_tokens and n_known, a text's words with one end and how many of them
    the learned rows have; train_tokens, the number of learned tokens; base_score,
    under word counts with one added to each; and score, under a self-attention
    model over subword pieces. A-Z count as a-z. All counts cover all learned rows,
    and the attention weights are fitted to all of them, `passes` times over: more of
    them help where there are few rows to learn from. Null and empty texts have an end
    alone. Rows are scored one by one, so repeated rows get equal scores, and
    earlier columns with the new names are replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    own = {"learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    carry = [c for c in carry if c.lower() not in own]
    docs = docs.select(*carry, F.coalesce(F.col(text), F.lit("")).alias("_text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    known = docs.filter("learned").select(F.col("_text").alias("text"))
    counts = count_words(known).checkpoint()
    n_texts, (n_words, n_kinds) = known.count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, kinds = n_words + n_texts, n_kinds + (n_texts > 0)
    frequent, times, least = common_words(counts, common)
    shared = spark.sparkContext.broadcast((Vocabulary.load(model_file), HashIndex(frequent, 20), np.log10(times + 1.0)))

    def read(column: pa.Array) -> list[pa.Array]:
        vocabulary, frequent, logs = shared.value
        texts = lowered(column)
        starts, ends, rows = texts.spans(~IS_SPACE)
        words, n = texts.hashes(starts, ends), len(texts)
        hit, at = frequent.find(words)
        rare = np.ones(len(words), bool)
        rare[hit] = False
        pieces, sizes = pieces_of(texts, vocabulary)
        offsets, raw = np.append(0, np.cumsum(2 * sizes)), pa.py_buffer(pieces)
        return [
            pa.array(np.bincount(rows, minlength=n) + 1),
            pa.array(np.bincount(rows[hit], minlength=n)),
            pa.array(np.bincount(rows[hit], logs[at], n)),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(rows[rare], minlength=n))).astype(np.int32)), pa.array(words[rare].view(np.int64))),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), raw]),
        ]

    fields = [
        StructField("n_tokens", LongType()),
        StructField("n_common", LongType()),
        StructField("common_score", DoubleType()),
        StructField("rare", ArrayType(LongType())),
        StructField("pieces", BinaryType()),
    ]
    done = with_text_columns(docs, fields, read, carry=[*carry, "learned"], text="_text", most=LOOKUP_BYTES)
    done = done.withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    # Words that aren't common have small counts, so none of them is a hot key here.
    rare = done.select("_row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") < least), "word")
    rare = rare.groupBy("_row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))

    vocabulary = shared.value[0]
    taught = done.filter("learned")
    n_pieces = tally(taught, len(vocabulary.pieces), lambda pieces, sizes: pieces)
    group = group_pieces(n_pieces, vocabulary)

    def pairs(pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        classes = group[pieces]
        before = np.append(0, classes[:-1])
        before[np.append(0, np.cumsum(sizes)[:-1])[sizes > 0]] = 0
        return before * CLASSES + classes

    pair_counts = tally(taught, CLASSES * CLASSES, pairs).reshape(CLASSES, CLASSES)
    model = AttentionModel.start(pair_counts, np.append(0, group), np.append(0, n_pieces))
    learn_all(taught, model, passes)
    learned_model = spark.sparkContext.broadcast(model)

    schema = StructType([*(docs.schema[c] for c in carry), *fields[:3], StructField("_row", LongType()), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learned_model.value
        for batch in batches:
            for part in slices(batch, "pieces"):
                pieces, sizes = unpack(part.column("pieces"))
                texts = Windows.of(pieces + 1, sizes)
                each = model.log_probs(texts)[texts.real]
                total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), each, len(sizes)) / np.log(10)
                columns = [part.column(f.name) for f in schema[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total)], schema.names)

    scored = done.select(*schema.names[:-1], "pieces").mapInArrow(score, schema)
    ends = F.lit(float(np.log10(n_texts + 1)))
    words = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + ends
    return scored.join(rare, "_row", "left").select(
        *carry,
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(train_tokens + kinds + 1))).alias("base_score"),
        "score",
    )
