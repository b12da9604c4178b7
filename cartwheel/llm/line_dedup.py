"""Removes lines that many documents share, by probing a minimal perfect hash of such lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cartwheel.llm.texts import count_before, mix, slices
from cartwheel.sources.sinks import checkpoint_root

#: Lines in a shard of the index, and the size up to which the whole index is sent to every executor.
SHARD_LINES = 200_000
MAX_INDEX_BYTES = 64 << 20
#: Shared lines that look up one shard in one task, where the index is larger.
PROBED_LINES = 1_000_000
_SEED = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Shard:
    """A minimal perfect hash: each key has a place of its own among n, given by bits alone.

    On each level a key tries one bit; keys that share a bit go on to the next
    level. A key's place is the number of bits set before its own. The arrays
    hold, at that place, a fingerprint that tells other lines apart, the number
    of documents with the line and the id of the one that keeps it.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]
    fingerprint: np.ndarray
    n_docs: np.ndarray
    keeper: np.ndarray

    @staticmethod
    def slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(_SEED * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, fingerprint: np.ndarray, n_docs: np.ndarray, keeper: np.ndarray) -> Shard:
        """Keys must be distinct."""
        levels, before, placed, left = [], [], 0, keys
        while len(left):
            size = 2 * len(left)
            at = cls.slot(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            before.append(placed + count_before(alone))
            placed += int(alone.sum())
            left = left[~alone[at]]
        shard = cls(levels, before, fingerprint, n_docs, keeper)
        order = np.empty(len(keys), np.int64)
        order[shard.place(keys)] = np.arange(len(keys))
        return cls(levels, before, fingerprint[order], n_docs[order], keeper[order])

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; a key that the shard wasn't built of gets some place or -1."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = self.slot(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        return out

    def keepers(self, keys: np.ndarray, fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is in the index, and the id of the document that keeps it."""
        at = self.place(keys)
        return (at >= 0) & (self.fingerprint[at] == fingerprint), self.keeper[at]

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.fingerprint), *map(len, self.levels)], np.int64)
        parts = [np.array([len(sizes)], np.int64), sizes, self.fingerprint, self.n_docs, self.keeper, *map(np.packbits, self.levels)]
        return b"".join(x.tobytes() for x in parts)

    @classmethod
    def from_bytes(cls, raw: bytes) -> Shard:
        count = int(np.frombuffer(raw, np.int64, 1)[0])
        n, *sizes = np.frombuffer(raw, np.int64, count, 8).tolist()
        at = 8 * (count + 1)
        fingerprint, n_docs, keeper = (np.frombuffer(raw, t, n, at + 8 * n * i) for i, t in enumerate((np.uint64, np.int64, np.int64)))
        at, placed, levels, before = at + 24 * n, 0, [], []
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(raw, np.uint8, -(-size // 8), at), count=size).astype(bool))
            before.append(placed + count_before(levels[-1]))
            placed, at = int(before[-1][-1]), at + -(-size // 8)
        return cls(levels, before, fingerprint, n_docs, keeper)


def line_keys(text: bytes, min_chars: int) -> tuple[list[bytes], list[int], np.ndarray]:
    """A text's lines, the numbers of those long enough to be shared, and these lines' 128-bit hashes."""
    lines = text.split(b"\n")
    at, found = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip().lower()
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                at.append(i)
                found.append(xxhash.xxh3_128_digest(key))
    return lines, at, np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()


def line_holders(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row (h1, h2, doc_id, text_hash) for each row of docs and each different long line in it."""
    schema = StructType([StructField(c, LongType()) for c in ("h1", "h2", "doc_id", "text_hash")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys = [np.unique(line_keys(t or b"", min_chars)[2], axis=0) for t in as_bytes(part.column("text"))]
                both = np.concatenate(keys).view(np.int64)
                owner = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
                owners = [part.column(c).take(owner) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), *owners], schema.names)

    return docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")).mapInArrow(run, schema)


def text_hash() -> Column:
    """Tells rows with the same doc_id apart, or without one."""
    return F.xxhash64("text")


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of the lines, holding its bytes."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = (group[c].to_numpy(np.int64).view(np.uint64) for c in ("h1", "h2"))
        shard = Shard.build(mix(h1) ^ h2, h2, group.n_docs.to_numpy(np.int64), group.keeper.to_numpy(np.int64))
        return pd.DataFrame({"shard": group.shard.iloc[:1], "content": [shard.to_bytes()]})

    schema = StructType([StructField("shard", LongType()), StructField("content", BinaryType())])
    lines = lines.withColumn("keeper", F.coalesce("keeper", F.lit(NO_ID))).withColumn("shard", F.pmod("h1", F.lit(shards)))
    return lines.groupBy("shard").applyInPandas(build, schema)


def find_lost_lines(holders: DataFrame, lines: DataFrame, shards: int) -> DataFrame:
    """Those of the holders' lines that the index takes from them, found in tasks that have one shard each.

    A shard that very many rows look up, as they do for a very frequent line, goes to several tasks.
    """
    shard = F.pmod("h1", F.lit(shards)).alias("shard")
    parts = lines.groupBy(shard).agg((1 + F.floor(F.sum("n_docs") / PROBED_LINES)).alias("parts"))
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    index = build_index(lines, shards).join(parts, "shard").select("shard", numbers, "content")
    dealt = holders.select("*", shard).join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), "parts"))
    names = ["h1", "h2", "doc_id", "text_hash"]

    def probe(asked: pa.Table, index: pa.Table) -> pa.Table:
        h1, h2 = (asked[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        known, keeper = Shard.from_bytes(index["content"][0].as_py()).keepers(mix(h1) ^ h2, h2)
        return asked.select(names).filter(pa.array(known & (keeper != asked["doc_id"].fill_null(NO_ID).to_numpy())))

    both = dealt.groupBy("shard", "part").cogroup(index.groupBy("shard", "part"))
    return both.applyInArrow(lambda asked, index: probe(asked, index) if len(asked) else asked.select(names), ", ".join(f"{c} long" for c in names))


def drop_shared_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    shard_lines: int = SHARD_LINES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    r"""docs with lines dropped that at least min_docs documents hold; adds n_lines and n_dropped.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; only those of min_chars characters or more can go. The
    document with the largest doc_id keeps all its copies of a line. A null text
    stays null and, like an empty one, has one line. Rows count as documents of
    their own even if their doc_id is null or repeated; where no holder has an
    id, all keep the line. Earlier columns n_lines, n_dropped and gone are left out.

    Documents probe the index for their lines. Up to max_index_bytes, executors hold
    all of it while they read the documents. A larger one stays a table of shards,
    and the hashes of the lines go to the shards.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select([c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "gone")])
    holders = line_holders(docs, min_chars)
    lines = holders.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    lines = lines.filter(F.col("n_docs") >= min_docs).checkpoint()
    n = lines.count()
    shards = max(1, -(-n // shard_lines))
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    if n * 32 > max_index_bytes:
        lost = find_lost_lines(holders, lines, shards).groupBy(F.col("doc_id").alias("_loser"), F.col("text_hash").alias("_hash"))
        lost = lost.agg(F.collect_set(F.struct("h1", "h2")).alias("gone"))
        same = F.col("doc_id").cast("long").eqNullSafe(F.col("_loser")) & (text_hash() == F.col("_hash"))
        joined = docs.join(lost, same, "left").drop("_loser", "_hash")
        return joined.mapInArrow(_rewriter(_listed, min_chars), schema)
    index = spark.sparkContext.broadcast({r.shard: bytes(r.content) for r in build_index(lines, shards).collect()})

    def probe(part: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        if not loaded:
            loaded.update({k: Shard.from_bytes(v) for k, v in index.value.items()})
        ids = part.column("doc_id").to_pylist()

        def gone(row: int, keys: np.ndarray) -> np.ndarray:
            out, at = np.zeros(len(keys), bool), keys[:, 0].view(np.int64) % shards
            for k in loaded.keys() & set(at.tolist()):
                mine = at == k
                known, keeper = loaded[k].keepers(mix(keys[mine, 0]) ^ keys[mine, 1], keys[mine, 1])
                out[mine] = known & (keeper != (NO_ID if ids[row] is None else ids[row]))
            return out

        return gone

    loaded: dict[int, Shard] = {}
    return docs.mapInArrow(_rewriter(probe, min_chars), schema)


def _listed(part: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
    """Marks the lines that each row's column `gone` lists."""
    lists = part.column("gone").to_pylist()

    def gone(row: int, keys: np.ndarray) -> np.ndarray:
        lost = {(x["h1"], x["h2"]) for x in lists[row] or ()}
        return np.array([tuple(k) in lost for k in keys.view(np.int64).tolist()], bool)

    return gone


def _rewriter(marker: Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]], min_chars: int):
    """Rewrites batches of documents without the lines marked as gone, and counts lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, n_lines, n_dropped, gone = [], [], [], marker(part)
                for row, text in enumerate(as_bytes(part.column("text"))):
                    lines, at, keys = line_keys(text or b"", min_chars)
                    out = {at[i] for i in np.flatnonzero(gone(row, keys))} if at else ()
                    texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in out) if out else text)
                    n_lines.append(len(lines))
                    n_dropped.append(len(out))
                columns = {c: part.column(c) for c in part.schema.names if c != "gone"}
                columns["text"] = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(part.schema.field("text").type)
                counts = {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | counts)

    return run
