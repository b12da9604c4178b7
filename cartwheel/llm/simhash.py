"""Near-duplicate texts by SimHash: fingerprints, pigeonhole blocks, Hamming distance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from cartwheel.llm.components import connected_components
from cartwheel.llm.texts import with_text_columns
from cartwheel.sources.sinks import checkpoint_root

BITS = 64
#: Shingle hashes whose bits are counted at once.
COUNT_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a lower-cased text's shingles; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle_words + 1)]
    stops = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), COUNT_BLOCK):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[i : i + COUNT_BLOCK], stops[i : i + COUNT_BLOCK])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, *, carry: tuple[str, ...], text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Adds `bits`, each text's fingerprint as a signed long. Null and empty texts get 0."""

    def run(column: pa.Array) -> list[np.ndarray]:
        found = [fingerprint(t or b"", shingle_words) for t in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
        return [np.array(found, np.uint64).view(np.int64)]

    return with_text_columns(docs, [StructField("bits", LongType())], run, carry=carry, text=text)


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Masks of which two fingerprints within max_distance bits share at least one whole."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame, *, max_distance: int = 2, blocks: int = 5, crowded: int = 40) -> DataFrame:
    """Links (a, b) that connect whatever fingerprints lie within max_distance bits.

    `prints` holds distinct values of `bits`. Each goes to one bucket for every
    choice of blocks that a close pair must share; a bucket's members are joined
    and their distance is checked. A bucket with over `crowded` members isn't
    paired up: there, chains of single-bit changes stand for its links. Two
    fingerprints within two bits have such a neighbour value in common, and so
    both link to the smallest member that has it. Those links connect the same
    members, and their number grows with the bucket, not with its square.
    """
    checkpoint_root(prints.sparkSession)
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    masks = block_masks(max_distance, blocks)
    keyed = prints.select(
        "bits",
        F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "part"),
    )
    sizes = keyed.groupBy("mask", "part").agg(F.count("*").alias("members")).filter("members > 1")
    keyed = keyed.join(sizes, ["mask", "part"]).checkpoint()
    few = keyed.filter(F.col("members") <= crowded).select("mask", "part", "bits")
    pairs = (
        few.withColumnRenamed("bits", "a")
        .join(few.withColumnRenamed("bits", "b"), ["mask", "part"])
        .filter((F.col("a") < F.col("b")) & (distance("a", "b") <= max_distance))
        .select("a", "b")
    )
    flips = [F.lit(0), *(F.lit((1 << i) - (1 << BITS) * (i == BITS - 1)) for i in range(BITS))]
    many = keyed.filter(F.col("members") > crowded).select("bits").distinct()
    near = many.select("bits", F.explode(F.array(*(F.col("bits").bitwiseXOR(x) for x in flips))).alias("value"))
    if max_distance == 2:
        hubs = near.groupBy("value").agg(F.min("bits").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
        chained = near.join(hubs, "value").filter("bits <> hub").select(F.col("bits").alias("a"), F.col("hub").alias("b"))
    else:
        chained = near.join(many.select(F.col("bits").alias("value")), "value").filter("bits > value").select(
            F.col("bits").alias("a"), F.col("value").alias("b")
        ).filter(distance("a", "b") <= max_distance)
    return pairs.union(chained)


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Each row's fingerprint and component: (doc_id, fingerprint, component_id).

    Rows link when their fingerprints differ in at most max_distance bits, and
    component_id is the smallest doc_id that links reach. Equal fingerprints are
    folded first, so copies never meet each other. Texts without words share
    fingerprint zero. Rows with a null doc_id count as members and keep the
    component's id, which is null if no member has an id.
    """
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprints(docs, carry=(doc_id,), text=text, shingle_words=shingle_words)
    marked = marked.select(F.col(doc_id).alias("doc_id"), "bits").checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(link_fingerprints(prints.select("bits"), max_distance=max_distance))
    grouped = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(ids, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that a near-duplicate with a smaller doc_id represents.

    Rows with a null doc_id can't be told apart and all stay, and so do rows that repeat the kept doc_id.
    """
    others = near_duplicates(docs, **options).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
