"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector into spaces of eight dimensions, where the E8
lattice is the densest way to lay out cells. Vectors that share a cell, or a
neighbouring one, are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwheel.llm.components import connected_components
from cartwheel.llm.texts import mix
from cartwheel.sources.sinks import checkpoint_root

MIN_COSINE = 0.98
#: Independent tables, the projections in each that must fall in one cell together, and the size of cells.
#: Of pairs at cosine 0.98 they miss about one in 100,000; of unrelated pairs they compare about one in 1,000.
TABLES = 4
PROJECTIONS = 2
CELL_SIZE = 0.7
#: Neighbouring cells that a vector enters in each table besides its own.
PROBES = 4
#: Rows of one cell or component that meet in one task; those of larger ones meet part by part.
PART_ROWS = 2_000
#: Rows that one call of Python takes.
CALL_ROWS = 40_000


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two coordinates of 1 or -1, or eight halves with an even number of signs."""
    pairs = [(i, j, s, t) for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, s, t) in zip(whole, pairs):
        row[i], row[j] = s, t
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, halves[(halves < 0).sum(1) % 2 == 0]])


NEIGHBOURS = lattice_neighbours()


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum: the one rounded worst gives way if the sum is odd."""
    out = np.rint(x)
    off, rows = x - out, np.flatnonzero(out.sum(1) % 2)
    worst = np.abs(off[rows]).argmax(1)
    out[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1)
    return out


def nearest_cell(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8, which are those with an even sum and the same shifted by a half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where(((x - whole) ** 2).sum(1, keepdims=True) <= ((x - half) ** 2).sum(1, keepdims=True), whole, half)


def cells_of(unit: np.ndarray) -> np.ndarray:
    """For each unit vector, hashes of the cells that it enters: its own and the nearest others, in every table."""
    n, dims = unit.shape
    rng, out = np.random.default_rng(dims), []
    for table in range(TABLES):
        own, others, excess = [], [], []
        for _ in range(PROJECTIONS):
            x = unit @ rng.normal(0, 8**-0.5 / CELL_SIZE, (dims, 8))
            cell = nearest_cell(x)
            further = 1 - (x - cell) @ NEIGHBOURS.T
            near = np.argpartition(further, PROBES, 1)[:, :PROBES]
            own.append(cell)
            others.append(cell[:, None] + NEIGHBOURS[near])
            excess.append(np.take_along_axis(further, near, 1))
        keys = rng.integers(1, 1 << 62, (PROJECTIONS, 8)) * 2 + 1

        def add_up(cells: np.ndarray, part: int) -> np.ndarray:
            return ((2 * cells).astype(np.int64) * keys[part]).sum(-1)

        total = sum(add_up(c, i) for i, c in enumerate(own))
        moved = np.concatenate([total[:, None] - add_up(own[i], i)[:, None] + add_up(c, i) for i, c in enumerate(others)], 1)
        best = np.argpartition(np.concatenate(excess, 1), PROBES - 1, 1)[:, :PROBES]
        entered = np.concatenate([total[:, None], np.take_along_axis(moved, best, 1)], 1)
        out.append(mix(entered.view(np.uint64) + np.uint64(table)).view(np.int64))
    return np.concatenate(out, 1)


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors in double precision, scaled to length 1; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def comparable(embedding: str, label: str) -> Column:
    """Rows that can link: with a label, and a vector of finite numbers that aren't all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def meet(rows: DataFrame, key: str, vectors: DataFrame, pairing: Callable, schema: StructType) -> DataFrame:
    """Calls `pairing` on groups of vectors in which each two with a common key meet.

    `rows` are (key, point) and `vectors` hold each point once. A key of more than
    PART_ROWS rows is cut into parts, and each two parts make up a group, so no
    group grows with the input. Only keys with several rows bring their vectors.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / PART_ROWS)
    cut = rows.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("point"), parts))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    group = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    cut = cut.select("point", "part", (F.col("part") == F.col("other")).alias("alone"), group.alias("group")).checkpoint()
    calls = F.pmod("group", F.lit(max(1, cut.count() // CALL_ROWS)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        group, part, alone = (table[c].to_numpy() for c in ("group", "part", "alone"))
        unit, found = unit_vectors(table["embedding"]), []
        edges = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *edges], [*edges, len(group)]):
            near = unit[a:b] @ unit[a:b].T >= MIN_COSINE
            if not alone[a]:
                near &= part[a:b, None] != part[None, a:b]
            np.fill_diagonal(near, False)
            some = np.flatnonzero(near.any(1))
            if len(some):
                found.append(pairing(table.slice(a, b - a).take(some), near[np.ix_(some, some)]))
        return pa.concat_tables(found) if found else pa.Table.from_pylist([], _arrow(schema))

    return cut.join(vectors, "point").groupBy(calls.alias("call")).applyInArrow(run, schema)


def _arrow(schema: StructType) -> pa.Schema:
    return pa.schema([(f.name, pa.int64()) for f in schema])


LINK = StructType([StructField("a", LongType()), StructField("b", LongType())])
COUNT = StructType([StructField("point", LongType()), StructField("others", LongType())])


def as_stars(rows: pa.Table, near: np.ndarray) -> pa.Table:
    """Links (a, b) that connect what the near pairs connect, one for each row at most."""
    point, left, centre = rows["point"].to_numpy(), np.ones(len(near), bool), np.arange(len(near))
    while left.any():
        start = left.argmax()
        reached = np.zeros(len(near), bool)
        edge = np.array([start])
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(near[edge].any(0) & ~reached)
        centre[reached] = start
        left &= ~reached
    return pa.table([point, point[centre]], schema=_arrow(LINK))


def as_counts(rows: pa.Table, near: np.ndarray) -> pa.Table:
    """How many other vectors each is near to, copies included."""
    return pa.table([rows["point"].to_numpy(), near.astype(float) @ rows["copies"].to_numpy()], ["point", "others"]).cast(_arrow(COUNT))


def near_duplicate_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Each row's links and component: (vec_id, n_links, component_id, kept).

    Two rows link when their labels are equal and the cosine of their vectors is
    MIN_COSINE or more. n_links counts a row's links, component_id is the smallest
    vec_id that links reach, and the row that has it is kept. Vectors that are null,
    zero or of another length, or that hold a null or a number that isn't finite,
    link with nothing, as do rows without a label. Rows count one by one even if
    they repeat a vec_id or have none; other columns are left out.

    Equal vectors are folded first. Lattice cells lead to links that connect each
    component; then all vectors of a component are compared, so that no link
    within it is missed.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"), comparable(embedding, label).alias("fit"))
    prints = [F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label", F.lit("again"))]
    rows = rows.withColumns({"h1": prints[0], "h2": prints[1]})
    points = rows.filter("fit").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding")
    )
    points = points.withColumn("point", F.monotonically_increasing_id()).checkpoint()
    found = StructType([StructField("cell", LongType()), StructField("point", LongType()), StructField("kind", LongType())])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("embedding").offsets))
            for dims in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                cells = cells_of(unit_vectors(part.column("embedding")))
                repeated = [np.repeat(part.column(c).to_numpy(), cells.shape[1]) for c in ("point", "kind")]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cells.ravel(), *repeated)], found.names)

    kind = F.xxhash64("label", F.size("embedding")).alias("kind")
    entered = points.select("embedding", "point", kind).mapInArrow(enter, found).select(F.xxhash64("cell", "kind").alias("cell"), "point")
    shown = points.select("point", "copies", "embedding")
    groups = connected_components(meet(entered, "cell", shown, as_stars, LINK)).toDF("point", "component").checkpoint()
    counted = meet(groups, "component", shown, as_counts, COUNT).groupBy("point").agg(F.sum("others").alias("others"))
    named = points.join(groups, "point", "left").join(counted, "point", "left").withColumn("component", F.coalesce("component", "point"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("h1", "h2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.filter("fit").join(named, ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("not fit").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
