"""Near-duplicate embeddings by cosine similarity.

A rotation is learned that turns vectors into balanced binary codes with little loss (iterative
quantisation; Gong and Lazebnik, 2011). Codes of similar vectors differ in few bits, so they
agree closely in one of four parts. Each part has a table that leads from its value, and all
values one bit away, to the vectors (multi-index hashing; Norouzi and others, 2012). Two vectors
meet where a part differs in up to two bits, and are compared there by their original values.

One rotation misses about 2 in 100 pairs with a cosine of just 0.9. So a second one, learned from
another start, has four tables of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buffers import whole_groups
from shoplens.llm.components import connected_components
from shoplens.llm.shared import stored

LEAST = 0.9
# Vectors that the rotation is learned from, at most.
SAMPLE = 10_000
ROTATIONS, PARTS, PART_BITS = 2, 4, 16
# Both codes of vectors that are similar enough differ in 18 of 128 bits on average, hardly ever in more than this.
MOST_BITS = 44
# Vectors compared at once; a table entry with more of them is compared in pairs of blocks.
BLOCK = 1_000
# Pairs looked at together, by their codes and by their vectors.
CODE_PAIRS, VECTOR_PAIRS = 1_000_000, 20_000


def learn_rotation(vectors: np.ndarray, bits: int = PARTS * PART_BITS, rounds: int = 50, seed: int = 5) -> np.ndarray:
    """The projection whose signs lose least: principal axes, turned until the vectors lie close to
    the corners of a cube. Axes beyond the vectors' own are random mixtures of them."""
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    draw = np.random.default_rng(seed)
    axes = axes[:, ::-1][:, :bits]
    if axes.shape[1] < bits:
        axes = np.hstack([axes, axes @ draw.normal(size=(axes.shape[1], bits - axes.shape[1]))])
    turn, _ = np.linalg.qr(draw.normal(size=(bits, bits)))
    flat = vectors @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def _units(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = np.asarray(values.flatten(), float).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows that are to be compared at their table entry, and at no other.

    They meet in the first part that differs in up to two bits, at the smaller of the two values
    halfway between theirs.
    """
    group = np.column_stack([table[c].to_numpy() for c in ("key", "x", "y")])
    codes = np.column_stack([table[f"code{r}"].to_numpy() for r in range(ROTATIONS)]).view("<u8")
    parts, block = codes.view("<u2"), table["block"].to_numpy()
    part, value = group[:, 0] >> PART_BITS, group[:, 0] & (2**PART_BITS - 1)
    cuts = np.append(np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(axis=1))), len(group))
    # Each row is paired with those after it in its group.
    after = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(len(group)) - 1
    turns = np.cumsum(after) // CODE_PAIRS
    for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(turns)) + 1):
        n = after[rows]
        a = np.repeat(rows, n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count(codes[a] ^ codes[b]).sum(axis=1) <= MOST_BITS
        near &= (group[a, 1] == group[a, 2]) | (block[a] != block[b])
        a, b = a[near], b[near]
        differ, here = parts[a] ^ parts[b], part[a]
        first = (np.bitwise_count(differ) <= 2).argmax(axis=1) == here
        a, b, bits, here = a[first], b[first], differ[first, here[first]], here[first]
        lowest = bits & (~bits + np.uint16(1))
        halfway = np.minimum(parts[a, here] ^ lowest, parts[b, here] ^ lowest) == value[a]
        yield a[halfway], b[halfway]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are to be compared with another at their table entry."""
    for table in whole_groups(batches, ["key", "x", "y"], 20_000):
        some = np.zeros(len(table), bool)
        for a, b in _pairs(table):
            some[a] = some[b] = True
        yield from table.filter(pa.array(some)).combine_chunks().to_batches()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector how many others it is linked with here (copies counted), and the smallest
    vector that it reaches over these links."""
    for table in whole_groups(batches, ["key", "x", "y"], 20_000):
        vectors, links = _units(table["embedding"]), []
        for a, b in _pairs(table):
            for k in range(0, len(a), VECTOR_PAIRS):
                x, y = a[k : k + VECTOR_PAIRS], b[k : k + VECTOR_PAIRS]
                linked = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= LEAST
                links.append(np.stack([x[linked], y[linked]]))
        a, b = np.hstack([*links, np.zeros((2, 0), np.int64)])
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        count, root = np.zeros(len(ids), np.int64), ids.copy()
        np.add.at(count, a, copies[b])
        np.add.at(count, b, copies[a])
        while (root[a] != root[b]).any():
            lower = np.minimum(root[a], root[b])
            np.minimum.at(root, a, lower)
            np.minimum.at(root, b, lower)
        some = count > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some], pa.int64()) for x in (ids, root, count)], ["id", "root", "links"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (others with a
    cosine of at least 0.9), ``component_id`` (smallest id reachable over links) and ``kept``.

    Equal vectors are compared as one. Null, zero and unfit vectors (with null or non-finite
    components, or of another length than most) are linked with nothing.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = fit.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    names = [F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2")]
    fit = fit.filter(F.size("embedding") == (length["n"] if length else 0))
    named = stored(fit.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).select("*", *names), "vectors")
    classes = stored(named.groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")), "classes")
    sample = classes.select("embedding").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    rotations = [learn_rotation(_units(sample["embedding"]), seed=r) for r in range(ROTATIONS)] if sample.num_rows else []
    both = [f"code{r}" for r in range(ROTATIONS)]
    of_codes = ", ".join(f"{c} long" for c in both)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.uint64(1) << np.arange(PARTS * PART_BITS, dtype=np.uint64)
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column("embedding"))
                codes = [((units @ rotation > 0) * places).sum(axis=1, dtype=np.uint64).view(np.int64) for rotation in rotations]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, codes)], ["id", *both])

    codes = classes.select("id", "embedding").mapInArrow(encode, f"id long, {of_codes}")
    flips = F.array(*[*[F.lit(x).cast("long") for x in (0, *(1 << k for k in range(PART_BITS)))]])
    values = F.array(*[F.shiftrightunsigned(c, k * PART_BITS).bitwiseAND(F.lit(2**PART_BITS - 1)) for c in both for k in range(PARTS)])
    entries = stored(
        codes.select("id", *both, F.posexplode(values).alias("part", "value"))
        .select("id", *both, "part", "value", F.explode(flips).alias("flip"))
        .select("id", *both, (F.col("part") * 2**PART_BITS + F.col("value").bitwiseXOR(F.col("flip"))).cast("long").alias("key")),
        "entries",
    )
    blocks = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # A row goes to every pair of blocks that its own belongs to.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    placed = (
        entries.join(blocks, "key")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .select("id", *both, "key", "block", others)
        .select("id", *both, "key", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    group = ["key", "x", "y"]
    row = f"id long, {of_codes}, key long, block long, x long, y long"
    met = stored(placed.repartition(*group).sortWithinPartitions(*group).mapInArrow(_candidates, row), "candidates")
    compared = stored(
        met.join(classes.select("id", "copies", "embedding"), "id").repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare, "id long, root long, links long"),
        "compared",
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(compared.select("id", "root")).withColumnRenamed("id", "of")
    judged = (
        classes.select("h1", "h2", "id", "copies")
        .join(links, "id", "left")
        .join(parts, F.col("id") == F.col("of"), "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    of_vector = named.select("vec_id", "h1", "h2").join(judged, ["h1", "h2"]).select(F.col("vec_id").alias("of"), "links", "component").distinct()
    component = F.coalesce("component", "vec_id")
    return vectors.select(F.col("vec_id").cast("long")).join(of_vector, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their near-duplicates, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
