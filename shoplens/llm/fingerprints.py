"""Short fingerprints of documents that differ in few bits where the texts differ little.

Every five-word sequence of a text votes, as often as it occurs, on each bit of the fingerprint
with the bits of its own hash; the majority decides (SimHash). The share of equal bits then
estimates the cosine between the texts' sequence counts.

Fingerprints within 7 bits of each other agree in at least two of nine blocks. There is a table
for every two blocks, led by these, so the tables together find all such pairs. Seven bits stand
for a cosine of 0.985, or about one changed word in 500.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import WORD, documents, stored

BITS = 128
RADIUS = 7
# Documents in one range of ids, about, when neighbours are looked up.
RANGE_ROWS = 2_000
COARSE = 200


def term_hashes(text: Column) -> Column:
    """Hashes of all five-word sequences, repeats included.

    A text of fewer words is one sequence; one without words has none.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def followed(left: Column, right: Column, by: int) -> Column:
        """Each hash of ``left`` combined with the one ``by`` places later in ``right``."""
        size = F.greatest(F.size(right) - by, F.lit(0))
        return F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(by + 1), size), lambda a, b: F.xxhash64(a, b))

    def fives(w: Column) -> Column:
        twos = followed(w, w, 1)
        return followed(followed(twos, twos, 2), w, 4)

    # One pass over a one-element array names the words, so they are extracted once.
    sequences = F.transform(F.array(words), lambda w: F.when(F.size(w) >= 5, fives(w)).when(F.size(w) > 0, F.array(F.xxhash64(w))))
    return F.coalesce(sequences[0], F.array().cast("array<bigint>"))


def with_fingerprint(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with ``text`` replaced by ``high`` and ``low``, the two halves of its fingerprint.

    Rows that are equal become one. A text without words has all bits 0.
    """
    keys = [c for c in texts.columns if c != text]
    terms = texts.select(*keys, F.explode_outer(term_hashes(F.col(text))).alias("t")).select(*keys, "t", F.when(F.col("t").isNotNull(), F.xxhash64("t")).alias("u"))
    # Two 32-bit counters share a number: bit i in the lower half, bit i + 32 in the upper.
    pair = F.lit(1 + (1 << 32))
    votes = [F.coalesce(F.sum(F.shiftrightunsigned(h, i).bitwiseAND(pair)), F.lit(0)).alias(f"{h}{i}") for h in "tu" for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.count("t").alias("n"), *votes)

    def half(h: str) -> Column:
        bits = F.lit(0).cast("long")
        for i in range(32):
            low, high = F.col(f"{h}{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"{h}{i}", 32)
            for votes_for, place in ((low, i), (high, i + 32)):
                bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long")))
        return bits

    return counted.select(*keys, half("t").alias("high"), half("u").alias("low"))


def distance(a_high: str, a_low: str, b_high: str, b_low: str) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(F.col(a_high).bitwiseXOR(F.col(b_high))) + F.bit_count(F.col(a_low).bitwiseXOR(F.col(b_low)))


def likeness(bits: Column) -> Column:
    """The cosine that ``bits`` different bits stand for; opposed texts count as unlike."""
    return F.greatest(F.cos(bits * (math.pi / BITS)), F.lit(0.0))


def table_masks(radius: int) -> list[tuple[int, int]]:
    """For each table the bits that lead it, as masks of ``high`` and ``low``.

    With two blocks more than bits that may differ, two blocks are always equal.
    """
    cuts = [i * BITS // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [(signed((a | b) >> 64), signed((a | b) & ((1 << 64) - 1))) for a, b in combinations(blocks, 2)]


def close_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints (``high``, ``low``) that differ in at most ``radius`` bits.

    Returns ``a_high``, ``a_low``, ``b_high``, ``b_low``, each pair once. Documents with equal
    fingerprints are one fingerprint here, however many they are.
    """
    leads = [F.xxhash64(F.lit(i), F.col("high").bitwiseAND(F.lit(h)), F.col("low").bitwiseAND(F.lit(l))) for i, (h, l) in enumerate(table_masks(radius))]
    tables = prints.select("high", "low").distinct().select("high", "low", F.explode(F.array(*leads)).alias("lead"))
    sides = [tables.select("lead", F.col("high").alias(f"{x}_high"), F.col("low").alias(f"{x}_low")) for x in "ab"]
    ordered = (F.col("a_high") < F.col("b_high")) | (F.col("a_high") == F.col("b_high")) & (F.col("a_low") < F.col("b_low"))
    near = distance("a_high", "a_low", "b_high", "b_low") <= radius
    # The planner takes the tables for as small as the fingerprints that they repeat, and would broadcast them.
    left, right = sides[0].alias("a").hint("merge"), sides[1].alias("b")
    met = left.join(right, (F.col("a.lead") == F.col("b.lead")) & ordered & near)
    return met.select("a_high", "a_low", "b_high", "b_low").distinct()


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_id`` and ``next_text``: the document with the next smaller id; the
    largest follows the smallest.

    Ranges of ids are looked through side by side; the first document of each range follows the
    last of the range above. Rows without an id have no next document.
    """
    spread = docs.agg(F.count("doc_id"), F.percentile_approx("doc_id", [i / COARSE for i in range(COARSE + 1)], 10_000)).first()
    rows, bounds = spread[0], sorted(set(spread[1] or [0]))
    # The id's place among the percentiles, and its share of the way to the next one.
    parts = max(1, rows // (RANGE_ROWS * COARSE))
    ends = F.array(*[F.lit(x).cast("long") for x in [bounds[0], *bounds]])
    place = F.size(F.filter(F.array(*[F.lit(x).cast("long") for x in bounds[:-1]]), lambda x: x < F.col("doc_id")))
    low, high = ends[place].cast("double"), ends[place + 1].cast("double")
    way = F.when(high > low, (F.col("doc_id") - low) / (high - low)).otherwise(0.0)
    ranges = F.when(F.col("doc_id").isNotNull(), place * parts + F.least(F.floor(way * parts), F.lit(parts - 1)))
    placed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), ranges.alias("range"))

    # One row per range.
    tops = placed.filter("range is not null").groupBy("range").agg(F.max("doc_id").alias("top"))
    above = Window.orderBy("range")
    firsts = stored(tops.select("range", F.coalesce(F.lag("top").over(above), F.max("top").over(above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("follows")), "range-tops")
    edges = stored(placed.select("doc_id", "text").join(firsts, F.col("doc_id") == F.col("follows")).select(F.col("range").alias("of"), F.col("doc_id").alias("edge_id"), F.col("text").alias("edge_text")).dropDuplicates(["of"]), "range-edges")

    down = Window.partitionBy("range").orderBy(F.desc("doc_id"), "text")
    return (
        placed.withColumns({"next_id": F.lead("doc_id").over(down), "next_text": F.lead("text").over(down)})
        .join(edges.hint("merge"), F.col("range") == F.col("of"), "left")
        .select("doc_id", "text", F.coalesce("next_id", "edge_id").alias("next_id"), F.coalesce("next_text", "edge_text", F.lit("")).alias("next_text"))
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell an edited text from an unrelated one.

    The edited text has its second half replaced by the beginning of the next document.
    ``n_near`` counts the other fingerprints within 7 bits. A document without an id has no next one.
    """
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.col("next_text"), F.lit(1), half))
    both = (
        with_next_document(documents(spark, folder))
        .withColumns({"edited": edited, "row": F.monotonically_increasing_id()})
        .select("row", "doc_id", "next_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("is_edited", "text"))
    )
    prints = stored(with_fingerprint(both), "fingerprints")
    own = prints.filter("is_edited = 0").drop("is_edited")
    changed = prints.filter("is_edited = 1").select(F.col("row").alias("e_row"), F.col("high").alias("e_high"), F.col("low").alias("e_low"))
    after = own.select(F.col("doc_id").alias("n_id"), F.col("high").alias("n_high"), F.col("low").alias("n_low")).dropDuplicates(["n_id"])
    pairs = close_fingerprints(own)
    near = (
        pairs.select(F.explode(F.array(F.struct(F.col("a_high").alias("high"), F.col("a_low").alias("low")), F.struct(F.col("b_high").alias("high"), F.col("b_low").alias("low")))).alias("p"))
        .groupBy("p.high", "p.low")
        .agg(F.count("*").alias("n_near"))
    )
    written = lambda high, low: F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))
    return (
        own.join(changed, F.col("row") == F.col("e_row"))
        .join(after, F.col("next_id") == F.col("n_id"), "left")
        .join(near, ["high", "low"], "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            written("high", "low").alias("fingerprint"),
            written("e_high", "e_low").alias("edited_fingerprint"),
            likeness(distance("high", "low", "e_high", "e_low")).alias("near_edited"),
            F.coalesce(likeness(distance("high", "low", "n_high", "n_low")), F.lit(0.0)).alias("near_next"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
