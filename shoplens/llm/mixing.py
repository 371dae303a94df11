"""Mixing sources to target weights: how often each document enters the training mix.

A source that should give 1.4 times its words takes every document once and some twice. Which
ones is decided by pivotal sampling: two documents with fractional chances meet, and chance
passes at random from one to the other until one of them is settled. Neighbours in length
meet first, so the words taken stay close to the target. What is left of each block of
documents meets the leftovers of the next blocks, in a tree.

One long document can be a large part of a small source. So the longest are settled first, and the
others' chances follow from the words that are still needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, free_name, numbered, stored, word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 256
# Documents above the first share of their source's words are settled first, then those above the next.
LONG_SHARES = (0.05, 0.01)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that the mix should take from it.

    Sources in order of their names, null last, have the weights in turn. They share as many
    words as there are; none gets more than ``most`` times its own, and the others share the rest.
    """
    by_name = (F.col("source").isNull(), F.col("source"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = numbered(totals, *by_name).withColumn("weight", weight)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        # Words for one unit of weight, once the sources that are full at this rate have theirs.
        at_most = F.col("source_size") * most
        is_full = F.col("weight") * rate >= at_most
        row = sources.agg(
            F.coalesce(F.sum(F.when(is_full, at_most)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)).alias("open"),
            F.count(F.when(is_full, 1)).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        rate, full = (total - row["given"]) / row["open"], row["full"]
    return sources.select("source", "source_size", F.least(F.col("weight") * rate, at_most.cast("double")).alias("target"))


def _settle(block):
    """Let the units of a block meet one after the other; at most one stays open.

    The state holds the open unit with its chance, and the settled ones.
    """
    unit = "struct<doc_id:bigint,source:string,size:bigint,copies:int,chance:double,number:bigint,draw:double>"
    start = F.struct(
        F.lit(None).cast(unit).alias("open"),
        F.array().cast(f"array<{unit}>").alias("settled"),
    )

    def meet(state, u):
        held = state["open"]
        p, q, draw = held["chance"], u["chance"], u["draw"]
        both = p + q
        # Under 1 in all, one takes the chance of both. Over it, one is taken and the other keeps the rest.
        first = F.when(both < 1, draw * both < p).otherwise(draw * (2 - both) >= 1 - q)
        stays, goes = F.when(first, held).otherwise(u), F.when(first, u).otherwise(held)
        settled = goes.withField("copies", goes["copies"] + (both >= 1).cast("int")).withField("chance", F.lit(0.0))
        rest = F.when(both < 1, both).otherwise(both - 1)
        return F.when(
            held.isNull(), F.struct(u.alias("open"), state["settled"].alias("settled"))
        ).otherwise(
            F.struct(stays.withField("chance", rest).alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))
        )

    return F.aggregate(block, start, meet)


def pivotal_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Settle ``copies`` (whole) and ``chance`` (of one more) of every unit; returns ``copies`` whole.

    ``units``: doc_id, source, size, copies, chance. Chances of one source add up to a number of
    extra copies that is kept but for its own fraction. Equal input gives equal output.
    """
    draw = (F.xxhash64("doc_id", F.lit(seed)) % 2**30 + 2**30) / 2**31
    # The longest come first, so the one left at the end is short.
    order = (F.col("source"), F.desc("size"), F.xxhash64("doc_id", F.lit(seed + 1)), F.col("doc_id"))
    left = numbered(units, *order).withColumn("draw", draw)
    last = left.agg(F.max("number")).first()[0]
    done, block = [], 1
    while last is not None:
        block *= BLOCK
        members = F.array_sort(F.collect_list(F.struct("number", F.struct(*units.columns, "number", "draw").alias("u"))))
        met = stored(
            left.filter("chance > 0")
            .groupBy("source", F.floor(F.col("number") / block).alias("block"))
            .agg(_settle(F.transform(members, lambda x: x["u"])).alias("met")),
            "pivot",
        )
        done += [left.filter("chance <= 0").drop("draw", "number"), met.select(F.inline("met.settled")).drop("draw", "number")]
        again = (F.xxhash64("doc_id", F.lit(seed + block)) % 2**30 + 2**30) / 2**31
        left = met.select("met.open.*").withColumn("draw", again)
        if block > last:
            break
    # One document of each source is left; its chance is drawn.
    done.append(left.withColumn("copies", F.col("copies") + (F.col("draw") < F.col("chance")).cast("int")).drop("draw", "number"))
    out = done[0]
    for x in done[1:]:
        out = out.unionByName(x)
    return out.drop("chance")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words, 0 for null), ``source_size``, ``target`` and
    ``copies`` (0 to ``most``). Rows that share ``doc_id`` and ``source`` are one unit. Documents
    without words are taken like others of their source, and a source without any word once.
    """
    sizes = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size")),
        "sizes",
    )
    targets = stored(source_targets(sizes, weights, most), "targets").withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    turn = F.coalesce(*[F.when(F.col("size") > share * F.col("source_size"), k) for k, share in enumerate(LONG_SHARES)], F.lit(len(LONG_SHARES)))
    units = stored(sizes.join(targets, same).select("doc_id", "source", "size", "target", turn.alias("turn")), "units")
    settled = units.select("doc_id", "source", "size", F.lit(0).alias("copies")).filter("false")
    for now in sorted(r[0] for r in units.select("turn").distinct().collect()):
        open_ = units.filter(F.col("turn") >= now).groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("open"), F.first("target").alias("target"))
        taken = settled.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
        share = F.when(F.col("open") > 0, (F.col("target") - F.coalesce("taken", F.lit(0))) / F.col("open")).otherwise(1.0)
        wanted = open_.join(taken, same, "left").select("of", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), share)).alias("wanted"))
        chances = (
            units.filter(F.col("turn") == now)
            .join(wanted, same)
            .select("doc_id", "source", "size", F.floor("wanted").cast("int").alias("copies"), (F.col("wanted") - F.floor("wanted")).alias("chance"))
        )
        settled = stored(settled.unionByName(pivotal_copies(chances)), "settled")
    return settled.join(targets, same).drop("of")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    unit, taken = free_name(docs, "unit"), free_name(docs, "taken")
    copies = mix(docs, weights, most).filter("copies > 0").select(F.struct("doc_id", "source").alias(unit), F.col("copies").alias(taken))
    same = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"))
    return (
        docs.join(copies, same.eqNullSafe(F.col(unit)))
        .withColumn(taken, F.explode(F.sequence(F.lit(1), F.col(taken))))
        .select(*[f"`{c}`" for c in docs.columns])
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    return mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
