"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words by weight, but at most ``max_repeats``
times what it holds; what it cannot take is shared among the others by weight.
Within a source, longer documents are wanted more often than fragments: each
length class (a doubling of the number of words) is expected ``2 ** LONGER``
times as often as the class below, up to ``max_repeats``. Of a document that is
expected 2.3 times, two copies are certain; the other 0.3 is its inclusion
probability in a sample of fixed size (in words): documents are ranked by their
random odds divided by their inclusion odds and taken from the smallest rank
until the words that are missing are reached.

Ranks are never sorted as a whole: their words are summed in ``BINS`` bins per
source, and only the bin in which the sample ends is ordered. The result of
planning is one row per source and length class with the source's cut; applying it is a map over the
documents, so texts are not shuffled and a source may hold any part of all rows.

A null text counts as empty, a null source is a source of its own and comes
last. Equal ranks are ordered by document id. Random numbers come from a hash of
the id, so reruns agree, and repeated rows of one id are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekeep.llm.texts import WORD, materialize, read_documents, small_table, text_or_empty

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: How much more often a document is wanted that has twice as many words, as a power of two.
LONGER = 0.25
BINS = 4096


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source of (source, size): its words, and the words it is to give.

    Sources in order of their name take the weights in turn. The common level is
    found from the sources ordered by the level at which each is full."""
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * max_repeats)
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    full = weighted.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "full", F.col("most") * weight_left <= F.col("weight") * (F.col("total") - before)
    )
    given = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    level = (F.col("total") - given) / F.nullif(sharing, F.lit(0))
    return full.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most").cast("double"))
        .otherwise(F.col("weight") * level)
        .alias("target"),
    )


def length_class(size: str = "size") -> Column:
    """0 for up to one word, and one more for each doubling."""
    return F.length(F.bin(F.col(size))) - 1


def expected_copies(classes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``classes`` (source, class, size: all words of the class) with the source's size and target, and how
    often each document of the class is expected in the mix.

    As with sources, the common level is found from the classes ordered by the level at which each is full."""
    targets = source_targets(classes, weights, max_repeats)
    source = W.partitionBy("source")
    falling = source.orderBy(F.col("class").desc())
    above = F.coalesce(F.sum("size").over(falling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("wanted") * F.col("size")).over(falling.rowsBetween(0, W.unboundedFollowing))
    full = (
        classes.join(targets, _same_source(classes, targets))
        .drop(targets["source"])
        .withColumn("wanted", F.pow(F.lit(2.0), LONGER * F.col("class")))
        .withColumn("full", F.col("wanted") * (F.col("target") - max_repeats * above) >= max_repeats * rest)
    )
    given = F.sum(F.when(F.col("full"), max_repeats * F.col("size")).otherwise(0)).over(source)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("wanted") * F.col("size"))).over(source)
    level = F.coalesce((F.col("target") - given) / F.nullif(sharing, F.lit(0.0)), F.lit(0.0))
    return full.withColumn("expected", F.when(F.col("full"), F.lit(float(max_repeats))).otherwise(F.col("wanted") * level)).drop("wanted", "full")


def _rank(inclusion: Column) -> Column:
    """Random odds of a column doc_id over inclusion odds."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mix")), 11) + 0.5) / float(2**53)
    return (u / (1 - u)) * (1 - inclusion) / F.nullif(inclusion, F.lit(0.0))


def _bin(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * BINS).cast("int")


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def plan_mix(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source and length class of (doc_id, source, size): the source's size and target, certain
    copies, inclusion probability of one more, and the last rank and id that the source's sample takes."""
    sized = sized.withColumn("class", length_class())
    classes = materialize(sized.groupBy("source", "class").agg(F.sum("size").alias("size")))
    whole = F.least(F.floor(F.col("expected") + 1e-9), F.lit(max_repeats)).cast("int")
    shares = small_table(
        expected_copies(classes, weights, max_repeats)
        .withColumn("whole", whole)
        .withColumn("inclusion", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
        .withColumn("missing", F.sum(F.col("inclusion") * F.col("size")).over(W.partitionBy("source")))
        .drop("size", "expected")
    )
    ranked = (
        sized.join(shares, _same_source(sized, shares) & (sized["class"] == shares["class"]))
        .drop(shares["source"], shares["class"])
        .where("inclusion > 0 and size > 0")
        .withColumn("rank", _rank(F.col("inclusion")))
        .withColumn("bin", _bin(F.col("rank")))
    )
    sums = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    upto = F.sum("words").over(W.partitionBy("source").orderBy("bin"))
    last_bin = small_table(
        sums.withColumn("before", upto - F.col("words"))
        .where("before < missing and before + words >= missing")
        .select("source", "bin", "before")
    )
    ending = ranked.join(last_bin, _same_source(ranked, last_bin) & (ranked["bin"] == last_bin["bin"])).select(
        ranked["source"], "rank", "doc_id", "size", "missing", "before"
    )
    taken = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("rank", "doc_id")) - F.col("size") / 2
    cuts = (
        ending.withColumn("inside", taken <= F.col("missing"))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("inside"), F.struct("rank", "doc_id"))).alias("last"),
            F.min(F.struct("rank", "doc_id")).alias("first"),
        )
    )
    return small_table(
        shares.join(cuts, _same_source(shares, cuts), "left").select(
            shares["source"], "class", "source_size", "target", "whole", "inclusion", "last", "first"
        )
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size, ...) with a struct column ``mix``: source_size, target and copies of each row."""
    plan = plan.select(F.col("source").alias("mix_source"), F.col("class").alias("mix_class"), F.struct("source_size", "target", "whole", "inclusion", "last", "first").alias("mix"))
    same = docs["source"].eqNullSafe(plan["mix_source"]) & (length_class() == plan["mix_class"])
    joined = docs.join(plan, same, "left").drop("mix_source", "mix_class")
    m = F.col("mix")
    here = F.struct(_rank(m["inclusion"]).alias("rank"), F.col("doc_id"))
    sampled = (m["inclusion"] > 0) & F.when(m["last"].isNotNull(), here <= m["last"]).otherwise(
        F.coalesce(here < m["first"], F.lit(True))
    )
    return joined.withColumn(
        "mix", F.struct(m["source_size"], m["target"], (m["whole"] + sampled.cast("int")).alias("copies"))
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    # Rows travel as one column, so that no column of theirs can clash with the plan's.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
    taken = with_copies(rows, plan_mix(sized, weights, max_repeats)).where("mix.copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = materialize(
        read_documents(spark, root).select("doc_id", "source", word_count().alias("size"))
    )
    return with_copies(sized, plan_mix(sized)).select(
        "doc_id",
        "size",
        F.col("mix.source_size"),
        F.col("mix.target"),
        (F.col("mix.copies") * F.col("size")).alias("taken"),
    )
