"""Grouping spelling variants of words by the rotations of a permuterm index.

Two words are near if they differ by exactly one inserted, deleted or replaced character. A word's
form is its most frequent near word, if that is at least ``DOMINANCE`` times as frequent as the word
(ties: the smaller in code-point order). Following forms to the last one gives a word's root.

1. Each distinct word is marked with a terminator, and all rotations of it are made. The rotation
   that starts right after a character ends with that character: ``wo[r]d`` gives ``d|wor``, and
   without its last character ``d|wo``. Words of one length that differ only there share this
   prefix, and the word that lacks the character has the prefix as a whole rotation.
2. Rotations are sorted by that prefix, and each group is scanned once. It holds at most one whole
   rotation and one word per character of the alphabet, so groups are small however many
   documents there are, and no table of pairs is needed: every word takes the number of the
   others and the best of them.
3. Roots are found by doubling: every step replaces a word's pointer by its pointer's pointer.
   Frequencies at least double along a chain, so a few steps reach all ends.

A character deleted from a run of equal ones leaves the same word wherever it stood; only the first
of the run counts, so each near word counts once. Words that contain the terminator, null and
empty words are ignored. An empty table gives an empty one. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekeep.llm.texts import materialize

#: Maximal runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2
TERMINATOR = "|"


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in every text; A to Z become lower case."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and its number of occurrences n, for words that are long and frequent enough."""
    long = words.where((F.length("word") >= min_length) & ~F.contains("word", F.lit(TERMINATOR)))
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def rotations(counted: DataFrame) -> DataFrame:
    """Rows (prefix, whole, first, word, n): each rotation of each marked word, whole or without its last character.
    ``first`` says that the character before the one left out is another."""
    size = F.length("word")
    marked = counted.where(size > 0).select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    after = F.expr("substring(word, at + 1)")
    whole = F.concat(after, F.lit(TERMINATOR), F.expr("left(word, at)"))
    cut = F.concat(after, F.lit(TERMINATOR), F.expr("left(word, at - 1)"))
    first = F.expr("at = 1 or substring(word, at, 1) != substring(word, at - 1, 1)")
    both = F.array(
        F.struct(whole.alias("prefix"), F.lit(True).alias("whole"), F.lit(True).alias("first")),
        F.when(F.col("at") > 0, F.struct(cut.alias("prefix"), F.lit(False).alias("whole"), first.alias("first"))),
    )
    return marked.select("word", "n", F.explode(both).alias("r")).where("r is not null").select("r.prefix", "r.whole", "r.first", "word", "n")


def near_words(counted: DataFrame) -> DataFrame:
    """word, its number of near words and the most frequent of them with its n; only words that have any."""
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.col("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("n", "word")
    scanned = rotations(counted).select(
        "word",
        "n",
        "whole",
        "first",
        F.count(F.lit(1)).over(ranked).alias("size"),
        F.count_if("whole").over(ranked).alias("wholes"),
        F.count_if(~F.col("whole") & F.col("first")).over(ranked).alias("firsts"),
        F.first(member).over(ranked).alias("top"),
        F.nth_value(member, 2).over(ranked).alias("second"),
    )
    others = F.when(F.col("whole"), F.col("firsts")).otherwise(F.col("size") - F.col("wholes") - 1 + F.when(F.col("first"), F.col("wholes")).otherwise(0))
    best = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    found = scanned.where("size > 1").select("word", others.alias("near"), F.struct((-best.getField("n")).alias("n"), best.getField("word").alias("word")).alias("best"))
    summed = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return summed.select("word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.n")).alias("near_n"))


def follow(forms: DataFrame) -> DataFrame:
    """word and root for every word that has a form, from (word, form)."""
    pointers = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(pointers.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        pointers = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return pointers


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """One row per distinct word of ``words`` (one row per occurrence): word, form, root, n, n_near, form_n."""
    counted = materialize(word_counts(words, min_length, min_count))
    near = near_words(counted).withColumnRenamed("word", "of")
    enough = F.col("near_n") >= dominance * F.col("n")
    judged = materialize(
        counted.join(near, counted["word"] == near["of"], "left").select(
            "word",
            F.when(enough, F.col("near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, F.col("near_n")).alias("form_n"),
        )
    )
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
