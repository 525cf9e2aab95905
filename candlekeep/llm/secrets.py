"""Secrets in documents, with built-in Spark expressions only.

Three kinds are the leftmost non-overlapping matches of fixed patterns: ``assign`` (a value
given to a name such as password or token), ``access`` (access key ids) and ``hex`` (long
hexadecimal strings). A match that is too short is dropped and its text isn't tried again.

Kind ``random`` adds other long tokens that look random. For each, the encoding is inferred
from its characters, and three tests ask whether a random string of that encoding could look
so: chi-squared for even use of the alphabet, runs above and below its middle, and serial
correlation. Small p-values say "not random". Which tokens to dismiss is decided by
false-discovery control over all tokens of about the same length: of those dismissed, at
most a share of ``FALSE_SHARE`` should be random. Short tokens, on which the tests have little
power, don't change what is dismissed among long ones.

Only texts with a match are taken apart; their matches become rows, so no text is limited in
how many it may have. Offsets count code points; the end is exclusive. A null text counts
as empty. Rows with the same id and text get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekeep.llm.texts import materialize, read_documents, small_table, text_or_empty

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""{NAMES}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A whole token of 20 or more characters with a digit. It may follow an equals sign: NAME=value.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+={0,2}"
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
BASE = ("assign", "access", "hex")
MIN_VALUE = 6
FALSE_SHARE = 0.05

#: Alphabets by encoding, in the order of their values.
HEX_DIGITS = "0123456789abcdef"
LOWER = "0123456789abcdefghijklmnopqrstuvwxyz"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"


def _matches(docs: DataFrame) -> DataFrame:
    """A row for each match in the texts of ``docs`` (doc_id, hash, text): kind, start, end, value."""
    parts = []
    for kind, pattern in PATTERNS.items():
        value = 1 if kind == "assign" else 0
        parts.append(
            F.struct(
                F.lit(kind).alias("kind"),
                F.split("text", pattern, -1).alias("between"),
                F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
                F.regexp_extract_all("text", F.lit(pattern), F.lit(value)).alias("value"),
            )
        )
    each = docs.select("doc_id", "hash", F.explode(F.array(*parts)).alias("k")).where(F.size("k.found") > 0)
    rows = each.select(
        "doc_id", "hash", F.col("k.kind").alias("kind"), F.posexplode(F.arrays_zip("k.between", "k.found", "k.value")).alias("nth", "m")
    ).where("m.found is not null")
    upto = W.partitionBy("doc_id", "hash", "kind").orderBy("nth")
    size = F.length("m.found")
    end = F.sum(F.length("m.between") + size).over(upto)
    return rows.select("doc_id", "hash", "kind", (end - size).alias("start"), end.alias("end"), F.col("m.value").alias("value"))


def _two_sided(z: Column) -> Column:
    """Chance of a normal value at least as far from 0 as ``z``, by a logistic approximation."""
    z = F.abs(z)
    return 2 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` (value, ...) with ``p``: the chance that a random string looks so uneven or ordered."""
    value = F.rtrim(F.col("value"), F.lit("="))
    encoding = (
        F.when(value.rlike("^[0-9a-f]+$"), F.lit(HEX_DIGITS))
        .when(value.rlike("^[0-9a-z]+$"), F.lit(LOWER))
        .when(value.rlike("^[0-9A-Z]+$"), F.lit(UPPER))
        .otherwise(F.lit(BASE64))
    )
    coded = tokens.withColumn("alphabet", encoding).withColumn(
        "codes", F.transform(F.split(value, ""), lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    )
    # A double's division by zero is an error under ANSI rules, so all divisors have a floor.
    a, n = F.length("alphabet"), F.size("codes").cast("double")
    middle = (a + 1) / 2
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    pairs = F.zip_with(F.expr("slice(codes, 1, size(codes) - 1)"), F.expr("slice(codes, 2, size(codes) - 1)"), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    squares = add(F.transform(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), 2)))
    high = F.size(F.filter("codes", lambda x: x > middle)).cast("double")
    changes = F.size(F.filter(pairs, lambda p: (p["x"] > middle) != (p["y"] > middle))).cast("double")
    product = add(F.transform(pairs, lambda p: (p["x"] - middle) * (p["y"] - middle)))
    measured = coded.withColumns(
        {"a": a.cast("double"), "n": n, "squares": squares, "high": high, "changes": changes, "product": product}
    )
    a, n = F.col("a"), F.col("n")
    free = a - 1
    chi = F.greatest(a / n * F.col("squares") - n, F.lit(0.0))
    z_chi = (F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    expected = 2 * F.col("high") * (n - F.col("high")) / n
    spread = F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25))
    z_runs = (F.col("changes") - expected) / F.sqrt(spread)
    z_serial = F.col("product") / ((a * a - 1) / 12) / F.sqrt(n - 1)
    uneven = F.when(z_chi > 0, _two_sided(z_chi) / 2).otherwise(0.5)
    p = F.least(3 * F.least(uneven, _two_sided(z_runs), _two_sided(z_serial)), F.lit(1.0))
    return measured.select(*tokens.columns, p.alias("p"))


def random_tokens(tokens: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The ``tokens`` (value, ...) that aren't dismissed as ordinary. The p-values are counted in fine
    steps per length class, so the control covers all tokens without sorting them."""
    step = F.floor(-20 * F.log10(F.greatest(F.col("p"), F.lit(1e-12)))).cast("int")
    tested = materialize(randomness(tokens).withColumns({"step": step, "size_class": F.floor(F.log2(F.length("value"))).cast("int")}))
    counts = tested.groupBy("size_class", "step").count()
    smaller = F.sum("count").over(W.partitionBy("size_class").orderBy(F.desc("step")))
    total = F.sum("count").over(W.partitionBy("size_class"))
    limits = (
        counts.withColumn("passes", F.pow(F.lit(10.0), -F.col("step") / 20) <= false_share * smaller / total)
        .where("passes")
        .groupBy("size_class")
        .agg(F.min("step").alias("dismissed_from"))
    )
    return (
        tested.join(small_table(limits), "size_class", "left")
        .where("dismissed_from is null or step < dismissed_from")
        .select(*tokens.columns)
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the number of matches of each kind of BASE, their digest, and all spans."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("hash", F.xxhash64("text"))
    anything = rf"""{NAMES}["']?\x20*[:=]|{ACCESS}|{HEX}|{TOKEN}"""
    matches = materialize(_matches(texts.where(F.col("text").rlike(anything)).dropDuplicates(["doc_id", "hash"])))
    base = matches.where(f"kind != 'random' and (kind != 'assign' or length(value) >= {MIN_VALUE})")
    spans = base.union(random_tokens(matches.where("kind = 'random'")))
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    text = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    is_base = lambda s: s["kind"] != "random"
    by_text = spans.groupBy("doc_id", "hash").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE),
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("found"),
    )
    by_text = by_text.select(
        F.col("doc_id").alias("id"), F.col("hash").alias("of"), *(f"n_{k}" for k in BASE), text(F.filter("found", is_base)).alias("base"), text(F.col("found")).alias("spans")
    )
    keys = texts.select("doc_id", "hash")
    return keys.join(by_text, keys["doc_id"].eqNullSafe(by_text["id"]) & (F.col("hash") == F.col("of")), "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_documents(spark, root))
