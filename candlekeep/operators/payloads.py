"""Decoding and validating the landed vendor bodies.

Bodies are decoded with fixed schemas by ``from_json`` (JVM-side, no Python).
A body that is NULL, truncated, followed by anything but white space, or not a
JSON object is flagged ``corrupt`` rather than silently turning into NULL
fields, so a load can fail its run. A field of another type than expected is
NULL by itself and leaves the body's other fields alone.

``from_json`` stops reading after the first complete value. So that it reads the
whole text, a body is decoded as the first of two entries of a JSON list, the second
being an end mark: only a body that is exactly one value leaves the mark in second place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import epoch_to_instant, text_to_date, to_float
from ..schemas import (
    CANDLE_MEASURES,
    CANDLE_PAYLOAD_SCHEMA,
    LISTING_ENTRY_SCHEMA,
    PROFILE_PAYLOAD_SCHEMA,
    PROFILE_TEXT_FIELDS,
)

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of body"

#: Landed rows of one (run, symbol) from which on they are reduced before they are brought together.
CROWDED_ROWS = 1000


def _decode(data: Column, schema: T.StructType) -> Column:
    """The list of the decoded body and the end mark; NULL or of another shape for a corrupt body."""
    marked = T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())])
    return F.from_json(F.concat(F.lit("["), data, F.lit(f',{{"{_END}":true}}]')), T.ArrayType(marked), _JSON_OPTIONS)


def _corrupt(decoded: Column) -> Column:
    """True when the body is NULL or not exactly one JSON object."""
    whole = (F.size(decoded) == 2) & decoded[0].isNotNull() & decoded[1][_END]
    return ~F.coalesce(whole, F.lit(False))


def _spread(landed: DataFrame, *values: str) -> DataFrame:
    """The landed rows, those of a (run, symbol) together, passed on as they are read: no task sorts or holds the bodies
    of the part of a file that it reads.

    Of a (run, symbol) with more than ``CROWDED_ROWS`` rows only the least and the greatest are passed on, picked where
    they are read: these two still tell whether all are the same, and so many rows never meet in one task. Rows are counted
    right away, from two short columns, as such a case is rare and costs steps of its own.
    """
    landed = landed.select("job_run_id", "symbol", *values)
    counted = landed.groupBy(F.col("job_run_id").alias("_run"), F.col("symbol").alias("_symbol")).count()
    crowded = counted.where(F.col("count") > CROWDED_ROWS).drop("count")
    if not crowded.isEmpty():
        # It has less than a thousandth of the rows, so each task gets it whole.
        crowded = F.broadcast(crowded)
        same = F.col("job_run_id").eqNullSafe(F.col("_run")) & F.col("symbol").eqNullSafe(F.col("_symbol"))
        row = F.struct(*values)
        ends = landed.join(crowded, same, "left_semi").groupBy("job_run_id", "symbol").agg(F.array(F.min(row), F.max(row)).alias("_ends"))
        landed = landed.join(crowded, same, "left_anti").unionByName(ends.select("job_run_id", "symbol", F.inline("_ends")))
    return landed.repartition("job_run_id", "symbol")


# ---------------------------------------------------------------- listing

def decode_symbols(landed_symbols: DataFrame) -> DataFrame:
    """Listing entries: the symbol comes from the JSON, not the column."""
    j = _decode(F.col("data"), LISTING_ENTRY_SCHEMA)
    d = landed_symbols.select("job_run_id", F.col("data"), j.alias("j"))
    bad = _corrupt(F.col("j"))
    return d.select(
        "job_run_id",
        F.when(~bad, F.col("j")[0]["symbol"]).alias("symbol"),
        F.when(~bad, F.col("j")[0]["displaySymbol"]).alias("display_symbol"),
        F.when(~bad, F.col("j")[0]["description"]).alias("description"),
        bad.alias("corrupt"),
    )


def valid_symbols(decoded_symbols: DataFrame) -> DataFrame:
    """Entries with a present, non-empty symbol; spaces and case pass as is."""
    return decoded_symbols.where(
        ~F.col("corrupt") & F.col("symbol").isNotNull() & (F.col("symbol") != "")
    ).select("job_run_id", "symbol", "display_symbol", "description")


def typed_symbols(valid: DataFrame) -> DataFrame:
    """Staged symbol columns; absent texts default to ''."""
    return valid.select(
        "job_run_id",
        "symbol",
        F.coalesce("display_symbol", F.lit("")).alias("display_symbol"),
        F.coalesce("description", F.lit("")).alias("description"),
    )


def distinct_symbol_rows(landed_symbols: DataFrame) -> DataFrame:
    """Exact repeated landed listing rows count once."""
    return landed_symbols.select("job_run_id", "symbol", "data").distinct()


def duplicate_listing_symbols(landed_symbols: DataFrame) -> DataFrame:
    """Per run, symbols that more than one valid listing entry names, exact
    repeats included. Output: job_run_id, symbol, entries."""
    return (
        valid_symbols(decode_symbols(landed_symbols))
        .groupBy("job_run_id", "symbol")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
    )


def offered_symbols(landed_symbols: DataFrame) -> DataFrame:
    """Per run, the typed listing entries it offers to the staged symbols.

    A run whose listing repeats a symbol, even in exactly the same entry, offers
    nothing: its listing key is broken and the load fails. Output: job_run_id,
    symbol, display_symbol, description, one row per symbol.
    """
    counted = typed_symbols(valid_symbols(decode_symbols(landed_symbols))).groupBy("job_run_id", "symbol").agg(
        F.first("display_symbol").alias("display_symbol"),
        F.first("description").alias("description"),
        F.count(F.lit(1)).alias("_n"),
    )
    broken = counted.where(F.col("_n") > 1).select("job_run_id").distinct()
    return counted.drop("_n").join(broken, "job_run_id", "left_anti")


# ---------------------------------------------------------------- candles

def decode_candles(landed_candles: DataFrame, measure_type: str = "float") -> DataFrame:
    """The six parallel arrays of each candle body, with the status field.

    Measures are narrowed to ``measure_type`` (float as staged, or double to
    see the value as landed)."""
    j = _decode(F.col("data"), CANDLE_PAYLOAD_SCHEMA)
    d = landed_candles.select(
        "job_run_id", "symbol", "from_ts", "to_ts", "data", j.alias("j")
    )
    bad = _corrupt(F.col("j"))
    cols = [
        "job_run_id",
        "symbol",
        "from_ts",
        "to_ts",
        F.when(~bad, F.col("j")[0]["s"]).alias("status"),
        F.when(~bad, F.col("j")[0]["t"]).alias("t"),
    ]
    for letter, name in CANDLE_MEASURES:
        cols.append(
            F.when(~bad, F.transform(F.col("j")[0][letter], lambda x: x.cast(measure_type))).alias(name)
        )
    cols.append(bad.alias("corrupt"))
    return d.select(*cols)


def _length(c: str) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


def check_arrays(decoded: DataFrame) -> DataFrame:
    """Adds n_bars, mismatch and valid to decoded candle payloads.

    mismatch is the first of open, high, low, close, volume whose array length
    (0 when absent) differs from the timestamp array's; an empty payload is
    valid and yields no bars.
    """
    n = _length("t")
    mismatch = F.lit(None).cast("string")
    for _, name in reversed(CANDLE_MEASURES):
        mismatch = F.when(_length(name) != n, F.lit(name)).otherwise(mismatch)
    mismatch = F.when(n == 0, F.lit(None).cast("string")).otherwise(mismatch)
    return decoded.withColumn("n_bars", n.cast("int")).withColumn(
        "mismatch", mismatch
    ).withColumn("valid", F.col("mismatch").isNull())


def distinct_candle_rows(landed_candles: DataFrame) -> DataFrame:
    """Exact repeated landed rows count once (collapsed map-side first)."""
    return landed_candles.select(
        "job_run_id", "symbol", "from_ts", "to_ts", "data"
    ).distinct()


def checked_candle_payloads(landed_candles: DataFrame) -> DataFrame:
    """Distinct, decodable candle payloads with their array check."""
    decoded = decode_candles(distinct_candle_rows(landed_candles))
    return check_arrays(decoded.where(~F.col("corrupt")))


def single_candle_rows(landed_candles: DataFrame) -> DataFrame:
    """The landed row of each (run, symbol) that landed just one, exact repeats aside.

    Rows are compared by a SHA-256 digest of their body, so a body is shuffled once and only with its own
    (run, symbol).
    """
    body = F.sha2(F.coalesce(F.concat(F.lit("+"), "data"), F.lit("")), 256)
    row = F.struct("from_ts", "to_ts", F.unhex(body).alias("body"))
    landed = _spread(landed_candles, "from_ts", "to_ts", "data").groupBy("job_run_id", "symbol").agg(
        *[F.min(c).alias(c) for c in ("from_ts", "to_ts", "data")], F.min(row).alias("_least"), F.max(row).alias("_most")
    )
    return landed.where(F.col("_least").eqNullSafe(F.col("_most"))).drop("_least", "_most")


def unnest_candles(landed_candles: DataFrame, repeated_only: bool = False) -> DataFrame:
    """One row per array position of every valid payload, or only of payloads that
    repeat a timestamp.

    A (run, symbol) landed with two different bodies is ambiguous and yields
    nothing. Timestamps are epoch seconds read as UTC instants; measures are
    narrowed to float and a NULL element becomes 0.
    """
    payloads = check_arrays(decode_candles(single_candle_rows(landed_candles)))
    whole = ~F.col("corrupt") & F.col("valid") & (F.col("n_bars") > 0)
    if repeated_only:
        whole = whole & (F.size(F.array_distinct("t")) < F.col("n_bars"))
    bars = F.arrays_zip(F.col("t").alias("t"), *[F.col(name).alias(name) for _, name in CANDLE_MEASURES])
    # Not a filter: Spark would move it below the decoding and decode each body again for it.
    zipped = payloads.select("job_run_id", "symbol", F.posexplode(F.when(whole, bars)).alias("position", "bar"))
    return zipped.select(
        "job_run_id",
        "symbol",
        F.col("position").cast("int").alias("position"),
        epoch_to_instant("bar.t").alias("timestamp"),
        *[
            F.coalesce(F.col(f"bar.{name}"), F.lit(0.0).cast("float")).alias(name)
            for _, name in CANDLE_MEASURES
        ],
    )


def last_write_wins(unnested: DataFrame) -> DataFrame:
    """One bar per (run, symbol, timestamp): the highest array position survives."""
    w = Window.partitionBy("job_run_id", "symbol", "timestamp").orderBy(
        F.col("position").desc()
    )
    return (
        unnested.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", "position")
    )


# ---------------------------------------------------------------- profiles

def decode_profiles(landed_profiles: DataFrame) -> DataFrame:
    """Profile fields as text and the two numbers as float; symbol is the
    requested one (the column)."""
    j = _decode(F.col("data"), PROFILE_PAYLOAD_SCHEMA)
    d = landed_profiles.select("job_run_id", "symbol", "data", j.alias("j"))
    bad = _corrupt(F.col("j"))
    cols = ["job_run_id", "symbol"]
    texts = {dst: F.when(~bad, F.col("j")[0][src]) for src, dst in PROFILE_TEXT_FIELDS}
    for name in ("country", "currency", "exchange", "name", "ticker", "ipo"):
        cols.append(texts[name].alias(name))
    cols.append(to_float(F.when(~bad, F.col("j")[0]["marketCapitalization"])).alias("market_capitalization"))
    cols.append(to_float(F.when(~bad, F.col("j")[0]["shareOutstanding"])).alias("share_outstanding"))
    for name in ("logo", "phone", "web_url", "industry"):
        cols.append(texts[name].alias(name))
    cols.append(bad.alias("corrupt"))
    return d.select(*cols)


def typed_profiles(landed_profiles: DataFrame) -> DataFrame:
    """Per run and requested symbol, the twelve staged profile values.

    Distinct rows with a JSON-object body; a symbol landed with two different
    bodies yields nothing. Absent texts become '', absent numbers 0, and the
    IPO a date only when it is a real yyyy-MM-dd calendar date.
    """
    rows = _spread(landed_profiles, "data").distinct()
    decoded = decode_profiles(rows).withColumn(
        "_bodies", F.count(F.lit(1)).over(Window.partitionBy("job_run_id", "symbol"))
    )
    single = decoded.where((F.col("_bodies") == 1) & ~F.col("corrupt"))

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return single.select(
        "job_run_id",
        "symbol",
        text("country").alias("country"),
        text("currency").alias("currency"),
        text("exchange").alias("exchange"),
        text("name").alias("name"),
        text("ticker").alias("ticker"),
        text_to_date("ipo").alias("ipo"),
        F.coalesce("market_capitalization", F.lit(0.0).cast("float")).alias("market_capitalization"),
        F.coalesce("share_outstanding", F.lit(0.0).cast("float")).alias("shares_outstanding"),
        text("logo").alias("logo"),
        text("phone").alias("phone"),
        text("web_url").alias("web_url"),
        text("industry").alias("industry"),
    )


# ---------------------------------------------------------------- all bodies

def undecodable_payloads(
    landed_symbols: DataFrame, landed_candles: DataFrame, landed_profiles: DataFrame
) -> DataFrame:
    """Distinct landed rows, in any landing table, whose body is not one JSON object."""

    def bad_rows(df: DataFrame, source: str, schema, extra: list[str]) -> DataFrame:
        rows = df.select("job_run_id", "symbol", *extra, "data").distinct()
        return rows.where(_corrupt(_decode(F.col("data"), schema))).select(
            F.lit(source).alias("source"),
            "job_run_id",
            "symbol",
            F.length("data").cast("int").alias("data_length"),
        )

    return (
        bad_rows(landed_symbols, "symbols", LISTING_ENTRY_SCHEMA, [])
        .unionByName(bad_rows(landed_candles, "candles", CANDLE_PAYLOAD_SCHEMA, ["from_ts", "to_ts"]))
        .unionByName(bad_rows(landed_profiles, "profiles", PROFILE_PAYLOAD_SCHEMA, []))
    )
