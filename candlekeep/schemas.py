"""Fixed schemas and constants shared by every operator.

Payload schemas follow the market-data vendor's public JSON field names; the
staged schemas are the typed tables the loader maintains.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The trailing 52-week window: exactly 364 days of 86,400 seconds, no time zone.
SPAN_SECONDS = 364 * 86_400
SPAN_MICROS = SPAN_SECONDS * 1_000_000

# A symbol that has never been loaded resumes from the zero instant.
ZERO_TIME = _dt.datetime(1, 1, 1, tzinfo=_dt.timezone.utc)

# Bar size requested from the vendor; it is not part of the candle key.
DEFAULT_RESOLUTION = "D"
DEFAULT_ZONE = "America/Chicago"

# Decoding schemas for the landed JSON bodies (vendor field names, case-sensitive).
# Numbers are read as double and narrowed to float afterwards.

LISTING_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("displaySymbol", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

CANDLE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("t", T.ArrayType(T.LongType())),
        T.StructField("o", T.ArrayType(T.DoubleType())),
        T.StructField("h", T.ArrayType(T.DoubleType())),
        T.StructField("l", T.ArrayType(T.DoubleType())),
        T.StructField("c", T.ArrayType(T.DoubleType())),
        T.StructField("v", T.ArrayType(T.DoubleType())),
    ]
)

PROFILE_TEXT_FIELDS = (
    ("country", "country"),
    ("currency", "currency"),
    ("exchange", "exchange"),
    ("name", "name"),
    ("ticker", "ticker"),
    ("ipo", "ipo"),
    ("logo", "logo"),
    ("phone", "phone"),
    ("weburl", "web_url"),
    ("finnhubIndustry", "industry"),
)

PROFILE_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(src, T.StringType()) for src, _ in PROFILE_TEXT_FIELDS]
    + [
        T.StructField("marketCapitalization", T.DoubleType()),
        T.StructField("shareOutstanding", T.DoubleType()),
    ]
)

# Candle measures in payload order (field letter, staged column).
CANDLE_MEASURES = (("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume"))
MEASURE_COLUMNS = tuple(name for _, name in CANDLE_MEASURES)

SYMBOL_VALUE_COLUMNS = ("display_symbol", "description")

PROFILE_VALUE_COLUMNS = (
    "country",
    "currency",
    "exchange",
    "name",
    "ticker",
    "ipo",
    "market_capitalization",
    "shares_outstanding",
    "logo",
    "phone",
    "web_url",
    "industry",
)

STAT_COLUMNS = ("high_52wk", "low_52wk", "volume_52wk_avg", "timestamp_52wk_count")

# Staged tables.
SYMBOLS_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("display_symbol", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

CANDLES_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in MEASURE_COLUMNS]
    + [
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ipo", T.DateType()),
        T.StructField("market_capitalization", T.FloatType()),
        T.StructField("shares_outstanding", T.FloatType()),
        T.StructField("logo", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("web_url", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

CANDLES_52WK_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("high_52wk", T.FloatType()),
        T.StructField("low_52wk", T.FloatType()),
        T.StructField("volume_52wk_avg", T.FloatType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in MEASURE_COLUMNS]
    + [
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("timestamp_52wk_count", T.IntegerType()),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_definition_id", T.LongType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("success", T.BooleanType()),
    ]
)
