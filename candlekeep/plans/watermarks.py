"""Where each symbol resumes: watermarks, the next run's request ranges, and
symbols that fall behind."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import local_midnight_before
from ..schemas import DEFAULT_RESOLUTION, DEFAULT_ZONE
from .audit import latest_listing
from .context import LoadContext

# The zero instant 0001-01-01T00:00:00Z in epoch microseconds.
ZERO_MICROS = -62_135_596_800_000_000


def _instant(value) -> Column:
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return F.timestamp_micros(F.lit((value - epoch) // _dt.timedelta(microseconds=1)))
    return F.lit(value).cast("timestamp")


def _last_ledger_time(ctx: LoadContext):
    """Default 'now': the latest time recorded in the ledger (one value)."""
    return ctx.landing.job_runs.agg(F.max("modified").alias("m")).first()["m"]


def watermarks(ctx: LoadContext) -> DataFrame:
    """Symbols of the latest successful listing with their last stored bar,
    or the zero instant."""
    latest = ctx.current_candles().groupBy("symbol").agg(F.max("timestamp").alias("_latest"))
    return latest_listing(ctx).join(latest, "symbol", "left").select(
        "symbol",
        F.coalesce("_latest", F.timestamp_micros(F.lit(ZERO_MICROS))).alias("watermark"),
    )


def symbol_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Each listed symbol's watermark: its latest stored bar or the zero time."""
    return watermarks(LoadContext(spark, root))


def request_end(ctx: LoadContext, now, zone: str, end) -> Column:
    """The last instant that candle requests ask for: ``end`` if given, else local midnight (in
    ``zone``) at the start of the day before ``now``'s, by default the latest time in the ledger."""
    if end is not None:
        return _instant(end)
    return local_midnight_before(_instant(_last_ledger_time(ctx) if now is None else now), zone)


def resume_ranges(marks: DataFrame, first: Column, last: Column) -> DataFrame:
    """symbol, resolution, from_ts and to_ts of a candle request per row of ``marks``; a reversed range is swapped."""
    ranged = marks.select("symbol", first.alias("_from"), last.alias("_to"))
    return ranged.select(
        "symbol",
        F.lit(DEFAULT_RESOLUTION).alias("resolution"),
        F.least("_from", "_to").alias("from_ts"),
        F.greatest("_from", "_to").alias("to_ts"),
    )


def after_watermark() -> Column:
    """One second after the column watermark, or after the zero instant."""
    return F.coalesce("watermark", F.timestamp_micros(F.lit(ZERO_MICROS))) + F.expr("INTERVAL 1 SECOND")


def request_ranges(
    spark: SparkSession,
    root: str,
    now=None,
    zone: str = DEFAULT_ZONE,
    start=None,
    end=None,
) -> DataFrame:
    """The candle requests the next weekly run would send, one per listed symbol.

    from_ts resumes one second after the watermark unless ``start`` is given;
    to_ts is local midnight (in ``zone``) at the start of the day before
    ``now``'s local date unless ``end`` is given; a reversed range is swapped.
    ``now`` defaults to the latest time in the ledger.
    """
    ctx = LoadContext(spark, root)
    marks = watermarks(ctx)
    first = _instant(start) if start is not None else after_watermark()
    return resume_ranges(marks, first, request_end(ctx, now, zone, end))


def stale_watermarks(spark: SparkSession, root: str, as_of=None, max_days: int = 7) -> DataFrame:
    """Listed symbols whose watermark is more than ``max_days`` whole days
    before ``as_of`` (default: the latest time in the ledger)."""
    ctx = LoadContext(spark, root)
    as_of = _last_ledger_time(ctx) if as_of is None else as_of
    at = F.unix_micros(_instant(as_of))
    lag_us = at - F.unix_micros("watermark")
    return (
        watermarks(ctx)
        .where(lag_us > F.lit(max_days * 86_400_000_000))
        .select("symbol", "watermark", F.floor(lag_us / F.lit(86_400_000_000)).cast("long").alias("lag_days"))
    )
