"""Jobs about the market as a whole: its breadth, industry indexes, symbols that move together,
and the histories that need fetching again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import minus_span
from ..operators import momentum, peers, prices, rolling
from ..schemas import DEFAULT_RESOLUTION, DEFAULT_ZONE
from ..sources.storage import materialize
from .audit import latest_listing
from .context import LoadContext
from .lineage import profile_change_history
from .watermarks import ZERO_MICROS, request_end


def backfill_requests(
    spark: SparkSession,
    root: str,
    now=None,
    zone: str = DEFAULT_ZONE,
    end=None,
    factor: float = prices.BREAK_FACTOR,
) -> DataFrame:
    """A full-history candle request for every listed symbol whose stored prices break or lack
    trading days, with the number of both.

    Weekly loads resume after the last stored bar, so they repair neither. A break is an open that
    differs from the close before it by ``factor`` or more, as after a split that the vendor has
    since adjusted for. ``now``, ``zone`` and ``end`` set the end of the range as for weekly requests.
    """
    ctx = LoadContext(spark, root)
    candles = materialize(ctx.current_candles().select("symbol", "timestamp", "open", "close"))
    breaks = (
        prices.with_previous_close(candles)
        .where(prices.is_break(factor))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("breaks"))
    )
    missing = prices.missing_days(candles).groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"))
    return (
        breaks.join(missing, "symbol", "full")
        .join(latest_listing(ctx), "symbol", "left_semi")
        .select(
            "symbol",
            F.lit(DEFAULT_RESOLUTION).alias("resolution"),
            F.timestamp_micros(F.lit(ZERO_MICROS + 1_000_000)).alias("from_ts"),
            request_end(ctx, now, zone, end).alias("to_ts"),
            F.coalesce("breaks", F.lit(0)).alias("breaks"),
            F.coalesce("missing_days", F.lit(0)).alias("missing_days"),
        )
    )


def industry_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily index per currency and industry, starting from 100: each day's returns are weighted by
    the market capitalisation that the symbol's profile gave at that time.

    Versions of a profile and returns are put in one sequence per symbol, where the last version
    before a return is the one in force; no return is joined with all versions.
    """
    returns = prices.daily_returns(LoadContext(spark, root).current_candles())
    versions = profile_change_history(spark, root).select(
        "symbol",
        F.col("valid_from").alias("timestamp"),
        "job_run_id",
        F.struct("currency", "industry", F.col("market_capitalization").cast("double").alias("cap")).alias("version"),
    )
    # At equal times a version comes before the return; of two versions the later run's wins.
    order = (
        Window.partitionBy("symbol")
        .orderBy("timestamp", F.col("change").isNotNull(), "job_run_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weighted = (
        returns.unionByName(versions, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(order))
        .where(F.col("change").isNotNull() & (F.col("version.cap") > 0))
        .select("version.*", "timestamp", "change")
    )
    days = weighted.groupBy("currency", "industry", "timestamp").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("cap").alias("market_cap"),
        (F.sum(F.col("cap") * F.col("change")) / F.sum("cap")).alias("_mean"),
    )
    so_far = (
        Window.partitionBy("currency", "industry")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "currency", "industry", "timestamp", "members", "market_cap",
        (F.product(1 + F.col("_mean")).over(so_far) * 100).alias("level"),
    )


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange and trading day, how many symbols have a candle, closed higher, lower or equal
    to their last close, and set a new 52-week high or low.

    Symbols without a profile count under the exchange ''. A price of 0 or NULL is absent.
    """
    ctx = LoadContext(spark, root)
    close, low = (F.nullif(F.col(c), F.lit(0).cast("float")) for c in ("close", "low"))
    year = rolling.earlier_52wk()
    stepped = ctx.current_candles().select(
        "symbol", "timestamp", "high",
        close.alias("close"),
        low.alias("low"),
        F.last(close, ignorenulls=True).over(prices.earlier_candles()).alias("last_close"),
        F.max("high").over(year).alias("year_high"),
        F.min(low).over(year).alias("year_low"),
    )
    exchanges = ctx.current_profiles().select("symbol", "exchange")
    return (
        stepped.join(exchanges, "symbol", "left")
        .groupBy(F.coalesce("exchange", F.lit("")).alias("exchange"), "timestamp")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.count_if(F.col("close") > F.col("last_close")).alias("advancing"),
            F.count_if(F.col("close") < F.col("last_close")).alias("declining"),
            F.count_if(F.col("close") == F.col("last_close")).alias("unchanged"),
            F.count_if(F.col("high") > F.col("year_high")).alias("new_highs"),
            F.count_if(F.col("low") < F.col("year_low")).alias("new_lows"),
        )
    )


def closest_peers(spark: SparkSession, root: str, k: int = 10, min_days: int = 60) -> DataFrame:
    """For each symbol, the ``k`` others whose daily returns correlate best with its own over the
    last 52 weeks before the latest stored candle. Pairs with fewer than ``min_days`` shared days,
    or where one side never varies, do not count."""
    candles = materialize(
        LoadContext(spark, root).current_candles().select("symbol", "timestamp", "open", "close")
    )
    latest = candles.agg(F.max("timestamp")).scalar()
    recent = prices.daily_returns(candles).where(F.col("timestamp") > minus_span(latest))
    return peers.closest_peers(recent, k, min_days)


def split_adjusted_candles(spark: SparkSession, root: str, factor: float = prices.BREAK_FACTOR) -> DataFrame:
    """Stored candles without the jumps that share splits leave: older ones restated in today's shares."""
    return prices.split_adjusted(LoadContext(spark, root).current_candles(), factor)


def suspect_extremes(spark: SparkSession, root: str, factor: float = prices.SUSPECT_FACTOR) -> DataFrame:
    """Stored highs and lows that look like bad prints or absent prices, with how many 52-week rows rest on each."""
    return prices.suspect_extremes(LoadContext(spark, root).current_candles(), factor)


def high_momentum_backtest(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Month by month, the return of holding the ``1 / n`` of symbols nearest their 52-week high, next to that of holding all.

    Prices are restated for splits first, as a split would look like a fall from the high.
    """
    candles = prices.split_adjusted(LoadContext(spark, root).current_candles()).select("symbol", "timestamp", "high", "close")
    return momentum.high_momentum_backtest(materialize(candles), n)
