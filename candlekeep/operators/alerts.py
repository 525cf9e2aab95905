"""Alerts for new 52-week highs and lows, judged after each run as the candles then stood.

A run judges each symbol that it changes by the symbol's latest candle: is its high above every
high of the 52 weeks before it, or its low below every low? Stored candles change later, so
the question is put to the versions that were in force after that run.

Looking up a year of versions for every run would be costly, and few runs raise an alert. Each
candle therefore first gets a bound from all versions of the year before it, in one window. Only what
passes the bound is compared with the versions in force.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import micros, run_order_key
from ..schemas import SPAN_MICROS
from .rolling import before_window, by_time, time_block

CANDLE = ("symbol", "timestamp")


def _versions(changes: DataFrame) -> DataFrame:
    """What each run wrote: high and low (lows negated, so that for both a larger value breaks the
    extreme), from ``run`` until the run that wrote the candle next. Values not above 0 are absent."""

    def known(price: str) -> Column:
        return F.when(F.col(price) > 0, F.col(price))

    runs = Window.partitionBy(*CANDLE).orderBy("run")
    return (
        changes.withColumn("run", run_order_key("run_created"))
        .select(*CANDLE, "run", known("high").alias("high"), (-known("low")).alias("low"))
        .withColumn("until", F.lead("run").over(runs))
    )


def _greatest_before(candles: pa.Table) -> pa.Table:
    """One symbol's candles with the greatest values of the 52 weeks before each."""
    candles, time = by_time(candles)
    for side in ("high", "low"):
        bound = before_window(np.fmax, candles[side].to_numpy().astype("float64"), time)
        candles = candles.append_column(f"{side}_bound", pa.array(bound.astype("float32"), from_pandas=True))
    return candles.drop_columns(["high", "low"])


def _bounds(versions: DataFrame) -> DataFrame:
    """Per candle, values that the extremes before it can't have been below while it was the latest one.

    A candle counts with its least version, and only if it was stored no later than all candles
    after it: then it was there whenever one of them was the latest.
    """
    def least(side: str) -> Column:
        return F.when(F.count(side) == F.count(F.lit(1)), F.min(side)).alias(side)

    candles = versions.groupBy(*CANDLE).agg(F.min("run").alias("stored"), least("high"), least("low"))
    after = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc()).rowsBetween(Window.unboundedPreceding, -1)
    in_time = F.coalesce(F.col("stored") <= F.min("stored").over(after), F.lit(True))
    steady = candles.select(*CANDLE, *[F.when(in_time, F.col(side)).alias(side) for side in ("high", "low")])
    return steady.groupBy("symbol").applyInArrow(_greatest_before, "symbol string, timestamp timestamp, high_bound float, low_bound float")


def _latest_after_each_run(versions: DataFrame) -> DataFrame:
    """Per symbol and run that changed it: the latest candle then stored, with its high and low.

    A candle's versions up to a run that finds it the latest were all written while it was the latest,
    so they are among the rows with the same ``timestamp``.
    """
    runs = Window.partitionBy("symbol").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = versions.groupBy("symbol", "run").agg(F.max("timestamp").alias("timestamp"))
    latest = latest.withColumn("timestamp", F.max("timestamp").over(runs))
    written = versions.select(*CANDLE, "run", F.struct("high", "low").alias("prices"))
    so_far = Window.partitionBy(*CANDLE).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return latest.join(written, [*CANDLE, "run"], "left").select(
        *CANDLE, "run", F.last("prices", ignorenulls=True).over(so_far).alias("prices")
    )


def high_low_alerts(changes: DataFrame) -> DataFrame:
    """One row per symbol, candle and side ('high' or 'low') that was ever a new 52-week extreme while the candle was
    the symbol's latest: the first run after which it was, the ``price``, and the ``previous`` extreme that it broke.

    ``changes`` holds each run's inserted and updated candles (``symbol``, ``timestamp``, ``job_run_id``,
    ``run_created``, ``high``, ``low``). Without an earlier value in the 52 weeks there is no alert.
    """
    versions = _versions(changes)

    def side(name: str) -> Column:
        price, bound = F.col(f"prices.{name}"), F.col(f"{name}_bound")
        passes = price.isNotNull() & (bound.isNull() | (price > bound))
        return F.when(passes, F.struct(F.lit(name).alias("side"), price.alias("price")))

    candidates = (
        _latest_after_each_run(versions)
        .join(_bounds(versions), list(CANDLE))
        .select(*CANDLE, "run", time_block("timestamp").alias("block"), F.explode(F.array_compact(F.array(side("high"), side("low")))).alias("c"))
        .select(*CANDLE, "run", "block", "c.*")
    )
    earlier = versions.select(
        "symbol",
        micros("timestamp").alias("at"),
        F.col("run").alias("since"),
        "until", "high", "low",
        F.explode(F.array(time_block("timestamp"), time_block("timestamp") + 1)).alias("block"),
    )
    gap = micros("timestamp") - F.col("at")
    in_force = (F.col("since") <= F.col("run")) & (F.col("until").isNull() | (F.col("run") < F.col("until")))
    broken = (
        candidates.join(earlier, ["symbol", "block"])
        .where((gap > 0) & (gap <= SPAN_MICROS) & in_force)
        .groupBy(*CANDLE, "side", "run", "price")
        .agg(F.max(F.when(F.col("side") == "high", F.col("high")).otherwise(F.col("low"))).alias("previous"))
        .where(F.col("price") > F.col("previous"))
    )
    first = broken.groupBy(*CANDLE, "side").agg(F.min(F.struct("run", "price", "previous")).alias("f"))
    return first.select(
        *CANDLE, "side", F.col("f.run.id").alias("job_run_id"), F.abs("f.price").alias("price"), F.abs("f.previous").alias("previous")
    )
