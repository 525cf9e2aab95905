"""Testing on stored history whether symbols near their 52-week high go on to do better than others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import micros
from ..schemas import SPAN_MICROS
from .rolling import DAY_MICROS

#: Scores lie in (0, 1] or little above; they are ranked within this many steps of equal width.
STEPS = 1000


def _ranked(scored: DataFrame) -> DataFrame:
    """Adds ``place``, each symbol's place in its month by score, ties in code-point order.

    Symbols are sorted within narrow steps of the score, and each step starts after the number of
    symbols in the steps above it, so no task sorts a whole month.
    """
    scored = scored.withColumn("step", F.floor(F.col("score") * STEPS))
    above = Window.partitionBy("month").orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = scored.groupBy("month", "step").agg(F.count(F.lit(1)).alias("n"))
    steps = steps.select("month", "step", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
    inside = Window.partitionBy("month", "step").orderBy(F.col("score").desc(), "symbol")
    return scored.withColumn("inside", F.row_number().over(inside)).join(steps, ["month", "step"]).withColumn("place", F.col("above") + F.col("inside"))


def high_momentum_backtest(candles: DataFrame, n: int = 10) -> DataFrame:
    """One row per month end that has a next one and symbols to choose from.

    A month ends at the latest candle of any symbol in it. Symbols with a close at that time are scored by it over
    their highest high of the last 52 weeks; the best ``1 / n`` of them, rounded up, are held until the next month end. A
    return runs from the close at the month end to the latest close up to the next one, and is 0 without such a
    close. ``held_value`` and ``market_value`` are what 1 has become by the end of the row's holding time.
    Prices that are NULL or not above 0 are absent.
    """

    def known(price: str) -> Column:
        return F.when(F.col(price) > 0, F.col(price).cast("double"))

    year = Window.partitionBy("symbol").orderBy(micros("timestamp")).rangeBetween(-SPAN_MICROS, 0)
    utc_day = F.date_from_unix_date(F.floor(micros("timestamp") / F.lit(DAY_MICROS)).cast("int"))
    priced = candles.select(
        "symbol", "timestamp",
        F.trunc(utc_day, "month").alias("month"),
        known("close").alias("close"), F.max(known("high")).over(year).alias("year_high"),
    )
    # One row per calendar month.
    calendar = Window.partitionBy(F.lit(0)).orderBy("month")
    ends = priced.groupBy("month").agg(F.max("timestamp").alias("month_end"))
    months = ends.select(
        "month", "month_end", F.lead("month").over(calendar).alias("next_month"), F.lead("month_end").over(calendar).alias("hold_until")
    ).where("hold_until is not null")
    latest = priced.where("close is not null").groupBy("symbol", F.col("month").alias("next_month")).agg(F.max_by("close", "timestamp").alias("last_close"))
    scored = (
        priced.join(months, "month")
        .where("timestamp = month_end and close is not null and year_high is not null")
        .join(latest, ["symbol", "next_month"], "left")
        .select("month", "month_end", "hold_until", "symbol", (F.col("close") / F.col("year_high")).alias("score"),
                F.coalesce(F.col("last_close") / F.col("close") - 1, F.lit(0.0)).alias("gain"))
    )
    sizes = scored.groupBy("month").agg(F.count(F.lit(1)).alias("eligible"))
    held = F.col("place") <= F.ceil(F.col("eligible") / F.lit(n))
    returns = (
        _ranked(scored).join(sizes, "month")
        .groupBy("month_end", "hold_until", "eligible")
        .agg(F.count_if(held).alias("held"), F.avg(F.when(held, F.col("gain"))).alias("held_return"), F.avg("gain").alias("market_return"))
    )
    so_far = Window.partitionBy(F.lit(0)).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = [F.product(1 + F.col(f"{side}_return")).over(so_far).alias(f"{side}_value") for side in ("held", "market")]
    return returns.select("month_end", "hold_until", "eligible", "held", "held_return", "market_return", *values)
