"""Incremental maintenance of the 52-week table for one run.

A changed bar m sits inside the windows of the candles in [m, m + 364 d]
(forward): those are the rows a refresh must recompute. The older rule
looked the other way ([m - 364 d, m], backward), which leaves later rows
stale after a historical correction; both directions are available.
Affected sets are range windows over the candle state, and recomputed rows
always use the symbol's whole history as window input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import micros
from ..schemas import MEASURE_COLUMNS, SPAN_MICROS
from . import rolling

FORWARD = "forward"
BACKWARD = "backward"

COMPARED_52WK = ("high_52wk", "low_52wk", "volume_52wk_avg", "timestamp_52wk_count", *MEASURE_COLUMNS)


def _bounds(keys: DataFrame) -> DataFrame:
    """Per symbol, the first and last timestamp of ``keys`` (epoch µs)."""
    return keys.groupBy("symbol").agg(
        F.min(micros("timestamp")).alias("_lo"), F.max(micros("timestamp")).alias("_hi")
    )


def _clip(state: DataFrame, bounds: DataFrame, before_lo: int, up_to_hi: bool) -> DataFrame:
    """Rows of ``state`` for the symbols in ``bounds`` with timestamps from
    ``_lo - before_lo`` (and up to ``_hi`` when asked). ``bounds`` has one row
    per symbol, so the join is broadcast when its size allows."""
    cond = micros("timestamp") >= F.col("_lo") - F.lit(before_lo)
    if up_to_hi:
        cond = cond & (micros("timestamp") <= F.col("_hi"))
    return state.join(bounds, "symbol").where(cond).drop("_lo", "_hi")


def affected_keys(state_after: DataFrame, changed_keys: DataFrame, direction: str = FORWARD) -> DataFrame:
    """Keys of ``state_after`` whose window relation holds with some changed
    bar of the same symbol: forward, a changed bar in [t - 364 d, t];
    backward, one in [t, t + 364 d]. Only the span that can qualify is
    scanned: from the first changed bar on (forward), or from 364 days before
    it to the last changed bar (backward)."""
    bounds = _bounds(changed_keys)
    order = Window.partitionBy("symbol").orderBy(micros("timestamp"))
    if direction == FORWARD:
        scope = _clip(state_after, bounds, 0, False)
        w = order.rangeBetween(-SPAN_MICROS, 0)
    elif direction == BACKWARD:
        scope = _clip(state_after, bounds, SPAN_MICROS, True)
        w = order.rangeBetween(0, SPAN_MICROS)
    else:
        raise ValueError(direction)
    marked = scope.join(
        changed_keys.select("symbol", "timestamp", F.lit(1).alias("_changed")), ["symbol", "timestamp"], "left"
    )
    hit = F.max(F.coalesce("_changed", F.lit(0))).over(w)
    return marked.withColumn("_hit", hit).where(F.col("_hit") == 1).select("symbol", "timestamp")


def rolling_for_keys(state: DataFrame, keys: DataFrame) -> DataFrame:
    """``rolling.rolling_52wk`` for the given keys only, reading just the rows
    their windows need: per symbol, from 364 days before the first key to the
    last key."""
    scope = _clip(state, _bounds(keys), SPAN_MICROS, True)
    return rolling.rolling_52wk(scope).join(keys, ["symbol", "timestamp"], "left_semi")


def classify_52wk(after_rows: DataFrame, before_rolled: DataFrame) -> DataFrame:
    """Adds ``action`` to recomputed 52-week rows by comparing with the rows
    before the run: inserted, updated (any statistic, count or candle column
    differs, NULL-safely) or unchanged."""
    b = before_rolled.select(
        "symbol", "timestamp", F.struct(*COMPARED_52WK).alias("_before")
    )
    joined = after_rows.join(b, ["symbol", "timestamp"], "left")
    same = F.lit(True)
    for c in COMPARED_52WK:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    action = (
        F.when(F.col("_before").isNull(), F.lit("inserted"))
        .when(~same, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("action", action).drop("_before")


def refresh(state_after: DataFrame, state_before: DataFrame, changed_keys: DataFrame,
            direction: str = FORWARD) -> DataFrame:
    """Recomputed 52-week rows for the keys a run's changes affect, in staged
    column order, with their action against the state before the run. Both
    states are read only over the spans the affected windows cover."""
    keys = affected_keys(state_after, changed_keys, direction)
    after = rolling.as_52wk_rows(rolling_for_keys(state_after, keys))
    before = rolling_for_keys(state_before, keys)
    return classify_52wk(after, before)
