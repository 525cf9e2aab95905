"""Trailing 52-week statistics over daily candles.

For each candle at time t the window is the same symbol's candles in
[t - 364 days, t], both ends included, 364 days being a fixed 31,449,600 s.
Time is cut into blocks of that length, so a window is the end of one block and the
beginning of the next. Statistics that run forwards and backwards through each block
give both parts, and the cost of a row doesn't grow with the candles in its window.
A symbol's stored history is bounded by the calendar (one bar per trading
day), so one symbol never outgrows a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import micros
from ..schemas import MEASURE_COLUMNS, SPAN_MICROS

DAY_MICROS = 86_400_000_000


def earlier_52wk() -> Window:
    """The same symbol's candles in [t - 364 days, t), the candle itself excluded."""
    return Window.partitionBy("symbol").orderBy(micros("timestamp")).rangeBetween(-SPAN_MICROS, -1)


def time_block(ts: str | Column) -> Column:
    """The number of the 364-day block that an instant lies in."""
    return F.floor(micros(ts) / F.lit(SPAN_MICROS))


def in_window(step: np.ufunc, values: np.ndarray, time: np.ndarray) -> np.ndarray:
    """``step`` (a sum or an extreme) of the values in [t - 364 days, t], for each t of ``time`` (ascending microseconds)."""
    block = time // SPAN_MICROS
    parts = np.split(values, np.flatnonzero(np.diff(block)) + 1)
    begun = np.concatenate([step.accumulate(part) for part in parts])
    rest = np.concatenate([step.accumulate(part[::-1])[::-1] for part in parts])
    first, last = np.searchsorted(time, time - SPAN_MICROS), np.searchsorted(time, time, "right") - 1
    return np.where(block[first] < block, step(begun[last], rest[first]), begun[last])


def before_window(step: np.ufunc, values: np.ndarray, time: np.ndarray) -> np.ndarray:
    """``step`` (an extreme that passes over NaN) of the values in [t - 364 days, t), for each t of ``time`` (ascending,
    each once); NaN without any."""
    block = time // SPAN_MICROS
    parts = np.split(values, np.flatnonzero(np.diff(block)) + 1)
    # What has begun in t's own block, t itself excluded, and what is left of the block before.
    begun = np.concatenate([np.concatenate([[np.nan], step.accumulate(part)[:-1]]) for part in parts])
    rest = np.concatenate([step.accumulate(part[::-1])[::-1] for part in parts])
    first = np.searchsorted(time, time - SPAN_MICROS)
    return step(begun, np.where(block[first] < block, rest[first], np.nan))


def by_time(candles: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The candles in order, and their times in microseconds. One without a time stands last, in a window of its own."""
    candles = candles.sort_by("timestamp")
    return candles, candles["timestamp"].cast(pa.int64()).fill_null(2**62).to_numpy()


def _with_statistics(candles: pa.Table) -> pa.Table:
    """One symbol's candles with the statistics of their windows."""
    candles, time = by_time(candles)
    # NaN stands for NULL, and the extremes pass over it.
    high, low, volume = (candles[c].to_numpy().astype("float64") for c in ("high", "low", "volume"))
    known = ~np.isnan(volume)
    total, volumes = in_window(np.add, np.where(known, volume, 0), time), in_window(np.add, known.astype("int64"), time)
    mean = np.divide(total, volumes, out=np.full(len(time), np.nan), where=volumes > 0)
    statistics = {"high_52wk": in_window(np.fmax, high, time), "low_52wk": in_window(np.fmin, low, time), "volume_52wk_avg": mean}
    for name, values in statistics.items():
        candles = candles.append_column(name, pa.array(values.astype("float32"), from_pandas=True))
    count = in_window(np.add, np.ones(len(time), "int64"), time)
    return candles.append_column("timestamp_52wk_count", pa.array(count, pa.int32()))


def _with_statistics_and_run(candles: pa.Table, runs: pa.Table) -> pa.Table:
    """One symbol's candles with their statistics and, by timestamp, a run."""
    candles = _with_statistics(candles)
    nth = pc.index_in(candles["timestamp"], runs["timestamp"].combine_chunks(), skip_nulls=True)
    return candles.append_column("job_run_id", runs["job_run_id"].take(nth))


def rolling_52wk(candles: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Every candle with its trailing 52-week high, low, mean volume (as double, narrowed to float)
    and bar count; NULL measures are skipped and the candle's own columns pass through.

    A task sorts its candles by symbol once and then holds those of one symbol at a time. ``runs`` (symbol, timestamp,
    job_run_id; each candle once at most) adds a candle's ``job_run_id``, NULL without one; so the statistics needn't be
    shuffled again for a join.
    """
    own = candles.select("symbol", "timestamp", *MEASURE_COLUMNS, "created", "modified")
    columns = ", ".join(f"`{name}` {kind}" for name, kind in own.dtypes)
    statistics = "high_52wk float, low_52wk float, volume_52wk_avg float, timestamp_52wk_count int"
    symbols = own.groupBy("symbol")
    if runs is None:
        return symbols.applyInArrow(_with_statistics, f"{columns}, {statistics}")
    return symbols.cogroup(runs.groupBy("symbol")).applyInArrow(_with_statistics_and_run, f"{columns}, {statistics}, job_run_id bigint")


def as_52wk_rows(rolled: DataFrame) -> DataFrame:
    """Staged 52-week column order (without job_run_id)."""
    return rolled.select(
        "symbol",
        "timestamp",
        "high_52wk",
        "low_52wk",
        "volume_52wk_avg",
        *MEASURE_COLUMNS,
        "created",
        "modified",
        "timestamp_52wk_count",
    )


def trailing_band_join(candles: DataFrame) -> DataFrame:
    """Each candle (anchor) paired with every candle of the same symbol in its
    trailing band [t - 364 d, t], itself included.

    Time is cut into 364-day buckets: a band reaches back at most one bucket,
    so each lag candle is offered to its own bucket and the next one and the
    join is an equi-join on (symbol, bucket). Candidate pairs stay within twice
    the output instead of the symbol's whole history squared.
    """
    anchors = candles.select(
        "symbol",
        F.col("timestamp").alias("anchor_timestamp"),
        time_block("timestamp").alias("bucket"),
    )
    lags = candles.select(
        "symbol",
        F.col("timestamp").alias("lag_timestamp"),
        F.col("high").alias("lag_high"),
        F.col("low").alias("lag_low"),
        F.col("volume").alias("lag_volume"),
        F.explode(F.array(time_block("timestamp"), time_block("timestamp") + 1)).alias("bucket"),
    )
    a_us = micros("anchor_timestamp")
    b_us = micros("lag_timestamp")
    return (
        anchors.join(lags, ["symbol", "bucket"])
        .where((b_us <= a_us) & (b_us >= a_us - F.lit(SPAN_MICROS)))
        .select(
            "symbol",
            "anchor_timestamp",
            "lag_timestamp",
            "lag_high",
            "lag_low",
            "lag_volume",
        )
    )


def new_52wk_highs(candles: DataFrame) -> DataFrame:
    """Candles whose high beats every earlier high of the symbol within the
    trailing 52 weeks ([t - 364 d, t), the candle itself excluded)."""
    return (
        candles.select(
            "symbol", "timestamp", "high", F.max("high").over(earlier_52wk()).alias("previous_high")
        )
        .where(
            F.col("high").isNotNull()
            & F.col("previous_high").isNotNull()
            & (F.col("high") > F.col("previous_high"))
        )
    )
