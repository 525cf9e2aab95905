"""Symbols whose returns move together.

Every pair of symbols is compared, but no table of pairs is ever made. Symbols are dealt into
blocks; a task takes two blocks and gets the sums behind all their correlations from a few matrix
products over shared days. It passes on each symbol's best partners only, and a last window ranks
those of all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import micros
from ..sources.storage import materialize

#: Symbols of a block, and how many of them are compared with another block at once.
BLOCK, STRIP = 2048, 128


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, 0 where there is none, and whether there is one."""
    values, present = np.zeros((2, len(rows), len(days)))
    at = np.repeat(np.arange(len(rows)), rows["days"].map(len))
    day = np.searchsorted(days, np.concatenate(rows["days"].to_numpy()))
    values[at, day] = np.concatenate(rows["changes"].to_numpy())
    present[at, day] = 1
    return values, present


def correlations(
    x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``x`` with every row of ``y`` over the days both have,
    and the number of those days. NaN where there are too few or one side never varies.

    The sums behind them are held for a strip of ``x`` at a time."""
    found, n = np.empty((len(x), len(y))), np.empty((len(x), len(y)), np.int32)
    for i in range(0, len(x), STRIP):
        strip = slice(i, i + STRIP)
        found[strip], n[strip] = _strip_correlations(x[strip], in_x[strip], y, in_y, min_days)
    return found, n


def _strip_correlations(
    x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    n = in_x @ in_y.T
    size = np.maximum(n, 1)
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = (x * x) @ in_y.T, in_x @ (y * y).T
    var_x, var_y = square_x - sum_x**2 / size, square_y - sum_y**2 / size
    counts = (n >= min_days) & (square_x > 0) & (square_y > 0)
    # Differences of nearly equal sums say little; these few pairs are computed on their own.
    doubtful = counts & ((var_x <= 1e-6 * square_x) | (var_y <= 1e-6 * square_y))
    clear = counts & ~doubtful
    out = np.full(n.shape, np.nan)
    out[clear] = (x @ y.T - sum_x * sum_y / size)[clear] / np.sqrt(var_x[clear] * var_y[clear])
    for i, j in zip(*np.nonzero(doubtful)):
        both = (in_x[i] * in_y[j]) > 0
        a, b = x[i, both], y[j, both]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            out[i, j] = np.corrcoef(a, b)[0, 1]
    return np.clip(out, -1, 1), n


def _best(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest correlations of every row; ``peers`` is sorted, so ties go to the first."""
    order = np.empty((len(found), min(k, len(peers))), np.int64)
    for i in range(0, len(found), STRIP):
        part = found[i : i + STRIP]
        order[i : i + STRIP] = np.argsort(np.where(np.isnan(part), np.inf, -part), axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(symbols)), order.shape[1])
    cols = order.ravel()
    keep = ~np.isnan(found[rows, cols])
    rows, cols = rows[keep], cols[keep]
    return pd.DataFrame(
        {
            "symbol": symbols[rows],
            "peer": peers[cols],
            "correlation": found[rows, cols],
            "shared_days": n[rows, cols].astype("int64"),
        }
    )


def closest_peers(returns: DataFrame, k: int = 10, min_days: int = 60, block: int = BLOCK) -> DataFrame:
    """Per symbol of ``returns`` (symbol, timestamp, change), the k symbols whose returns correlate
    best with its own over at least ``min_days`` shared days: symbol, rank, peer, correlation and
    shared_days."""
    series = materialize(
        returns.groupBy("symbol")
        .agg(F.collect_list(F.struct(micros("timestamp").alias("day"), "change")).alias("r"))
        .select("symbol", F.col("r.day").alias("days"), F.col("r.change").alias("changes"))
    )
    blocks = max(1, -(-series.count() // block))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        days = np.unique(np.concatenate(rows["days"].to_numpy()))
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        left, right = rows[rows["own"] == low], rows[rows["own"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"symbol": [], "peer": [], "correlation": [], "shared_days": []})
        names, others = left["symbol"].to_numpy(), right["symbol"].to_numpy()
        found, n = correlations(*_matrix(left, days), *_matrix(right, days), min_days)
        if low == high:
            # One half serves both directions, so that a pair has one correlation.
            for i in range(len(found)):
                found[i:, i] = found[i, i:]
            np.fill_diagonal(found, np.nan)
            return _best(names, names, found, n, k)
        return pd.concat([_best(names, others, found, n, k), _best(others, names, found.T, n.T, k)])

    best = (
        dealt.select(
            "symbol", "days", "changes", "own",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        )
        .groupBy("low", "high")
        .applyInPandas(compare, "symbol string, peer string, correlation double, shared_days long")
    )
    order = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("symbol", "rank", "peer", "correlation", "shared_days")
    )
