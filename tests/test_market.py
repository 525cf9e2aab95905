"""Market-wide jobs against their SQL, and cases made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc

import numpy as np
import pytest

from candlekeep.operators import peers
from candlekeep.plans import market_sql as sql


def _candles(spark, closes: dict[str, list[float]]):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, start + dt.timedelta(days=i), c, c) for s, cs in closes.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, open float, close float")


def test_peers_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    changes = rng.normal(0.001, 0.02, (12, 80))
    changes[3] = 0.01  # never varies, so it is nobody's peer
    changes[7] = -changes[2]
    seen = rng.random(changes.shape) < 0.9
    rows = [
        (f"S{i:02}", start + dt.timedelta(days=int(d)), float(changes[i, d])) for i, d in zip(*np.nonzero(seen))
    ]
    returns = spark.createDataFrame(rows, "symbol string, timestamp timestamp, change double")
    want = {}
    for i in set(range(12)) - {3}:
        found = []
        for j in set(range(12)) - {3, i}:
            both = seen[i] & seen[j]
            if both.sum() >= 60:
                found.append((-np.corrcoef(changes[i, both], changes[j, both])[0, 1], f"S{j:02}", both.sum()))
        want[f"S{i:02}"] = sorted(found)[:4]
    for block in (100, 3):
        got = peers.closest_peers(returns, k=4, min_days=60, block=block).orderBy("symbol", "rank").collect()
        assert [(r.symbol, r.peer, r.shared_days) for r in got] == [(s, p, n) for s in sorted(want) for _, p, n in want[s]]
        assert np.allclose([r.correlation for r in got], [-c for s in sorted(want) for c, _, _ in want[s]])


def test_no_returns_have_no_peers(spark):
    returns = spark.createDataFrame([], "symbol string, timestamp timestamp, change double")
    assert peers.closest_peers(returns).count() == 0


def test_comparing_blocks_takes_little_more_memory_than_the_result():
    changes = np.random.default_rng(7).normal(size=(1000, 80))
    there = np.ones_like(changes)
    tracemalloc.start()
    found, _ = peers.correlations(changes, there, changes, there, 60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(found, np.corrcoef(changes)) and peak < 5 * found.nbytes
