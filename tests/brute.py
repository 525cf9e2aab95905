"""A brute-force model of the load history: runs applied one at a time.

Offers per run come from the expected-result SQL (DuckDB); the replay, the
forward-maintained 52-week table and the backward-refresh replay are plain
Python loops over runs, recomputing every touched symbol's statistics from
scratch after each run. Slow but obviously right, for small folders only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from candlekeep.plans import expected_sql as sql

from .compare import duckdb_result

SPAN_US = 364 * 86_400 * 1_000_000


def offers_and_runs(root: str):
    q = "WITH " + ",".join([sql.LEDGER, sql.CANDLE_PAYLOADS]) + "\n"
    offers = duckdb_result(root, q + "SELECT o.*, r.run_created FROM lww o JOIN ok_runs r USING (job_run_id)")
    offers["ts_us"] = offers["timestamp"].astype("datetime64[us, UTC]").astype("int64")
    offers["run_us"] = offers["run_created"].astype("datetime64[us, UTC]").astype("int64")
    for c in ("open", "high", "low", "close", "volume"):
        offers[c] = offers[c].astype(np.float32)
    runs = offers[["job_run_id", "run_us"]].drop_duplicates().sort_values(["run_us", "job_run_id"])
    return offers, list(runs.itertuples(index=False))


def stats(keys_ts: np.ndarray, high, low, vol):
    """Trailing statistics for sorted timestamps (arrays of one symbol)."""
    n = len(keys_ts)
    lo_idx = np.searchsorted(keys_ts, keys_ts - SPAN_US, side="left")
    csum = np.concatenate([[0.0], np.cumsum(vol.astype(np.float64))])
    out = []
    for i in range(n):
        a = lo_idx[i]
        cnt = i - a + 1
        out.append(
            (
                np.float32(high[a : i + 1].max()),
                np.float32(low[a : i + 1].min()),
                np.float32((csum[i + 1] - csum[a]) / cnt),
                cnt,
            )
        )
    return out


class Replay:
    def __init__(self, root: str):
        self.offers, self.runs = offers_and_runs(root)
        self.by_run = {rid: df for rid, df in self.offers.groupby("job_run_id")}
        self.state: dict[tuple, tuple] = {}  # (symbol, ts) -> (o,h,l,c,v)
        self.wk: dict[tuple, tuple] = {}  # forward-maintained 52-week values
        self.wk_run: dict[tuple, int] = {}
        self.back: dict[tuple, tuple] = {}  # backward-refresh stored values
        self.counts: dict[int, tuple] = {}

    def symbol_stats(self, symbol: str):
        items = sorted((k[1], v) for k, v in self.state.items() if k[0] == symbol)
        ts = np.array([t for t, _ in items], dtype=np.int64)
        vals = np.array([v for _, v in items], dtype=np.float32).reshape(-1, 5)
        st = stats(ts, vals[:, 1], vals[:, 2], vals[:, 4])
        return {(symbol, int(t)): (s, tuple(v)) for t, s, v in zip(ts, st, vals)}

    def run_all(self):
        for run_id, _ in self.runs:
            df = self.by_run[run_id]
            changed = []
            for r in df.itertuples(index=False):
                key = (r.symbol, int(r.ts_us))
                vals = (r.open, r.high, r.low, r.close, r.volume)
                if self.state.get(key) != vals:
                    changed.append(key)
                    self.state[key] = vals
            symbols = {k[0] for k in changed}
            staged = modified = 0
            for s in symbols:
                after = self.symbol_stats(s)
                marks = [k[1] for k in changed if k[0] == s]
                for key, value in after.items():
                    t = key[1]
                    if any(m <= t <= m + SPAN_US for m in marks):
                        staged += 1
                        if self.wk.get(key) != value:
                            modified += 1
                            self.wk_run[key] = run_id
                        self.wk[key] = value
                    if any(m - SPAN_US <= t <= m for m in marks):
                        self.back[key] = value
            if staged:
                self.counts[run_id] = (staged, modified)
        return self
