"""The 52-week lineage against a run-by-run brute-force replay."""

from __future__ import annotations

import numpy as np
import pytest

from candlekeep.plans import lineage

from .brute import Replay


@pytest.fixture(scope="module")
def replay(small_root):
    return Replay(small_root).run_all()


def _us(ts):
    return ts.astype("datetime64[us]").astype("int64")


def test_current_candles_52wk_matches_run_by_run_replay(spark, small_root, replay):
    got = lineage.current_candles_52wk(spark, small_root).toPandas()
    got["ts_us"] = _us(got["timestamp"])
    assert len(got) == len(replay.state)
    for r in got.itertuples(index=False):
        key = (r.symbol, int(r.ts_us))
        (high, low, avg, cnt), _vals = replay.wk[key]
        assert r.job_run_id == replay.wk_run[key], key
        assert np.float32(r.high_52wk) == high and np.float32(r.low_52wk) == low
        assert np.float32(r.volume_52wk_avg) == avg and r.timestamp_52wk_count == cnt


def test_staging_counts_for_52wk_rows(spark, small_root, replay):
    got = lineage.staging_counts(spark, small_root).where("stage = 'candles_52wk'").toPandas()
    have = {int(r.job_run_id): (int(r.rows_staged), int(r.rows_modified)) for r in got.itertuples()}
    assert have == replay.counts


def test_stale_rows_match_backward_replay(spark, small_root, replay):
    got = lineage.stale_52wk_rows(spark, small_root).toPandas()
    got_keys = {(r.symbol, int(t)) for r, t in zip(got.itertuples(), _us(got["timestamp"]))}
    expected = set()
    for key, (final, _v) in replay.wk.items():
        stored, _ = replay.back[key]
        avg_diff = abs(stored[2] - final[2]) > 1e-6 * abs(final[2])
        if stored[0] != final[0] or stored[1] != final[1] or avg_diff or stored[3] != final[3]:
            expected.add(key)
    assert got_keys == expected
